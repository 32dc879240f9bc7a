"""A character tagger: bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

OTHER, SYMBOLS = 95, 97  # printable ASCII, any other character, padding


def codes(texts: list[str], width: int) -> np.ndarray:
    """Character numbers, one row per text, padded or cut to ``width``."""
    out = np.full((len(texts), width), SYMBOLS - 1, np.int64)
    for row, text in enumerate(texts):
        points = np.frombuffer(text[:width].encode("utf-32-le"), np.uint32).astype(np.int64) - 32
        out[row, :len(points)] = np.where((points >= 0) & (points < OTHER), points, OTHER)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class CharTagger:
    """Tags every character of short windows."""

    def __init__(self, tags: int, hidden: int = 20, seed: int = 0):
        rng = np.random.default_rng(seed)

        def start(*shape):
            return (rng.standard_normal(shape) * 0.2).astype(np.float32)

        # Per direction: gate inputs by character, and by the state before.
        self.p = {"x0": start(SYMBOLS, 4 * hidden), "x1": start(SYMBOLS, 4 * hidden),
                  "h0": start(hidden, 4 * hidden), "h1": start(hidden, 4 * hidden),
                  "out": start(2 * hidden, tags), "bias": start(tags), "trans": start(tags, tags)}
        self.hidden = hidden

    def _run(self, chars: np.ndarray, way: int, keep: list | None = None) -> np.ndarray:
        """States of one direction, time first; ``keep`` collects what learning needs."""
        n, size = chars.shape[1], self.hidden
        state = cell = np.zeros((n, size), np.float32)
        states = np.empty((len(chars), n, size), np.float32)
        for t in range(len(chars)) if way == 0 else range(len(chars) - 1, -1, -1):
            gates = self.p[f"x{way}"][chars[t]] + state @ self.p[f"h{way}"]
            i, f, o = (_sigmoid(gates[:, k * size:(k + 1) * size]) for k in range(3))
            g = np.tanh(gates[:, 3 * size:])
            new = f * cell + i * g
            squashed = np.tanh(new)
            if keep is not None:
                keep.append((t, state, cell, i, f, o, g, squashed))
            cell, state = new, o * squashed
            states[t] = state
        return states

    def _learn_run(self, chars, way, kept, pull, grads) -> None:
        """Gradients of one direction from those of its states, ``pull``."""
        carried, cell_pull, by_place = 0.0, 0.0, np.empty((*chars.shape, 4 * self.hidden), np.float32)
        for t, before, cell, i, f, o, g, squashed in reversed(kept):
            d = pull[t] + carried
            dc = d * o * (1 - squashed ** 2) + cell_pull
            gates = np.concatenate([dc * g * i * (1 - i), dc * cell * f * (1 - f),
                                    d * squashed * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
            by_place[t] = gates
            grads[f"h{way}"] += before.T @ gates
            carried, cell_pull = gates @ self.p[f"h{way}"].T, dc * f
        is_symbol = (chars.reshape(-1) == np.arange(SYMBOLS)[:, None]).astype(np.float32)
        grads[f"x{way}"] += is_symbol @ by_place.reshape(-1, 4 * self.hidden)

    def emissions(self, chars: np.ndarray) -> np.ndarray:
        """Tag scores ``(time, window, tag)`` for windows of character numbers."""
        states = [self._run(chars.T, way) for way in (0, 1)]
        return np.concatenate(states, axis=2) @ self.p["out"] + self.p["bias"]

    def _sums(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log sums over all tag sequences up to, and after, every place and tag."""
        trans, forward, backward = self.p["trans"], np.empty_like(scores), np.zeros_like(scores)
        forward[0] = scores[0]
        for t in range(1, len(scores)):
            forward[t] = _log_sum(forward[t - 1][:, :, None] + trans, 1) + scores[t]
        for t in range(len(scores) - 2, -1, -1):
            backward[t] = _log_sum(trans + (scores[t + 1] + backward[t + 1])[:, None], 2)
        return forward, backward

    def gradients(self, chars: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of the tag sequences, and gradients."""
        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        kept: tuple[list, list] = ([], [])
        states = np.concatenate([self._run(chars.T, w, kept[w]) for w in (0, 1)], axis=2)
        scores, trans, gold = states @ self.p["out"] + self.p["bias"], self.p["trans"], tags.T
        steps, n, _ = scores.shape
        forward, backward = self._sums(scores)
        total = _log_sum(forward[-1], 1)
        expected = np.exp(forward + backward - total[:, None])
        rows = np.arange(n)
        loss = total - scores[np.arange(steps)[:, None], rows, gold].sum(axis=0)
        pull = expected
        pull[np.arange(steps)[:, None], rows, gold] -= 1
        for t in range(1, steps):
            pairs = np.exp(forward[t - 1][:, :, None] + trans
                           + (scores[t] + backward[t])[:, None] - total[:, None, None])
            grads["trans"] += pairs.sum(axis=0)
            np.add.at(grads["trans"], (gold[t - 1], gold[t]), -1)
            loss = loss - trans[gold[t - 1], gold[t]]
        pull /= n
        grads["trans"] /= n
        grads["out"] = np.einsum("tnh,tnk->hk", states, pull)
        grads["bias"] = pull.sum(axis=(0, 1))
        back = pull @ self.p["out"].T
        for way in (0, 1):
            self._learn_run(chars.T, way, kept[way],
                            back[:, :, way * self.hidden:(way + 1) * self.hidden], grads)
        return float(loss.mean()), grads

    def fit(self, chars: np.ndarray, tags: np.ndarray, epochs: int = 10, batch: int = 64,
            rate: float = 0.02, seed: int = 0) -> float:
        """Train with Adam; returns the last epoch's mean loss."""
        rng, turn, losses = np.random.default_rng(seed), 0, [0.0]
        one = {k: np.zeros_like(v) for k, v in self.p.items()}
        two = {k: np.zeros_like(v) for k, v in self.p.items()}
        for epoch in range(epochs):
            order, losses = rng.permutation(len(chars)), []
            for begin in range(0, len(order), batch):
                rows, turn = order[begin:begin + batch], turn + 1
                loss, grads = self.gradients(chars[rows], tags[rows])
                losses.append(loss)
                for k, g in grads.items():
                    g = np.clip(g, -1, 1)
                    one[k] = 0.9 * one[k] + 0.1 * g
                    two[k] = 0.99 * two[k] + 0.01 * g * g
                    step = one[k] / (1 - 0.9 ** turn) / (
                        np.sqrt(two[k] / (1 - 0.99 ** turn)) + 1e-8)
                    self.p[k] -= (rate * (1 - epoch / epochs) * step).astype(np.float32)
        return float(np.mean(losses))

    def decode(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best tags of each window, and how probable each of them is."""
        scores, trans = self.emissions(chars), self.p["trans"]
        best, back = scores[0], []
        for t in range(1, len(scores)):
            options = best[:, :, None] + trans
            back.append(options.argmax(axis=1))
            best = options.max(axis=1) + scores[t]
        tags = np.empty(scores.shape[:2], np.int64)
        tags[-1] = best.argmax(axis=1)
        rows = np.arange(scores.shape[1])
        for t in range(len(scores) - 2, -1, -1):
            tags[t] = back[t][rows, tags[t + 1]]
        sure = np.zeros(tags.shape, np.float32)
        some = np.flatnonzero(tags.any(axis=0))  # most windows hold nothing
        if len(some):
            forward, backward = self._sums(scores[:, some])
            chosen = np.take_along_axis(forward + backward, tags[:, some, None], 2)[:, :, 0]
            sure[:, some] = np.exp(chosen - _log_sum(forward[-1], 1))
        return tags.T, sure.T
