"""Personal data in texts: fixed patterns, and a tagger for what they miss.

The patterns find addresses and numbers in their usual form.  The tagger, a
small neural network trained here on labelled spans, adds numbers and
addresses written in other ways.  It reads overlapping windows around digits,
``@`` and spelled-out address signs, as every kind has one of them; the spans of all windows of a text are then reconciled
by choosing the non-overlapping ones with the highest total score.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.char_tagger import CharTagger, codes
from tidewater.llm.spans import SPANS_ARROW, spans_schema
from tidewater.llm.text_batches import bounded, texts_of

KINDS = ("email", "ip", "card", "phone")
WIDTH, STRIDE = 64, 32
MIN_SURE = 0.5  # mean probability of a tagged span's characters
_PLACES = re.compile(r"[0-9@]|[\[(]\x20?(?:at|dot)\x20?[\])]|\x20dot\x20")
_LOCAL = r"[A-Za-z0-9._%+-]"
_ADDRESS = _LOCAL + r"++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
# Tried only where a run of address characters begins, which keeps long runs
# without an @ linear.
_EMAIL, _EMAIL_HERE = re.compile(rf"(?<!{_LOCAL}){_ADDRESS}"), re.compile(_ADDRESS)
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    """The check digit rule of card numbers."""
    total = 0
    for i, d in enumerate(reversed(number)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def is_card(text: str) -> bool:
    number = digits(text)
    return 14 <= len(number) <= 19 and passes_luhn(number)


def is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in text.split("."))


def _emails(text: str):
    at = 0
    while True:
        # Right after a match, a new one may begin inside a run.
        m = (_EMAIL_HERE.match(text, at) if at else None) or _EMAIL.search(text, at)
        if m is None:
            return
        yield m.span()
        at = m.end()


def find_by_rule(text: str) -> list[tuple[str, int, int]]:
    """Leftmost, non-overlapping matches of each fixed pattern."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in _IP.finditer(text) if is_ip(m[0])]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if is_card(m[0])]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text)
                    if 10 <= len(digits(m[0])) <= 15]


def labelled_examples(count: int, seed: int) -> tuple[list[str], np.ndarray]:
    """Made-up sentences with personal data, and the tag of every character.

    Tag 0 is none; kind ``k`` begins with ``2 k + 1`` and goes on with ``2 k + 2``.
    Dates, prices, keys, book and order numbers are there as numbers to leave alone.
    """
    rng = np.random.default_rng(seed)

    def number(size: int) -> str:
        return "".join(map(str, rng.integers(0, 10, size)))

    def word() -> str:
        return "".join(rng.choice(list("aeinorstlhdm"), rng.integers(2, 9)))

    def pick(*options):
        return options[rng.integers(len(options))]

    def card() -> str:
        body = number(15)
        body += next(c for c in "0123456789" if passes_luhn(body + c))
        sep = pick("", " ", "-", ".", "/")
        return sep.join(body[i:i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        if rng.random() < 0.5:  # the commonest form
            sep = pick("-", "-", ".", " ")
            return pick("", "", "1" + sep) + sep.join((number(3), number(3), number(4)))
        return pick(lambda: f"({number(3)}) {number(3)}-{number(4)}",
                    lambda: f"0{number(3)} {number(7)}", lambda: f"0{number(2)}/{number(8)}",
                    lambda: f"00{number(2)} {number(3)} {number(7)}",
                    lambda: f"+{number(2)} {number(3)} {number(3)} {number(3)}")()

    def email() -> str:
        at, dot = pick(("@", "."), ("@", "."), (" [at] ", " [dot] "), ("[at]", "."), (" (at) ", "."),
                       (" at ", " dot "), ("(at)", "(dot)"))
        return f"{word()}{pick('', '.', '_')}{word()}{at}{word()}{dot}{pick('com', 'org', 'de')}"

    values = {0: email,
              1: lambda: ".".join(str(n) for n in rng.integers(0, 256, 4)), 2: card, 3: phone}
    plain = [lambda: f"20{number(2)}-0{number(1)}-1{number(1)}", lambda: f"{number(2)}.{number(2)}",
             lambda: f"978-{number(1)}-{number(2)}-{number(6)}-{number(1)}",
             lambda: f"{number(3)}-{number(4)}", lambda: f"{number(4)}-{number(4)}",
             lambda: f"20{number(2)}-0{number(1)}-1{number(1)} 1{number(1)}:{number(2)}:{number(2)}",
             lambda: f"{word()} at {word()}", lambda: f"{word()} dot {word()}",
             lambda: " ".join(number(pick(1, 2, 3)) for _ in range(4)),
             lambda: number(pick(1, 2, 4, 6, 9, 12, 16)), lambda: f"@{word()}",
             lambda: "".join(rng.choice(list("0123456789abcdef"), 32)), lambda: f"{number(1)},{number(3)}"]
    texts, tags = [], np.zeros((count, WIDTH), np.int64)
    for row in range(count):
        text = ""
        while len(text) < WIDTH:
            draw = rng.random()
            kind = int(rng.integers(4)) if draw < 0.3 else None
            part = values[kind]() if kind is not None else plain[rng.integers(len(plain))]() \
                if draw < 0.5 else word()
            if kind is not None:
                tags[row, len(text):len(text) + len(part)] = 2 * kind + 2
                tags[row, len(text):len(text) + 1] = 2 * kind + 1
            text += part + pick(" ", " ", " ", ", ", ".\n", "### ", ": ")
        texts.append(text[:WIDTH])
    return texts, tags


def train_tagger(examples: int = 3000, epochs: int = 10, seed: int = 0) -> CharTagger:
    """A tagger for the kinds of ``KINDS``; takes some seconds on one core."""
    tagger = CharTagger(1 + 2 * len(KINDS), seed=seed)
    texts, tags = labelled_examples(examples, seed)
    tagger.fit(codes(texts, WIDTH), tags, epochs=epochs, batch=32, seed=seed)
    return tagger


def window_spans(tags: np.ndarray, sure: np.ndarray) -> list[tuple[int, int, int, float]]:
    """``(kind, start, end, score)`` of the whole spans in one window's tags."""
    spans, start = [], None
    for i, tag in enumerate([*tags.tolist(), 0]):
        if start is not None and (tag == 0 or tag % 2 == 1 or tag != 2 * kind + 2):
            if start > 0 and i < len(tags):  # else a neighbouring window has all of it
                spans.append((kind, start, i, float(sure[start:i].sum())))
            start = None
        if tag % 2 == 1:
            start, kind = i, tag // 2
    return spans


def reconcile(spans: list[tuple[int, int, int, float]]) -> list[tuple[int, int, int, float]]:
    """Non-overlapping spans with the highest total score."""
    spans = sorted(set(spans), key=lambda s: (s[2], s[1], s[0]))
    ends, best = [s[2] for s in spans], [(0.0, None)]
    for i, span in enumerate(spans):
        before = bisect_right(ends, span[1], 0, i)
        taken = best[before][0] + span[3]
        best.append((taken, before) if taken > best[i][0] else (best[i][0], None))
    chosen, i = [], len(spans)
    while i:
        before = best[i][1]
        if before is None:
            i -= 1
        else:
            chosen.append(spans[i - 1])
            i = before
    return chosen[::-1]


def _possible(kind: str, text: str, start: int, end: int) -> bool:
    """Whether a tagged span has the ends, and the count or value of digits, of its kind."""
    value = text[start:end]
    if text[start - 1:start].isalnum() or text[end:end + 1].isalnum():
        return False
    if kind == "card":
        return is_card(value)
    if kind == "phone":
        return 9 <= len(digits(value)) <= 15 and not re.search("[A-Za-z]", value)
    if kind == "ip":
        return _IP.fullmatch(value) is not None and is_ip(value)
    return re.search(r"@|\bat\b", value) is not None and re.search(r"\.\w|\bdot\b", value) is not None


def find_by_tagger(texts: list[str], taken: list[list[tuple[str, int, int]]], tagger: CharTagger,
                   batch: int = 512) -> list[list[tuple[str, int, int]]]:
    """Further spans of each text, outside those already ``taken``."""
    places = [(row, k * STRIDE) for row, text in enumerate(texts)
              for k in sorted({w for m in _PLACES.finditer(text)
                               for w in (m.start() // STRIDE - 1, m.start() // STRIDE)})]
    found: dict[int, list] = {}
    for begin in range(0, len(places), batch):
        part = places[begin:begin + batch]
        # A window before the text's first character begins with padding.
        tags, sure = tagger.decode(codes(
            [" " * max(0, -at) + texts[row][max(0, at):at + WIDTH] for row, at in part], WIDTH))
        for i in np.flatnonzero(tags.any(axis=1)):
            row, at = part[i]
            found.setdefault(row, []).extend(
                (kind, at + a, at + b, s) for kind, a, b, s in window_spans(tags[i], sure[i]))
    result = [[] for _ in texts]
    for row, spans in found.items():
        for kind, start, end, score in reconcile(spans):
            if (score >= MIN_SURE * (end - start) and _possible(KINDS[kind], texts[row], start, end)
                    and not any(a < end and start < b for _, a, b in taken[row])):
                result[row].append((KINDS[kind], start, end))
    return result


def find_personal_data(docs: DataFrame, tagger: CharTagger, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``id, spans`` for every row: spans by start, then kind as in ``KINDS``.

    A null or empty text has no spans; repeated rows each get a row.
    """
    shipped = docs.sparkSession.sparkContext.broadcast((tagger.p, tagger.hidden))
    schema = spans_schema(id_col, docs.schema[id_col].dataType)

    def scan(batches):
        own = CharTagger(1 + 2 * len(KINDS))
        own.p, own.hidden = shipped.value
        for batch in bounded(batches, text_col):
            texts = texts_of(batch, text_col).to_pylist()
            ruled = [find_by_rule(text) for text in texts]
            rows = []
            for rule, more in zip(ruled, find_by_tagger(texts, ruled, own), strict=True):
                spans = [(*s, True) for s in rule] + [(*s, False) for s in more]
                spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                rows.append([{"kind": k, "start": a, "end": b, "by_rule": r}
                             for k, a, b, r in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, SPANS_ARROW)],
                                             [id_col, "spans"])

    return docs.select(id_col, text_col).mapInArrow(scan, schema)
