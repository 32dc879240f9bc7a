"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of a text's terms, so it can't tell an
insult aimed at a group from the two apart.  Here every term also has a short
vector, and every pair of terms adds the product of its vectors.  Terms are
words and their first letters, known by their 64-bit hashes alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tidewater.llm.text_batches import bounded, texts_of

_WORD = re.compile(r"\w+")
STEM = 4  # letters


def hashed_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of all texts in a row, and where each text's terms begin."""
    import xxhash

    known: dict[str, int] = {}
    rows = []
    for text in texts:
        terms = set(_WORD.findall(text.lower()))
        terms |= {word[:STEM] + "-" for word in terms if len(word) >= STEM}
        for term in terms.difference(known):
            known[term] = xxhash.xxh3_64_intdigest(term)
        rows.append(np.fromiter(map(known.__getitem__, terms), np.uint64, len(terms)))
    ends = np.cumsum([0, *map(len, rows)])
    return np.concatenate([np.zeros(0, np.uint64), *rows]), ends


@dataclass
class FactorizationMachine:
    """``bias + sum of weights + sum over pairs of the products of their vectors``.

    ``terms`` holds the sorted hashes that count; all others add nothing.
    """

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def known(self, terms: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the terms that count, and the text of each."""
        text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        at = np.minimum(np.searchsorted(self.terms, terms), max(0, len(self.terms) - 1))
        counts = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        return at[counts], text[counts]

    def raw(self, at: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Sums before the logistic function, and the summed vectors of each text."""
        summed = np.stack([np.bincount(text, v[at], n) for v in self.vectors.T], axis=1)
        squares = np.bincount(text, np.square(self.vectors).sum(axis=1)[at], n)
        pairs = (np.square(summed).sum(axis=1) - squares) / 2
        return self.bias + np.bincount(text, self.weights[at], n) + pairs, summed

    def score(self, texts: list[str]) -> np.ndarray:
        """How likely each text is toxic, from 0 to 1."""
        raw, _ = self.raw(*self.known(*hashed_terms(texts)), len(texts))
        return _logistic(raw)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def telling_terms(terms: np.ndarray, ends: np.ndarray, labels: np.ndarray, max_terms: int,
                  min_texts: int, min_score: float) -> np.ndarray:
    """Sorted terms whose share differs between toxic and other texts.

    The difference is measured in standard deviations of what chance gives.
    """
    found, place, texts_with = np.unique(terms, return_inverse=True, return_counts=True)
    toxic = np.bincount(place, np.repeat(labels, np.diff(ends)), len(found))
    n, n_toxic = len(labels), labels.sum()
    if not 0 < n_toxic < n:
        return found[:0]
    share = texts_with / n
    chance = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / (n - n_toxic))) + 1e-9
    score = np.abs(toxic / n_toxic - (texts_with - toxic) / (n - n_toxic)) / chance
    best = np.argsort(-score, kind="stable")[:max_terms]
    return np.sort(found[best[(score[best] >= min_score) & (texts_with[best] >= min_texts)]])


def fit_machine(terms: np.ndarray, ends: np.ndarray, labels: np.ndarray, factors: int = 4,
                max_terms: int = 1 << 14, min_texts: int = 3, min_score: float = 4.0,
                passes: int = 30, batch: int = 256, rate: float = 0.05, shrink: float = 1e-3,
                seed: int = 0) -> FactorizationMachine:
    """Fit to texts given by :func:`hashed_terms`, and their labels of 0 and 1.

    Only :func:`telling_terms` take part, so that a long text can't add up to
    toxic from many terms without a bearing on it.  ``shrink`` is the weight of
    the squared parameters in the loss.
    """
    chosen = telling_terms(terms, ends, labels, max_terms, min_texts, min_score)
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3)
    fm = FactorizationMachine(chosen, float(np.log(share / (1 - share))), np.zeros(len(chosen)),
                              rng.normal(0, 0.01, (len(chosen), factors)))
    at, text = fm.known(terms, ends)
    begins = np.searchsorted(text, np.arange(len(labels) + 1))
    params = np.column_stack([fm.weights, fm.vectors])
    mean, spread, step = np.zeros_like(params), np.zeros_like(params), 0
    for _ in range(passes):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            sizes = begins[rows + 1] - begins[rows]
            own = np.repeat(begins[rows] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            ids, local = at[own], np.repeat(np.arange(len(rows)), sizes)
            fm.weights, fm.vectors = params[:, 0], params[:, 1:]
            raw, summed = fm.raw(ids, local, len(rows))
            error = (_logistic(raw) - labels[rows]) / len(rows)
            used, place = np.unique(ids, return_inverse=True)
            total = np.bincount(place, error[local], len(used))
            grads = shrink / len(labels) * params
            grads[used] += np.column_stack([total, *(
                np.bincount(place, (error * s)[local], len(used)) - v * total
                for s, v in zip(summed.T, fm.vectors[used].T, strict=True))])
            step += 1
            fm.bias -= rate * 10 * error.sum()
            mean = 0.9 * mean + 0.1 * grads
            spread = 0.99 * spread + 0.01 * np.square(grads)
            params = params - rate * mean / (1 - 0.9 ** step) / (
                np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
    fm.weights, fm.vectors = params[:, 0].copy(), params[:, 1:].copy()
    return fm


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", max_rows: int = 8000,
                   max_chars: int = 20_000, **settings) -> FactorizationMachine:
    """Fit a machine to at most ``max_rows`` labelled documents.

    They are those with the smallest hashes of their ids.  Texts of more than
    ``max_chars`` characters and rows without a label are not learned from.
    Without any rows, the machine gives every text the same low score.
    """
    chosen = (labels.where(F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("id"), (F.col(label_col) == 1).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "label").limit(max_rows))
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .where(F.length("text") <= max_chars)
            .join(F.broadcast(chosen), "id"))  # max_rows at most

    def split(batches):
        for batch in bounded(batches, "text"):
            terms, ends = hashed_terms(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(terms.view(np.int64)))],
                ["id", "label", "terms"])

    table = rows.select("id", "label", "text").mapInArrow(
        split, rows.select("id", "label").schema.add("terms", ArrayType(LongType()))).toArrow()
    table = table.take(pc.sort_indices(table, [("id", "ascending"), ("label", "ascending")]))
    lists = table.column("terms").combine_chunks()
    terms = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    return fit_machine(terms, ends.astype(np.int64),
                       table.column("label").to_numpy().astype(np.float64), **settings)


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id, score`` for every row; a null text scores like an empty one."""
    shipped = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches):
        for batch in bounded(batches, "text", 4 << 20):
            scores = shipped.value.score(texts_of(batch, "text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(score, rows.select("id").schema.add("score", "double"))
            .withColumnRenamed("id", id_col))
