"""Benchmark passages in training texts, found despite changed words.

Spaced seeds are fixed masks over a run of words: some positions count, the
others are ignored.  A passage with a substituted word still matches under a
mask that ignores its position.  Seeds of the benchmark are joined with those
of the texts, and around every hit the two word sequences are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tidewater.llm.text_batches import bounded, texts_of, words_of
from tidewater.session import new_run_dir

# Positions that count.  Whichever three of 13 words are changed, one mask fits
# the others somewhere.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 4, 7, 8), (0, 2, 3, 6, 7, 9), (0, 1, 4, 6, 8, 9),
         (0, 1, 2, 4, 6, 7), (0, 1, 4, 8, 9, 10), (0, 1, 2, 3, 5, 6))
# The same for a quarter of the words of items of 6 to 12 words.
SHORT_MASKS = ((0, 1, 2, 4), (0, 3, 4, 5), (0, 1, 3, 6))
SHORT_WORDS, EXACT_WORDS = 12, 5  # the longest items of each class
BLOCK_WORDS = 2_000_000  # benchmark words held in a task at a time: tens of MB
TABLE_BITS = 22  # at most, of a table that rules out most seeds of texts
PART_BYTES = 2 << 20  # of texts searched at a time; that takes many times their size
PUNCTUATION = r"[^\p{L}\p{N}\s]+"


def word_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words in lower case without punctuation, and text offsets."""
    import xxhash

    plain = pc.utf8_lower(pc.replace_substring_regex(texts, PUNCTUATION, " "))
    words, offsets = words_of(plain)
    known = words.dictionary.to_pylist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in known), np.uint64, len(known))
    return hashes[words.indices.to_numpy()], offsets


def seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """A hash of the counted words for every place the mask fits."""
    count = max(0, len(words) - mask[-1])
    total = np.zeros(count, np.uint64)
    for i, at in enumerate(mask):
        total += words[at:at + count] * np.uint64(2 * i + 0x9E3779B97F4A7C15)
    return total ^ (total >> np.uint64(29))


def masks_by_length(longest: int) -> Iterator[tuple[tuple[int, ...], int, int]]:
    """``(mask, fewest words, most words)`` of the items each mask is for.

    Items of up to ``EXACT_WORDS`` words have one mask that counts every word.
    """
    yield from ((tuple(range(n)), n, n) for n in range(1, EXACT_WORDS + 1))
    yield from ((mask, EXACT_WORDS + 1, SHORT_WORDS) for mask in SHORT_MASKS)
    yield from ((mask, SHORT_WORDS + 1, longest) for mask in MASKS)


class SeedIndex:
    """Seeds of benchmark items of ``min_words`` or more, to look up those of texts."""

    def __init__(self, items: list[int], texts: pa.Array, min_words: int = 1):
        words, offsets = word_numbers(texts)
        self.items, self.words, self.offsets = np.array(items, np.int64), words, offsets
        sizes = np.diff(offsets)
        owner = np.repeat(np.arange(len(items)), sizes)
        size = sizes[owner]  # of the item that each word belongs to
        self._masks = []
        for mask, fewest, most in masks_by_length(len(words)):
            found = seeds(words, mask)
            last, size_here = np.arange(len(found)) + mask[-1], size[:len(found)]
            inside = np.flatnonzero((owner[:len(found)] == owner[last]) & (size_here <= most)
                                    & (size_here >= max(fewest, min_words)))
            if not len(inside):
                continue
            inside = inside[np.argsort(found[inside], kind="stable")]
            # Of 64 places or more for each seed, so that most texts' seeds end here.
            bits = min(TABLE_BITS, len(inside).bit_length() + 6)
            table = np.zeros(1 << bits, bool)
            table[found[inside] >> np.uint64(64 - bits)] = True
            self._masks.append((mask, found[inside], inside, table, np.uint64(64 - bits)))

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Rows ``(place in words, place in the items)`` with equal seeds."""
        rows = [np.empty((0, 2), np.int64)]
        for mask, known, places, table, shift in self._masks:
            found = seeds(words, mask)
            at = np.flatnonzero(table[found >> shift])
            first = np.searchsorted(known, found[at])
            count = np.searchsorted(known, found[at], "right") - first
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            rows.append(np.stack([np.repeat(at, count),
                                  places[np.repeat(first, count) + step]], axis=1))
        return np.concatenate(rows)

    def matches(self, words: np.ndarray, offsets: np.ndarray, window: int, min_share: float
                ) -> Iterator[tuple[int, int, int, float]]:
        """``(text, item, first word, share)`` of the best match of each pair.

        The item is laid on the text as the hit says.  It matches if, in some
        run of ``window`` words or in the whole item if shorter, at least
        ``min_share`` of the words are equal.
        """
        hits = self.hits(words)
        if not len(hits):
            return
        text = np.searchsorted(offsets, hits[:, 0], "right") - 1
        item = np.searchsorted(self.offsets, hits[:, 1], "right") - 1
        shift = hits[:, 0] - hits[:, 1]
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for t, i, by in np.unique(np.stack([text, item, shift], axis=1), axis=0).tolist():
            begin, end = self.offsets[i], self.offsets[i + 1]
            low, high = max(begin, offsets[t] - by), min(end, offsets[t + 1] - by)
            size = min(window, end - begin)
            if high - low < size:
                continue
            equal = np.cumsum(np.concatenate([[0], self.words[low:high] == words[low + by:high + by]]))
            runs = equal[size:] - equal[:-size]
            share, place = runs.max() / size, int(runs.argmax())
            if share >= min_share and share > best.get((t, i), (0, 0))[0]:
                best[t, i] = share, int(low + by + place - offsets[t])
        for (t, i), (share, place) in best.items():
            yield t, i, place, float(share)


def _item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[pa.Table]:
    """The benchmark in blocks of at most ``BLOCK_WORDS`` words, or one item."""
    spark = benchmark.sparkSession
    path = new_run_dir(spark, "benchmark_blocks")
    rows = benchmark.select(F.col(id_col).cast("long").alias("item"),
                            F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = (rows.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0)
    blocks = max(1, -(-2 * words // BLOCK_WORDS))
    (rows.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
     .write.partitionBy("block").parquet(path))
    stored = spark.read.schema("item long, text string, block long").parquet(path)
    for block in range(blocks):
        yield stored.where(F.col("block") == block).select("item", "text").toArrow()


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                            min_share: float = 0.75, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text", min_words: int = 1) -> DataFrame:
    """``id, item, first_word, share`` for every document and item that match.

    ``share`` is the part of equal words in the best run of ``window`` words,
    which begins at word ``first_word`` of the document.  Items of up to five
    words must be there unchanged.  Items of fewer than ``min_words`` words, and
    null texts on either side, match nothing.
    Repeated rows of either table give repeated matches.

    The benchmark is searched in blocks of bounded size; each reads the
    documents once, without a shuffle.
    """
    context = docs.sparkSession.sparkContext
    id_field = StructField(id_col, docs.schema[id_col].dataType)
    schema = StructType([id_field, StructField(item_col, LongType()),
                         StructField("first_word", LongType()), StructField("share", DoubleType())])

    def search(shipped):
        def find(batches):
            items, texts = shipped.value
            index = SeedIndex(items, pa.array(texts, pa.string()), min_words)
            for batch in bounded(batches, text_col, PART_BYTES):
                words, offsets = word_numbers(texts_of(batch, text_col))
                found = list(index.matches(words, offsets, window, min_share))
                rows, item, place, share = zip(*found, strict=True) if found else ((),) * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())),
                     pa.array(index.items[list(item)]), pa.array(place, pa.int64()),
                     pa.array(share, pa.float64())], [id_col, item_col, "first_word", "share"])

        return docs.select(id_col, text_col).mapInArrow(find, schema)

    result = None
    for block in _item_blocks(benchmark, item_col, item_text_col):
        found = search(context.broadcast((block["item"].to_pylist(), block["text"].to_pylist())))
        result = found if result is None else result.union(found)
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", min_words: int = 5, **options) -> DataFrame:
    """The rows of ``docs`` without a benchmark passage, unchanged.

    Items of fewer than ``min_words`` words are left out, as clean documents hold
    them too.
    Rows are told apart by id and text, so of rows with one id only those with
    the passage go.
    """
    key = F.xxhash64(F.col(id_col), F.lit("|"), F.col(text_col))
    keyed = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    spark = docs.sparkSession
    path = new_run_dir(spark, "contaminated_documents")
    (find_benchmark_passages(keyed.select("key", F.col(f"doc.{text_col}").alias("text")),
                             benchmark, id_col="key", text_col="text", min_words=min_words, **options)
     .select("key").distinct().write.parquet(path))
    # Stored first, so that a short list is broadcast and the texts stay put.
    return keyed.join(spark.read.schema("key long").parquet(path), "key", "left_anti").select("doc.*")
