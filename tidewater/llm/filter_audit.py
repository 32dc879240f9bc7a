"""What each text filter removes, in every order the filters can be applied in.

Every filter keeps a sorted posting list of the ids it rejects.  A document that
an earlier filter removed is out of reach for a later one, so the effect of a
filter after any set of others is the difference between its list and the
union of theirs.  Lists are cut into ranges of ids, which tasks merge on their
own; the sizes add up to those of the whole corpus.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.scratch import Scratch
from tidewater.llm.text_batches import bounded, words_of

FILTERS = "ABCDE"
SYMBOLS = "[#$%&*|]"
COUNTS = ("removed", "good_lost", "toxic_lost")
# Stand in place of a filter's number where a size is that of a union or of a whole part.
UNION, DOCUMENTS = len(FILTERS), len(FILTERS) + 1


def gallop(ids: list[int], start: int, target: int) -> int:
    """Where the first id from ``start`` on stands that is not below ``target``."""
    step = 1
    while start + step <= len(ids) and ids[start + step - 1] < target:
        start, step = start + step, 2 * step
    return bisect_left(ids, target, start, min(start + step, len(ids)))


def union(lists: list[list[int]]) -> list[int]:
    """All ids of some sorted lists, merged run by run."""
    merged: list[int] = []
    heads = [(ids[0], n, 0) for n, ids in enumerate(lists) if ids]
    heapify(heads)
    while heads:
        _, n, at = heappop(heads)
        ids = lists[n]
        stop = gallop(ids, at, heads[0][0]) if heads else len(ids)
        merged += ids[at:stop]
        # An id that heads another list too is left to that list.
        at = max(stop, at + 1)
        if at < len(ids):
            heappush(heads, (ids[at], n, at))
    return merged


def difference(ids: list[int], others: list[int]) -> list[int]:
    """The ids of one sorted list that are missing in another."""
    left: list[int] = []
    at = there = 0
    while at < len(ids):
        there = gallop(others, there, ids[at])
        if there == len(others):
            return left + ids[at:]
        stop = gallop(ids, at, others[there])
        left += ids[at:stop]
        at = stop + (stop < len(ids) and ids[stop] == others[there])
    return left


def failures(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Whether each text fails filters A to D; a null text counts as empty.

    A: under 50 words.  B: under 65 % distinct words.  C: over 5 % capital
    letters.  D: one of the symbols ``#$%&*|``.
    """
    texts = batch.column("text").fill_null("")
    flat, offsets = words_of(texts)
    n_words = np.diff(offsets)
    pairs = np.repeat(np.arange(len(texts)), n_words) * max(1, len(flat.dictionary))
    distinct = np.unique(pairs + flat.indices.to_numpy(zero_copy_only=False))
    n_distinct = np.bincount(distinct // max(1, len(flat.dictionary)), minlength=len(texts))
    capitals = pc.count_substring_regex(texts, "[A-Z]").to_numpy(zero_copy_only=False)
    length = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    return [n_words < 50, 100 * n_distinct < 65 * n_words, 100 * capitals > 5 * length,
            pc.match_substring_regex(texts, SYMBOLS).to_numpy(zero_copy_only=False)]


def _filter_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, part, digest, fails`` of every document; bit n of ``fails`` is filter n."""
    schema = docs.select("doc_id", "part", "digest").schema.add("fails", "integer")

    def check(batches):
        for batch in bounded(batches, "text", 4 << 20):
            bits = sum(f.astype(np.int32) << n for n, f in enumerate(failures(batch)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "part", "digest")), pa.array(bits, pa.int32())],
                schema.names)

    return docs.mapInArrow(check, schema)


def _sizes(lists: list[list[int]], marked: list[list[int]]) -> Iterator[tuple]:
    """For every set of filters: how much its union holds, and what each other
    filter removes after it, in all and from each of the ``marked`` lists."""
    numbers = range(len(lists))
    for size in range(len(lists) + 1):
        for before in combinations(numbers, size):
            gone, key = union([lists[n] for n in before]), sum(1 << n for n in before)
            yield (UNION, key, len(gone), *[0] * len(marked))
            for n in set(numbers) - set(before):
                removed = difference(lists[n], gone)
                yield (n, key, len(removed),
                       *(len(removed) - len(difference(removed, ids)) for ids in marked))


def _merge_ranges(batches):
    """Sizes per part of a task's sorted rows; every batch is a range of ids."""
    for batch in batches:
        parts = batch.column("part").dictionary_encode()
        codes = parts.indices.to_numpy(zero_copy_only=False)
        fails, good, toxic = (batch.column(c).to_numpy(zero_copy_only=False)
                              for c in ("fails", "good", "toxic"))
        rows = []
        for code in np.unique(codes):
            own, part = codes == code, parts.dictionary[int(code)].as_py()

            def listed(which):
                # Ids by their place in the range: in order, and apart if repeated.
                return np.flatnonzero(own & which).tolist()

            lists = [listed(fails >> n & 1 == 1) for n in range(len(FILTERS))]
            rows.append((part, DOCUMENTS, 0, int(own.sum()), 0, 0))
            rows += [(part, *sizes) for sizes in _sizes(lists, [listed(good), listed(toxic)])]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                             ["part", "filter", "before", *COUNTS])


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", part_col: str = "source") -> DataFrame:
    """What five text filters remove from every part, in each of their 120 orders.

    Filters A to D are those of :func:`failures`; E rejects a text that equals
    that of a document with a smaller id, in any part.  Returns ``part,
    filter_order, step`` and, for the filter at that step: ``kept`` documents
    after it, those ``removed`` by it, ``redundant`` ones (rejected, but removed
    before), ``unique_fails`` (rejected by no other filter), ``good_lost`` and
    ``toxic_lost`` (removed, and marked ``quality`` or ``toxic`` in ``labels``),
    and ``shapley``, what it removes summed over all orders.

    A null part is the empty part, a null text the empty text.  Repeated rows
    each count as documents, and don't make each other copies.  A null id counts
    as larger than all others.  A document with several labels has each mark that one
    of them gives it.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "filter_audit")
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    checked = scratch.store("checked", _filter_texts(
        texts.select("doc_id", "text", "part", F.unhex(F.sha2(text, 256)).alias("digest"))))

    # The id is part of the key: one text may be that of a third of all documents.
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select(
        F.col("digest").alias("first_digest"), F.col("doc_id").alias("first_id"))
    marks = labels.groupBy(F.col("doc_id").alias("label_id")).agg(
        *[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(c) for c in ("quality", "toxic")])
    is_copy = F.when(F.col("first_digest").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    listed = scratch.store("listed", checked.join(
        first, (F.col("digest") == F.col("first_digest"))
        & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
        .join(marks, F.col("doc_id") == F.col("label_id"), "left")
        .select("part", "doc_id", F.col("fails").bitwiseOR(is_copy).alias("fails"),
                F.coalesce("quality", F.lit(False)).alias("good"),
                F.coalesce("toxic", F.lit(False)).alias("toxic")))
    sizes = (listed.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
             .mapInArrow(_merge_ranges, "part string, filter long, before long, "
                         + ", ".join(f"{c} long" for c in COUNTS))
             .groupBy("part", "filter", "before").agg(*[F.sum(c).alias(c) for c in COUNTS]))
    return _report(sizes)


def _key(which, before):
    """One number for a filter, or its stand-in, and a set of earlier filters."""
    return which * (1 << len(FILTERS)) + before


def _steps() -> Column:
    """Every order of the filters, step by step, with the keys of the sizes it needs."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        for at, n in enumerate(order):
            before = sum(1 << earlier for earlier in order[:at])
            steps.append({"filter_order": "".join(FILTERS[i] for i in order), "step": at + 1, "n": n,
                          "here": _key(n, before), "gone": _key(UNION, before | 1 << n)})
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, "
                                                 "n: int, here: long, gone: long>>")


def _report(sizes: DataFrame) -> DataFrame:
    """One row per part, order and step from the sizes of all unions and differences."""
    every = (1 << len(FILTERS)) - 1

    def removed(key):
        return F.element_at("sizes", key)["removed"]

    def in_all_orders(n):
        return F.aggregate(F.filter(_steps(), lambda s: s["n"] == n), F.lit(0).cast("long"),
                           lambda total, s: total + removed(s["here"]))

    # A part has one size for each of its 113 keys.
    parts = sizes.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct(
        _key(F.col("filter"), F.col("before")), F.struct(*COUNTS)))).alias("sizes"))
    filters = F.array(*[F.named_struct(
        F.lit("rejected"), removed(F.lit(_key(n, 0)).cast("long")),
        F.lit("unique_fails"), removed(F.lit(_key(n, every ^ (1 << n))).cast("long")),
        F.lit("shapley"), in_all_orders(n)) for n in range(len(FILTERS))])
    return (parts.select("part", "sizes", filters.alias("filters"),
                         removed(F.lit(_key(DOCUMENTS, 0)).cast("long")).alias("documents"))
            .select("*", F.explode(_steps()).alias("s"))
            .select("part", "documents", "s.filter_order", "s.step",
                    F.element_at("sizes", F.col("s.here")).alias("here"),
                    removed(F.col("s.gone")).alias("gone"), F.get("filters", F.col("s.n")).alias("f"))
            .select("part", "filter_order", "step", (F.col("documents") - F.col("gone")).alias("kept"),
                    "here.removed", (F.col("f.rejected") - F.col("here.removed")).alias("redundant"),
                    "f.unique_fails", "here.good_lost", "here.toxic_lost", "f.shapley"))
