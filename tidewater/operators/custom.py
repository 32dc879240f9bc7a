"""Operators that run a caller's logic: per-task setup, folds, accumulators,
window functions.

Each prefers Column expressions, which stay in the JVM, and falls back to
Arrow-batched pandas only for logic that Spark cannot express.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidewater.operators.ordered import width_for_rows

log = logging.getLogger("tidewater.custom")


@dataclass
class TaskInfo:
    """What a mapping function may know about the task running it."""
    name: str
    index: int
    attempt: int
    resources: Any = None
    extra: dict = field(default_factory=dict)


def current_task() -> TaskInfo:
    from pyspark import TaskContext
    ctx = TaskContext.get()
    if ctx is None:
        return TaskInfo("driver", 0, 0)
    return TaskInfo(f"stage-{ctx.stageId()}-partition-{ctx.partitionId()}",
                    ctx.partitionId(), ctx.attemptNumber())


def map_with_setup(df: DataFrame, fn: Callable[[pd.DataFrame, TaskInfo], pd.DataFrame],
                   schema: StructType | str,
                   setup: Callable[[TaskInfo], Any] | None = None,
                   teardown: Callable[[TaskInfo], None] | None = None,
                   report: Callable[[TaskInfo, str], pd.DataFrame] | None = None) -> DataFrame:
    """Map Arrow batches with ``fn(batch, task)``; setup and teardown once per task.

    ``setup(task)`` runs before the task's first batch and its return value
    is ``task.resources``; ``teardown(task)`` runs after the last batch, even
    on failure.  Both are logged with the task's name and index.  On a
    stream, each micro-batch is a new task, so setup repeats per batch.

    ``report(task, "setup")`` and ``report(task, "teardown")`` may add rows to the
    output, after either has run.  As Spark keeps the output of one attempt
    only, a stored result holds one report of each per task, also if the task
    failed and ran again.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = current_task()
        log.info("setup of task %s (index %d)", task.name, task.index)
        task.resources = setup(task) if setup else None
        try:
            if report:
                yield report(task, "setup")
            for batch in batches:
                yield fn(batch, task)
        finally:
            if teardown:
                teardown(task)
            log.info("teardown of task %s (index %d)", task.name, task.index)
        if report:
            yield report(task, "teardown")
    return df.mapInPandas(run, schema)


def fold_items(items: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Ordered left fold of an array, seeded with its first element.

    ``step(acc, x)`` returns a value of the element type -- the same type in
    and out, as a reduce function has.  Runs in the JVM.
    """
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))),
                       F.element_at(items, 1), step)


def window_fold(df: DataFrame, group: Sequence[Column | str], item: Column,
                step: Callable[[Column, Column], Column], order: str = "seq") -> DataFrame:
    """Reduce every group (a key, a window, or both) with ``step`` in ``order``.

    The group's elements are gathered in order, so groups must be bounded
    (a time or count window); :func:`running_fold` folds whole keys.
    """
    gathered = df.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("_o"), item.alias("_x"))))
        .alias("_items"))
    items = F.transform(F.col("_items"), lambda e: e["_x"])
    return gathered.select(*[c for c in gathered.columns if c != "_items"],
                           fold_items(items, step).alias("result"))


def running_fold(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                 combine: Callable[[tuple, tuple], tuple], order: str = "seq") -> DataFrame:
    """At every row, all ``values`` of its key so far, folded with ``combine``.

    ``combine(a, b)`` takes two tuples of ``values`` and returns one; ``a`` comes
    first in ``order``.  It must be associative, as each key is cut into segments:
    they are folded side by side, and what came before a segment is added to its
    rows afterwards.  So a busy key is spread over many tasks.

    ``order`` is a whole number, unique per key.  Null keys are a key of their
    own, and null values reach ``combine`` as None.  Returns ``keys``, ``order`` and
    the folded ``values``.
    """
    width = width_for_rows(df, F.col(order))
    names = [*keys, "_seg", order, *values]
    rows = df.withColumn("_seg", F.floor(F.col(order) / F.lit(width))).select(*names)
    types = {f.name: f.dataType for f in rows.schema}
    folded = _fold_sorted(rows, [*keys, "_seg"], order, values, combine)
    totals = folded.groupBy(*keys, "_seg").agg(
        F.max_by(F.struct(*values), order).alias("total")).select(*keys, "_seg", "total.*")
    # What a segment adds is known to all later ones: fold the totals, then move them on by one.
    upto = _fold_sorted(totals, keys, "_seg", values, combine)
    following = Window.partitionBy(*keys).orderBy("_seg")
    before = upto.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                         F.lead("_seg").over(following).alias("_next"),
                         F.struct(*values).alias("_before")).where(F.col("_next").isNotNull())
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    joined = folded.join(before, reduce(and_, same, F.col("_seg") == F.col("_next")), "left")

    def add_before(batches):
        for batch in batches:
            own = zip(*(batch.column(v).to_pylist() for v in values), strict=True)
            sums = [b if a is None else combine(tuple(a.values()), b)
                    for a, b in zip(batch.column("_before").to_pylist(), own, strict=True)]
            yield _with_values(batch, [*keys, order], values, sums)

    output = StructType([StructField(n, types[n]) for n in [*keys, order, *values]])
    return joined.select(*keys, order, *values, "_before").mapInArrow(add_before, output)


def _with_values(batch: pa.RecordBatch, kept: Sequence[str], values: Sequence[str],
                 rows: list[tuple]) -> pa.RecordBatch:
    """The columns ``kept`` of a batch, and new ``values`` of the same types."""
    new = zip(*rows, strict=True) if rows else [()] * len(values)
    columns = [pa.array(c, batch.schema.field(v).type) for v, c in zip(values, new, strict=True)]
    return pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), *columns],
                                      [*kept, *values])


def _fold_sorted(rows: DataFrame, keys: Sequence[str], order: str, values: Sequence[str],
                 combine: Callable[[tuple, tuple], tuple]) -> DataFrame:
    """Running fold per key in one pass over sorted rows; a task holds one batch."""
    def run(batches):
        key = total = None
        for batch in batches:
            folded = []
            own = zip(*(batch.column(k).to_pylist() for k in keys), strict=True)
            items = zip(*(batch.column(v).to_pylist() for v in values), strict=True)
            for here, item in zip(own, items, strict=True):
                total = combine(total, item) if here == key else item
                key = here
                folded.append(total)
            yield _with_values(batch, [c for c in batch.schema.names if c not in values],
                               values, folded)

    kept = [c for c in rows.columns if c not in values]
    ordered = rows.select(*kept, *values).repartition(*keys).sortWithinPartitions(*keys, order)
    return ordered.mapInArrow(run, ordered.schema)


@dataclass
class Accumulator:
    """An aggregate with separate input, state and output.

    ``add`` maps an input row to the partial state contributed by that row
    (Column expressions), ``merge`` names a Spark aggregate for each state
    field (``sum``, ``min``, ``max``, ``count``...), and ``result`` builds the
    output from the merged state fields.  Because ``merge`` uses Spark's own
    aggregates, partial states combine map-side and merge correctly in any
    order -- sessions and sliding windows included.
    """
    add: dict[str, Column]
    merge: dict[str, Callable[[Column], Column]]
    result: Callable[[dict[str, Column]], Column]


def window_aggregate(df: DataFrame, group: Sequence[Column | str], acc: Accumulator,
                     with_bounds: str | None = None) -> DataFrame:
    """Aggregate each group with ``acc``; optionally tag with window bounds.

    ``with_bounds`` names a window struct column in ``group`` whose ``start``
    and ``end`` are added to the output.
    """
    staged = df.withColumns({f"_in_{n}": e for n, e in acc.add.items()})
    agg = staged.groupBy(*group).agg(*[m(F.col(f"_in_{n}")).alias(f"_st_{n}")
                                      for n, m in acc.merge.items()])
    state = {n: F.col(f"_st_{n}") for n in acc.merge}
    keep = [c for c in agg.columns if not c.startswith("_st_")]
    out = agg.select(*keep, acc.result(state).alias("result"))
    if with_bounds:
        out = out.withColumn("window_start", F.col(f"{with_bounds}.start")) \
                 .withColumn("window_end", F.col(f"{with_bounds}.end"))
    return out


def window_process(windows: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                   schema: StructType | str) -> DataFrame:
    """Run ``fn`` over windows that each carry key, bounds and ``items``.

    ``windows`` is the output of a contents operator (one row per key and
    window, readings in ``items``).  ``fn`` receives Arrow batches of such
    rows and may emit any number of rows per window; the same plan works on
    tables and streams.
    """
    return windows.mapInPandas(lambda it: (fn(b) for b in it), schema)
