"""Event-time groups on a stream: kept open across micro-batches, emitted once closed.

The watermark before a reading is the largest event time of all earlier
readings minus a delay.  ``withWatermark`` moves only between micro-batches, so
what it drops depends on where they are cut.  Here each batch works out the
watermark before every reading, continuing from the batches before it, and
results are the same however the input is cut.

``<run_dir>/open/version=<n>`` holds the groups still open after batch ``n`` and
``<run_dir>/progress/version=<n>`` how far the stream has come.  Both are
written anew if a batch runs again, like the outputs, so a replay changes
nothing and a restart continues where the last batch ended.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.lateness import assign_windows, is_late
from tidewater.operators.ordered import (MAX_UNKEYED_ROWS, partitions_for_rows,
                                         running_max_before, width_for_rows)
from tidewater.operators.readings import event_time
from tidewater.sinks.files import stream_foreach_batch

# (readings with watermark_ts and segment, groups still open or None) -> groups with end_ts
Merge = Callable[[DataFrame, DataFrame | None], DataFrame]
Outputs = dict[str, Callable[[DataFrame], DataFrame]]

READINGS_PER_TASK = 1_000_000
PARTITIONS = "spark.sql.shuffle.partitions"


def close_groups(stream: DataFrame, run_dir: str, merge: Merge, outputs: Outputs,
                 delay_seconds: int, order: Sequence[str] = ("seq",), drop_repeats: bool = True,
                 prepare: Callable[[DataFrame, int], DataFrame] | None = None,
                 order_number: Callable[[], Column] | None = None, available_now: bool = True):
    """Write ``outputs`` of all groups that close, to ``<run_dir>/<name>``.

    ``merge`` adds a batch's readings to the open groups.  A group closes when
    its ``end_ts`` is at or below the watermark.  ``prepare(batch, batch_id)``
    turns a batch into readings first.  Readings without a time are left out.

    Batches must follow each other in ``order``.  With ``drop_repeats``, a row
    whose first order column isn't above that of all earlier batches is a
    repeated delivery, and so is one equal to its neighbour.  ``order_number``
    gives a number that rises with the order where its first column is none.
    """
    number = order_number or (lambda: F.col(order[0]))

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = largest = still_open = None
        if batch_id:
            last, largest = spark.read.parquet(f"{run_dir}/progress/version={batch_id - 1}").first()
            still_open = spark.read.parquet(f"{run_dir}/open/version={batch_id - 1}")
        rows = prepare(batch, batch_id) if prepare else batch
        rows = rows.where(event_time("ts").isNotNull())
        if drop_repeats and last is not None:
            rows = rows.where(number() > last)
        rows.persist()
        partitions = spark.conf.get(PARTITIONS)
        try:
            *here, count = rows.agg(F.max(number()), F.max("ts"), F.count("*")).first()
            # A longer batch is grouped by more tasks, so that the readings of a task don't grow.
            spark.conf.set(PARTITIONS, str(max(int(partitions), -(-count // READINGS_PER_TASK))))
            marked = running_max_before(
                rows, "ts", order, segment=F.floor(number() / F.lit(
                    width_for_rows(rows, number(), None, MAX_UNKEYED_ROWS))), dedupe=drop_repeats,
                out="before", partitions=partitions_for_rows(rows, count), cached=True,
                keep_segment="segment")
            marked = marked.withColumn("watermark_ts", F.greatest(
                "before", F.lit(largest).cast("long")) - delay_seconds).drop("before")
            last, largest = (max((x for x in pair if x is not None), default=None)
                             for pair in zip((last, largest), here, strict=True))
            groups = merge(marked, still_open)
            groups.persist()
            try:
                # Without any reading yet there is no watermark, and nothing closes.
                closed = F.coalesce(F.col("end_ts") <= F.lit(largest).cast("long") - delay_seconds,
                                    F.lit(False))
                _write(groups.where(closed), outputs, run_dir, batch_id)
                groups.where(~closed).write.mode("overwrite").parquet(
                    f"{run_dir}/open/version={batch_id}")
            finally:
                groups.unpersist()
            spark.createDataFrame([(last, largest)], "last long, largest long").coalesce(1) \
                .write.mode("overwrite").parquet(f"{run_dir}/progress/version={batch_id}")
        finally:
            spark.conf.set(PARTITIONS, partitions)
            rows.unpersist()

    return stream_foreach_batch(stream, step, f"{run_dir}/checkpoint", available_now)


def _write(groups: DataFrame, outputs: Outputs, run_dir: str, batch_id: int) -> None:
    for name, build in outputs.items():
        build(groups).write.mode("overwrite").parquet(f"{run_dir}/{name}/batch_id={batch_id}")


def close_rest(spark: SparkSession, run_dir: str, outputs: Outputs) -> None:
    """Emit the groups still open when a bounded input has ended.

    They take the place of the next batch.  If the stream is resumed after all,
    that batch starts from the open groups and overwrites them.
    """
    last = spark.read.parquet(f"{run_dir}/progress").agg(F.max("version")).first()[0]
    if last is not None:
        _write(spark.read.parquet(f"{run_dir}/open/version={last}"), outputs, run_dir, last + 1)


# --- time windows --------------------------------------------------------------

def _in_windows(readings: DataFrame, size: int, slide: int | None) -> DataFrame:
    """(reading, window) pairs that aren't late."""
    pairs = assign_windows(readings, size, slide)
    return pairs.where(~is_late(F.col("window_end"), F.col("watermark_ts"))) \
        .withColumn("end_ts", F.unix_seconds("window_end"))


def merge_counts(size: int, slide: int | None = None, value: str = "vc") -> Merge:
    """Readings per value and window; an open window holds one row per value."""
    keys = ["window_start", "window_end", "end_ts", value]

    def merge(readings: DataFrame, still_open: DataFrame | None) -> DataFrame:
        counts = _in_windows(readings, size, slide).groupBy(*keys).agg(F.count("*").alias("cnt"))
        if still_open is None:
            return counts
        return counts.unionByName(still_open).groupBy(*keys).agg(F.sum("cnt").alias("cnt"))
    return merge


def merge_contents(size: int, slide: int | None = None) -> Merge:
    """The readings of each id and window themselves."""
    def merge(readings: DataFrame, still_open: DataFrame | None) -> DataFrame:
        kept = _in_windows(readings, size, slide).select(
            "seq", "id", "ts", "vc", "window_start", "window_end", "end_ts")
        return kept if still_open is None else kept.unionByName(still_open)
    return merge


# --- sessions --------------------------------------------------------------------

SESSION = "id string, first_ts long, last_ts long, cnt long, vc_sum long"


def _add(a: int | None, b: int | None) -> int | None:
    """A sum in which a null adds nothing."""
    return b if a is None else a if b is None else a + b


def _unite(gap: int):
    """Sessions from rows sorted by id and order, in one pass over a task's rows."""
    import pyarrow as pa

    names = ["id", "first_ts", "last_ts", "cnt", "vc_sum"]
    types = [pa.string(), *[pa.int64()] * 4]

    def run(batches):
        current, sessions, done = object(), [], []
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in [*names, "watermark_ts"])
            for sensor, first, last, cnt, vc_sum, watermark in zip(*columns, strict=True):
                if sensor != current:
                    done += [(current, *s) for s in sessions]
                    current, sessions = sensor, []
                if watermark is not None:
                    done += [(current, *s) for s in sessions if s[1] + gap <= watermark]
                    sessions = [s for s in sessions if s[1] + gap > watermark]
                near = [s for s in sessions if s[0] - gap <= last and first <= s[1] + gap]
                if not near and watermark is not None and last + gap <= watermark:
                    continue  # too late, and no open session to join
                for s in near:
                    sessions.remove(s)
                    first, last = min(first, s[0]), max(last, s[1])
                    cnt, vc_sum = cnt + s[2], _add(vc_sum, s[3])
                sessions.append((first, last, cnt, vc_sum))
            if done:
                yield _rows(done)
                done = []
        if sessions:
            yield _rows([(current, *s) for s in sessions])

    def _rows(sessions):
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*sessions, strict=True), types, strict=True)], names)

    return run


def merge_sessions(gap_seconds: int) -> Merge:
    """Sessions per id: a reading joins, and unites, the open ones near it.

    At one watermark, readings that aren't late themselves form the same
    sessions in any order.  So those of equal id, time and watermark travel as
    one row, and a busy sensor has few rows per second.  They follow each other
    closely, so they are grouped within their segment, where they already are.
    Late readings keep their place, as an open session may or may not reach them.
    """
    def merge(readings: DataFrame, still_open: DataFrame | None) -> DataFrame:
        late = F.coalesce(F.col("ts") + gap_seconds <= F.col("watermark_ts"), F.lit(False))
        rows = (readings.groupBy("segment", "id", "ts", "watermark_ts", F.when(late, F.col("seq")).alias("own"))
                .agg(F.min("seq").alias("at"), F.count("*").alias("cnt"),
                     F.sum(F.col("vc").cast("long")).alias("vc_sum"))
                .select("id", F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"), "cnt",
                        "vc_sum", "watermark_ts", "at"))
        if still_open is not None:
            rows = rows.unionByName(still_open.drop("end_ts"), allowMissingColumns=True)
        # Open sessions have no place of their own and so come first.
        ordered = rows.repartition("id").sortWithinPartitions("id", F.asc_nulls_first("at"))
        return ordered.mapInArrow(_unite(gap_seconds), SESSION) \
            .withColumn("end_ts", F.col("last_ts") + gap_seconds)
    return merge
