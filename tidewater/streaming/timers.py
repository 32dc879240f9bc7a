"""Keyed state with timers: emit when event time or the wall clock says so.

* :func:`process_by_event_time` runs a caller's ``StatefulProcessor`` -- state
  of its own per key, and timers that the watermark sets off.
  :class:`TopLevels` is an example: it counts the levels of a window in a map
  and emits the most frequent ones when the window's timer fires.
* :func:`wall_clock_windows` assigns each reading to a window of the wall
  clock on arrival and closes the window by a processing-time timeout, so a
  window is emitted on time even when no further input arrives.

The state lives in the checkpointed state store and survives restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.operators.readings import LAST_SECOND, event_time
from tidewater.sinks.files import finish, path_exists, stream_to_table
from tidewater.sources.tables import stream_files

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def process_by_event_time(readings: DataFrame, run_dir: str, delay_seconds: int,
                          prepare: Callable[[DataFrame], DataFrame], keys: Sequence[str],
                          processor: Callable[[], StatefulProcessor], output: str,
                          input_ended: bool = False) -> None:
    """Run a caller's keyed logic over all stored readings, into ``<run_dir>/out``.

    ``prepare`` turns readings (with ``event_time``, each ``seq`` once) into
    rows with the columns ``keys``; ``processor`` makes the
    ``StatefulProcessor`` that gets them key by key.  Its timers fire once the
    watermark, the largest event time minus ``delay_seconds``, passes them.
    Readings without a time are left out, and so are those behind the
    watermark of an earlier micro-batch.

    A call works off what has arrived and stops; the next one with the same
    ``run_dir`` continues.  With ``input_ended``, the watermark then moves to the
    end of time and sets off all timers left.  Readings of later calls would be
    late.
    """
    spark = readings.sparkSession
    ending = f"{run_dir}/ending"
    schema = readings.schema
    if not path_exists(spark, ending):
        spark.createDataFrame([], schema).write.parquet(ending)
    marks = stream_files(spark, ending, schema).withColumn("is_mark", F.lit(True))
    timed = (readings.withColumn("is_mark", F.lit(False)).unionByName(marks)
             .withColumn("event_time", event_time("ts")).where(F.col("event_time").isNotNull())
             .withWatermark("event_time", f"{delay_seconds} seconds")
             # Names the time, so that marks are dropped after they moved the watermark.
             .where(~F.col("is_mark") | F.col("event_time").isNull()).drop("is_mark")
             .dropDuplicates(["seq", "event_time"]))

    def run() -> None:
        rows = prepare(timed).groupBy(*keys).transformWithStateInPandas(
            processor(), output, "append", "eventTime")
        with_rocksdb(spark, lambda: finish(
            stream_to_table(rows, f"{run_dir}/out", f"{run_dir}/checkpoint")))

    run()
    if input_ended:
        mark = spark.createDataFrame([(LAST_SECOND,)], "ts long")
        (spark.createDataFrame([], schema).unionByName(mark, allowMissingColumns=True)
         .coalesce(1).write.mode("append").parquet(ending))
        run()


def with_rocksdb(spark: SparkSession, run: Callable[[], None]) -> None:
    """Call ``run`` with the state store that a ``StatefulProcessor`` needs."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        run()
    finally:
        spark.conf.set(STATE_STORE, before)


class TopLevels(StatefulProcessor):
    """The most frequent levels of each window, emitted when it ends.

    Keys are ``(start, end)`` of a window in epoch seconds, rows have ``vc``.
    Levels of equal count come in ascending order.
    """

    OUTPUT = "start_ts long, end_ts long, rnk int, vc int, cnt long"

    def __init__(self, n: int):
        self.n = n

    def init(self, handle) -> None:
        self.handle = handle
        self.counts = handle.getMapState("counts", "vc int", "cnt long")

    def handleInputRows(self, key, rows, timerValues):
        known = self.counts.exists()
        if not known:
            self.handle.registerTimer(key[1] * 1000)
        new = pd.concat([part["vc"].value_counts() for part in rows])
        for level, count in new.groupby(level=0).sum().items():
            level = (int(level),)
            before = self.counts.getValue(level)[0] if known and self.counts.containsKey(level) else 0
            self.counts.updateValue(level, (before + int(count),))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        ranked = sorted((-count, level) for (level,), (count,) in self.counts.iterator())[:self.n]
        self.counts.clear()
        yield pd.DataFrame({
            "start_ts": key[0], "end_ts": key[1], "rnk": range(1, len(ranked) + 1),
            "vc": [level for _, level in ranked], "cnt": [-count for count, _ in ranked]})


def in_windows(size: int, slide: int) -> Callable[[DataFrame], DataFrame]:
    """Each reading with a level once per window: ``start_ts, end_ts, vc``."""
    def prepare(readings: DataFrame) -> DataFrame:
        window = F.window("event_time", f"{size} seconds", f"{slide} seconds")
        return readings.where(F.col("vc").isNotNull()).withColumn("w", window).select(
            F.unix_seconds("w.start").alias("start_ts"), F.unix_seconds("w.end").alias("end_ts"), "vc")
    return prepare


WALL_OUTPUT = ("id string, window_start timestamp, window_end timestamp, cnt long, "
               "vc_sum long, closed_at timestamp")
WALL_STATE = "start_ms long, cnt long, has_sum boolean, vc_sum long"


def _wall_step(size_ms: int):
    def emit(key, st):
        start_ms, cnt, has_sum, vc_sum = st
        return pd.DataFrame({
            "id": [key[0]], "window_start": [pd.Timestamp(start_ms, unit="ms", tz="UTC")],
            "window_end": [pd.Timestamp(start_ms + size_ms, unit="ms", tz="UTC")],
            "cnt": [cnt], "vc_sum": pd.array([vc_sum if has_sum else None], dtype="Int64"),
            "closed_at": [pd.Timestamp.now(tz="UTC")]})

    def step(key, pdfs, state: GroupState):
        if state.hasTimedOut:
            st = state.get
            state.remove()
            yield emit(key, st)
            return
        rows = pd.concat(list(pdfs), ignore_index=True)
        # Processing time of this micro-batch: the clock timeouts are measured on.
        now_ms = int(state.getCurrentProcessingTimeMs())
        start_ms = now_ms - now_ms % size_ms
        if state.exists and state.get[0] != start_ms:
            # The clock moved on before the timeout fired: close the old window.
            yield emit(key, state.get)
            state.remove()
        if state.exists:
            _, cnt, has_sum, vc_sum = state.get
        else:
            cnt, has_sum, vc_sum = 0, False, 0
        vc = pd.to_numeric(rows["vc"], errors="coerce")
        cnt += len(rows)
        if vc.notna().any():
            has_sum, vc_sum = True, vc_sum + int(vc.fillna(0).sum())
        state.update((start_ms, cnt, has_sum, vc_sum))
        state.setTimeoutDuration(max(1, start_ms + size_ms - now_ms))
    return step


def wall_clock_windows(readings: DataFrame, size_seconds: int = 10) -> DataFrame:
    """Per ``id``, tumbling windows of the wall clock, closed by a timeout.

    Each reading joins the window of the time it is processed.  The window
    is emitted when the clock passes its end -- by a processing-time timeout
    that fires in an otherwise empty micro-batch -- or, at the latest, when
    the next reading of the key arrives in a later window.
    """
    return readings.select("id", "vc").groupBy("id").applyInPandasWithState(
        _wall_step(size_seconds * 1000), WALL_OUTPUT, WALL_STATE, "append",
        GroupStateTimeout.ProcessingTimeTimeout)
