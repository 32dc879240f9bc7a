"""Jobs built from caller logic: folds, accumulators, window functions,
keyed state with timers and wall-clock windows.

Each job plugs a small piece of user logic into one of the generic
operators of :mod:`tidewater.operators.custom` or
:mod:`tidewater.streaming.timers`; the logic shown is the example a team
would start from.
"""

from __future__ import annotations

import time

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import custom, windows
from tidewater.operators.ingest import parse_reading_lines, valid_readings
from tidewater.operators.readings import READING_COLUMNS, distinct_readings
from tidewater.session import new_run_dir
from tidewater.sinks.files import stream_to_table
from tidewater.sources.tables import read_table, stream_table
from tidewater.streaming import timers

WINDOW = "10 seconds"


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return distinct_readings(read_table(spark, base, "sensor_readings"))


# --- ordered fold per key and window ------------------------------------------------

def keep_last_ts_add_level(acc: Column, x: Column) -> Column:
    """Reduce step: the later reading's seq and ts, levels added (nulls skipped)."""
    return F.struct(x["seq"].alias("seq"), x["ts"].alias("ts"),
                    F.coalesce(acc["vc"] + x["vc"], acc["vc"], x["vc"]).alias("vc"))


def custom_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 10 s arrival window, readings folded in arrival order."""
    r = _readings(spark, base).withColumn("_w", windows.time_window("arrival_time", WINDOW))
    item = F.struct("seq", "ts", F.col("vc").cast("bigint").alias("vc"))
    folded = custom.window_fold(r, ["id", "_w"], item, keep_last_ts_add_level)
    return folded.select("id", F.col("_w.start").alias("window_start"),
                         F.col("_w.end").alias("window_end"),
                         F.col("result.seq").alias("last_seq"), F.col("result.ts").alias("ts"),
                         F.col("result.vc").alias("vc_sum"))


# --- running fold per key -----------------------------------------------------------

def higher_level(a: tuple, b: tuple) -> tuple:
    """Reduce step on ``(vc, ts)``: the higher level with its time, the earlier of equals."""
    return b if a[0] is None or (b[0] is not None and b[0] > a[0]) else a


def record_levels(spark: SparkSession, base: str) -> DataFrame:
    """At every reading, its sensor's highest level so far and when it was measured.

    ``ts`` and ``vc`` are those of the highest level; before a sensor's first
    level, ``vc`` is null and ``ts`` the current reading's.
    """
    return custom.running_fold(_readings(spark, base), ["id"], ["vc", "ts"], higher_level)


# --- accumulator with separate input, state and output --------------------------------

def level_stats() -> custom.Accumulator:
    """Count, sum, min, max and mean of levels, merged with Spark aggregates."""
    return custom.Accumulator(
        add={"n": F.lit(1), "levels": F.col("vc").isNotNull().cast("long"),
             "total": F.col("vc").cast("long"), "low": F.col("vc"), "high": F.col("vc")},
        merge={"n": F.sum, "levels": F.sum, "total": F.sum, "low": F.min, "high": F.max},
        result=lambda s: F.struct(
            s["n"].alias("cnt"), s["total"].alias("vc_sum"), s["low"].alias("vc_min"),
            s["high"].alias("vc_max"),
            F.when(s["levels"] > 0, s["total"] / s["levels"]).alias("vc_mean")),
    )


def custom_window_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 10 s arrival window: count, sum, min, max and mean level."""
    r = _readings(spark, base).withColumn("_w", windows.time_window("arrival_time", WINDOW))
    out = custom.window_aggregate(r, ["id", "_w"], level_stats(), with_bounds="_w")
    return out.select("id", "window_start", "window_end", "result.*")


# --- window function over all rows of each window -----------------------------------

PEAKS_SCHEMA = ("id string, window_start timestamp, window_end timestamp, cnt long, "
                "seq long, ts long, vc int")


def window_peaks(batch: pd.DataFrame) -> pd.DataFrame:
    """Emit every reading at its window's highest level (ties: all of them)."""
    out = []
    for row in batch.itertuples(index=False):
        items = [i for i in row.items if i["vc"] is not None]
        if not items:
            continue
        top = max(i["vc"] for i in items)
        out += [(row.id, row.window_start, row.window_end, row.cnt, i["seq"], i["ts"], i["vc"])
                for i in items if i["vc"] == top]
    return pd.DataFrame(out, columns=["id", "window_start", "window_end", "cnt", "seq", "ts", "vc"])


def custom_window_process(spark: SparkSession, base: str) -> DataFrame:
    contents = windows.window_contents(read_table(spark, base, "sensor_readings"),
                                       F.col("arrival_time"), WINDOW)
    return custom.window_process(contents, window_peaks, PEAKS_SCHEMA)


# --- keyed state with event-time timers --------------------------------------------

def keyed_process(spark: SparkSession, base: str) -> DataFrame:
    """Top two levels per sliding window, emitted by each window's timer."""
    run = new_run_dir(spark, "keyed_process")
    readings = stream_table(spark, base, "sensor_readings", schemas.SENSOR_READINGS)
    timers.process_by_event_time(
        readings.select(*READING_COLUMNS), run, delay_seconds=3,
        prepare=timers.in_windows(size=10, slide=5), keys=["start_ts", "end_ts"],
        processor=lambda: timers.TopLevels(2), output=timers.TopLevels.OUTPUT, input_ended=True)
    return spark.read.parquet(f"{run}/out").select(
        F.timestamp_seconds("start_ts").alias("window_start"),
        F.timestamp_seconds("end_ts").alias("window_end"), "rnk", "vc", "cnt")


# --- wall-clock windows on a live line stream ----------------------------------------

def live_windows(lines: DataFrame, run_dir: str, size_seconds: int = 10,
                 trigger: str = "1 second"):
    """Parse a live line stream and emit per-sensor wall-clock windows."""
    readings = valid_readings(parse_reading_lines(lines), "line_id")
    closed = timers.wall_clock_windows(readings, size_seconds)
    return stream_to_table(closed, f"{run_dir}/out", f"{run_dir}/checkpoint",
                           available_now=False, processing_time=trigger)


def _wait_until_windows_close(query, deadline: float) -> None:
    """Poll progress until input was read and no window is open any more."""
    saw_input = False
    while time.time() < deadline and query.isActive:
        time.sleep(0.5)
        for p in query.recentProgress:
            saw_input = saw_input or p.get("numInputRows", 0) > 0
        last = query.lastProgress or {}
        ops = last.get("stateOperators") or []
        if saw_input and last.get("numInputRows", 0) == 0 and ops \
                and all(op.get("numRowsTotal", 0) == 0 for op in ops):
            return
    raise TimeoutError("wall-clock windows did not close before the deadline")


def live_processing_time_windows(spark: SparkSession, base: str,
                                 size_seconds: int = 10) -> DataFrame:
    """Feed the stored lines as a live stream, then let the input pause.

    After the lines are consumed no more input arrives; the windows still
    close when the clock passes their end, and the job stops once every
    window has been emitted.
    """
    run = new_run_dir(spark, "live_processing_time_windows")
    lines = stream_table(spark, base, "sensor_lines", schemas.SENSOR_LINES)
    query = live_windows(lines, run, size_seconds)
    try:
        _wait_until_windows_close(query, deadline=time.time() + 6 * size_seconds + 120)
    finally:
        query.stop()
    err = query.exception()
    if err is not None:
        raise err
    return spark.read.parquet(f"{run}/out")


# DuckDB statements stating the same results.
_ARRIVAL_WINDOWS_SQL = """
WITH r AS (SELECT DISTINCT seq, id, ts, vc, arrival_time FROM sensor_readings),
b AS (SELECT *, CAST(floor(epoch_us(arrival_time) / 10000000.0) AS BIGINT) * 10000000 AS ws FROM r)
"""

CUSTOM_REDUCE_SQL = _ARRIVAL_WINDOWS_SQL + """
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       max(seq) AS last_seq, arg_max_null(ts, seq) AS ts, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM b GROUP BY id, ws
"""

RECORD_LEVELS_SQL = """
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings),
m AS (SELECT *, max(vc) OVER so_far AS top FROM r
      WINDOW so_far AS (PARTITION BY id ORDER BY seq)),
f AS (SELECT *, row_number() OVER (PARTITION BY id, top ORDER BY seq) AS nth FROM m)
SELECT r.id, r.seq, r.top AS vc, CASE WHEN r.top IS NULL THEN r.ts ELSE f.ts END AS ts
FROM f AS r JOIN f ON f.nth = 1 AND r.id IS NOT DISTINCT FROM f.id
                  AND r.top IS NOT DISTINCT FROM f.top
"""

CUSTOM_WINDOW_PROCESS_SQL = _ARRIVAL_WINDOWS_SQL + """,
c AS (SELECT *, count(*) OVER (PARTITION BY id, ws) AS cnt,
             max(vc) OVER (PARTITION BY id, ws) AS top FROM b)
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       cnt, seq, ts, vc
FROM c WHERE vc = top
"""
