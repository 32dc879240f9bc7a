"""Batch jobs over the parsed readings table ``sensor_readings``.

Readings arrive with ``seq`` (arrival number), ``id`` (sensor), ``ts`` (event
time, epoch seconds), ``vc`` (water level) and ``arrival_time`` (processing
time).  A reading delivered twice carries the same ``seq``; every job counts
it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import reports
from tidewater.operators import alerts, count_windows, lateness, ranking, rolling, windows
from tidewater.operators.readings import READING_COLUMNS, distinct_readings, event_time
from tidewater.operators.transforms import conditional_expand as _conditional_expand
from tidewater.operators.transforms import project_id as _project_id
from tidewater.sources.tables import read_table

# Parameters of the sensor jobs: 10 s event-time windows every 5 s, the two
# most frequent levels, a 3 s disorder bound, 5 s windows for contents,
# count windows of 5 readings sliding by 2, a level alert threshold of 10.
TOP_N = 2
SLIDING_SIZE, SLIDING_SLIDE = 10, 5
CONTENTS_SIZE = 5
DISORDER_SECONDS = 3
COUNT_SIZE, COUNT_SLIDE = 5, 2
ALERT_THRESHOLD = 10
SESSION_GAP = 5


def readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings")


def project_id(spark: SparkSession, base: str) -> DataFrame:
    return _project_id(distinct_readings(readings(spark, base).select("seq", "id")))


def conditional_expand(spark: SparkSession, base: str) -> DataFrame:
    # Copies are identical rows, so selecting the two sensors before
    # collapsing copies gives the same rows and shuffles only those sensors.
    wanted = readings(spark, base).select(*READING_COLUMNS).filter(F.col("id").isin("s1", "s2"))
    return _conditional_expand(distinct_readings(wanted))


def rolling_sum_first_ts(spark: SparkSession, base: str) -> DataFrame:
    return rolling.rolling_sum_first_ts(readings(spark, base).select(*READING_COLUMNS))


def rolling_sum_last_ts(spark: SparkSession, base: str) -> DataFrame:
    return rolling.rolling_sum_last_ts(readings(spark, base).select(*READING_COLUMNS))


def rolling_sum_first_ts_final(spark: SparkSession, base: str) -> DataFrame:
    return rolling.rolling_sum_first_ts_final(readings(spark, base))


def rolling_sum_last_ts_final(spark: SparkSession, base: str) -> DataFrame:
    return rolling.rolling_sum_last_ts_final(readings(spark, base))


def level_alert_both_above(spark: SparkSession, base: str) -> DataFrame:
    return alerts.level_alerts(readings(spark, base).select(*READING_COLUMNS),
                               alerts.BOTH_ABOVE, ALERT_THRESHOLD)


def level_alert_jump(spark: SparkSession, base: str) -> DataFrame:
    return alerts.level_alerts(readings(spark, base).select(*READING_COLUMNS),
                               alerts.JUMP, ALERT_THRESHOLD)


def sliding_count_window(spark: SparkSession, base: str) -> DataFrame:
    out = count_windows.count_window(readings(spark, base).select(*READING_COLUMNS),
                                     COUNT_SIZE, COUNT_SLIDE)
    return out.withColumn("report", reports.count_window_report(
        F.col("id"), F.col("rn"), F.col("cnt"), F.col("items")))


def tumbling_count_window(spark: SparkSession, base: str) -> DataFrame:
    return count_windows.count_window(readings(spark, base).select(*READING_COLUMNS),
                                      COUNT_SIZE, COUNT_SIZE, full_only=True)


def _with_window_report(df: DataFrame) -> DataFrame:
    return df.withColumn("report", reports.window_report(
        F.col("id"), F.col("window_start"), F.col("window_end"), F.col("cnt"), F.col("items")))


def tumbling_reduce(spark: SparkSession, base: str) -> DataFrame:
    return windows.window_reduce(readings(spark, base), F.col("arrival_time"), "10 hours")


def tumbling_aggregate(spark: SparkSession, base: str) -> DataFrame:
    return windows.window_sum_text(readings(spark, base), F.col("arrival_time"), "10 seconds")


def tumbling_contents_report(spark: SparkSession, base: str) -> DataFrame:
    return _with_window_report(windows.window_contents(
        readings(spark, base), F.col("arrival_time"), "10 seconds"))


def sliding_contents(spark: SparkSession, base: str) -> DataFrame:
    return _with_window_report(windows.window_contents(
        readings(spark, base), F.col("arrival_time"), "10 seconds", "5 seconds"))


def sliding_value_counts(spark: SparkSession, base: str) -> DataFrame:
    return windows.value_counts(readings(spark, base).select(*READING_COLUMNS), event_time("ts"),
                                f"{SLIDING_SIZE} seconds", f"{SLIDING_SLIDE} seconds")


def sliding_top_n(spark: SparkSession, base: str) -> DataFrame:
    return ranking.top_n(sliding_value_counts(spark, base), TOP_N)


def top_n_report(spark: SparkSession, base: str) -> DataFrame:
    # Cut to the top levels first, so that a window gathers only these.
    top = ranking.top_n(sliding_value_counts(spark, base), TOP_N, group=("window_end",))
    entries = top.groupBy("window_end").agg(
        F.sort_array(F.collect_list(F.struct("rnk", "vc", "cnt"))).alias("top"))
    return entries.select("window_end", F.size("top").alias("n"), "top",
                          reports.top_n_report(F.col("top"), F.col("window_end")).alias("report"))


def session_window(spark: SparkSession, base: str) -> DataFrame:
    return windows.sessions(readings(spark, base).select(*READING_COLUMNS), SESSION_GAP)


def late_row_audit(spark: SparkSession, base: str) -> DataFrame:
    late = lateness.late_pairs(readings(spark, base).select(*READING_COLUMNS),
                               DISORDER_SECONDS, CONTENTS_SIZE)
    return late.select("seq", "id", "ts", "window_start", "window_end", "watermark_ts")


def late_window_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Window totals that a stream has emitted too early, and what they should be.

    One row per id and window with late readings: count and level sum without
    them, as emitted when the window closed, and over all readings.
    """
    rows = lateness.with_watermark_before(
        readings(spark, base).select(*READING_COLUMNS).where(event_time("ts").isNotNull()),
        DISORDER_SECONDS)
    in_time = ~lateness.is_late(F.col("window_end"), F.col("watermark_ts"))
    level = F.col("vc").cast("bigint")
    return lateness.assign_windows(rows, CONTENTS_SIZE).groupBy("id", "window_start", "window_end").agg(
        F.count_if(in_time).alias("emitted_cnt"), F.sum(F.when(in_time, level)).alias("emitted_vc_sum"),
        F.count("*").alias("cnt"), F.sum(level).alias("vc_sum")).where("emitted_cnt < cnt")


# DuckDB statements that state the same results directly over the tables
# (registered as views under their names); the tests compare each job with
# its statement.  Timestamps are built from epoch microseconds.
_READINGS_SQL = "SELECT DISTINCT seq, id, ts, vc FROM sensor_readings"
_ROW_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

PROJECT_ID_SQL = "SELECT DISTINCT seq, id FROM sensor_readings"

CONDITIONAL_EXPAND_SQL = f"""
WITH r AS ({_READINGS_SQL})
SELECT seq, 0 AS pos, CAST(vc AS VARCHAR) AS value FROM r WHERE id = 's1'
UNION ALL SELECT seq, 0, CAST(ts AS VARCHAR) FROM r WHERE id = 's2'
UNION ALL SELECT seq, 1, CAST(vc AS VARCHAR) FROM r WHERE id = 's2'
"""

ROLLING_SUM_FIRST_TS_SQL = f"""
WITH r AS ({_READINGS_SQL})
SELECT seq, id,
       first_value(ts) OVER (PARTITION BY id ORDER BY seq {_ROW_FRAME}) AS ts,
       CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq {_ROW_FRAME}) AS BIGINT) AS vc_total
FROM r
"""

ROLLING_SUM_LAST_TS_SQL = f"""
WITH r AS ({_READINGS_SQL})
SELECT seq, id, ts,
       CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq {_ROW_FRAME}) AS BIGINT) AS vc_total
FROM r
"""

ROLLING_SUM_FIRST_TS_FINAL_SQL = f"""
WITH r AS ({_READINGS_SQL})
SELECT id, arg_min_null(ts, seq) AS ts, CAST(sum(vc) AS BIGINT) AS vc_total FROM r GROUP BY id
"""

ROLLING_SUM_LAST_TS_FINAL_SQL = f"""
WITH r AS ({_READINGS_SQL})
SELECT id, arg_max_null(ts, seq) AS ts, CAST(sum(vc) AS BIGINT) AS vc_total FROM r GROUP BY id
"""

_PREV_SQL = f"""
WITH r AS ({_READINGS_SQL}),
p AS (SELECT seq, id, vc, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc FROM r)
"""

LEVEL_ALERT_BOTH_ABOVE_SQL = _PREV_SQL + """
SELECT seq, id, vc, prev_vc FROM p WHERE vc > 10 AND prev_vc > 10
"""

LEVEL_ALERT_JUMP_SQL = _PREV_SQL + """
SELECT seq, id, vc, prev_vc FROM p WHERE abs(CAST(vc AS BIGINT) - prev_vc) > 10
"""

_COUNT_WINDOW_SQL = f"""
WITH r AS ({_READINGS_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM r),
w AS (
  SELECT id, rn,
         count(*) OVER f AS cnt, min(seq) OVER f AS first_seq, seq AS last_seq,
         CAST(sum(vc) OVER f AS BIGINT) AS vc_sum,
         array_agg({{'seq': seq, 'ts': ts, 'vc': vc}}) OVER f AS items
  FROM n
  WINDOW f AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
"""

SLIDING_COUNT_WINDOW_SQL = _COUNT_WINDOW_SQL + "SELECT * FROM w WHERE rn % 2 = 0"

TUMBLING_COUNT_WINDOW_SQL = _COUNT_WINDOW_SQL + "SELECT * FROM w WHERE rn % 5 = 0 AND cnt = 5"


def _arrival_windows_sql(size_us: int, select: str) -> str:
    return f"""
WITH r AS (SELECT DISTINCT seq, id, ts, vc, arrival_time FROM sensor_readings),
b AS (SELECT *, CAST(floor(epoch_us(arrival_time) / {size_us}.0) AS BIGINT) * {size_us} AS ws FROM r)
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + {size_us}) AS window_end,
       {select}
FROM b GROUP BY id, ws
"""


TUMBLING_REDUCE_SQL = _arrival_windows_sql(
    36_000_000_000, "arg_max_null(ts, seq) AS ts, CAST(sum(vc) AS BIGINT) AS vc_sum")

TUMBLING_AGGREGATE_SQL = _arrival_windows_sql(
    10_000_000, "CAST(CAST(sum(vc) AS BIGINT) AS VARCHAR) AS vc_sum_text")

TUMBLING_CONTENTS_SQL = _arrival_windows_sql(
    10_000_000,
    "count(*) AS cnt, list({'seq': seq, 'ts': ts, 'vc': vc} ORDER BY seq) AS items")

SLIDING_CONTENTS_SQL = """
WITH r AS (SELECT DISTINCT seq, id, ts, vc, arrival_time FROM sensor_readings),
b AS (SELECT *, (CAST(floor(epoch_us(arrival_time) / 5000000.0) AS BIGINT) - k) * 5000000 AS ws
      FROM r, range(2) t(k))
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(*) AS cnt, list({'seq': seq, 'ts': ts, 'vc': vc} ORDER BY seq) AS items
FROM b GROUP BY id, ws
"""

SLIDING_VALUE_COUNTS_SQL = f"""
WITH r AS ({_READINGS_SQL}),
b AS (SELECT vc, (CAST(floor(ts / 5.0) AS BIGINT) - k) * 5 AS ws
      FROM r, range(2) t(k) WHERE ts IS NOT NULL AND vc IS NOT NULL)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       vc, count(*) AS cnt
FROM b GROUP BY ws, vc
"""

SLIDING_TOP_N_SQL = f"""
WITH c AS ({SLIDING_VALUE_COUNTS_SQL})
SELECT window_start, window_end,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, vc) AS INT) AS rnk,
       vc, cnt
FROM c QUALIFY rnk <= 2
"""

SESSION_WINDOW_SQL = f"""
WITH r AS ({_READINGS_SQL} WHERE ts IS NOT NULL),
l AS (SELECT *, lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS p FROM r),
s AS (SELECT *, sum(CASE WHEN p IS NULL OR ts - p > 5 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY id ORDER BY ts, seq {_ROW_FRAME}) AS sid FROM l)
SELECT id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp((max(ts) + 5) * 1000000) AS session_end,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM s GROUP BY id, sid
"""

LATE_ROW_AUDIT_SQL = f"""
WITH r AS ({_READINGS_SQL} WHERE ts IS NOT NULL),
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm,
             CAST(floor(ts / 5.0) AS BIGINT) * 5 AS ws FROM r)
SELECT seq, id, ts, make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 5) * 1000000) AS window_end, wm AS watermark_ts
FROM m WHERE ws + 5 <= wm
"""


def _event_time_contents_sql(delay: int) -> str:
    return f"""
WITH r AS ({_READINGS_SQL} WHERE ts IS NOT NULL),
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm,
             CAST(floor(ts / 5.0) AS BIGINT) * 5 AS ws FROM r)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 5) * 1000000) AS window_end,
       count(*) AS cnt, list({{'seq': seq, 'ts': ts, 'vc': vc}} ORDER BY seq) AS items
FROM m WHERE wm IS NULL OR ws + 5 > wm
GROUP BY id, ws
"""


LATE_WINDOW_CORRECTIONS_SQL = f"""
WITH r AS ({_READINGS_SQL} WHERE ts IS NOT NULL),
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm,
             CAST(floor(ts / 5.0) AS BIGINT) * 5 AS ws FROM r),
l AS (SELECT *, coalesce(ws + 5 <= wm, false) AS late FROM m)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 5) * 1000000) AS window_end,
       count(*) FILTER (NOT late) AS emitted_cnt,
       CAST(sum(vc) FILTER (NOT late) AS BIGINT) AS emitted_vc_sum,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM l GROUP BY id, ws HAVING bool_or(late)
"""

EVENT_TIME_CONTENTS_SQL = _event_time_contents_sql(DISORDER_SECONDS)
MONOTONIC_EVENT_TIME_CONTENTS_SQL = _event_time_contents_sql(0)


def arrival_lag_profile(spark: SparkSession, base: str) -> DataFrame:
    """How late readings arrive, per sensor: the input for choosing a watermark.

    Lag is ``arrival_time - ts`` in seconds (negative when a reading is ahead
    of the clock).  Per id: readings, readings with a time, the share at most
    ``DISORDER_SECONDS`` behind, approximate median / 99th percentile and the
    maximum lag.  Quantiles use ``percentile_approx``, whose sketches merge
    map-side, so a sensor with a third of all rows costs no more than others.
    """
    r = distinct_readings(readings(spark, base).select("seq", "id", "ts", "arrival_time"))
    lag = (F.unix_micros("arrival_time") / F.lit(1_000_000)) - F.col("ts")
    timed = r.withColumn("lag", lag)
    return timed.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("lag").alias("timed"),
        F.try_divide(F.sum(F.when(F.col("lag") <= DISORDER_SECONDS, 1).otherwise(0)),
                     F.count("lag")).alias("within_bound_share"),
        F.percentile_approx("lag", 0.5, 10000).alias("lag_p50"),
        F.percentile_approx("lag", 0.99, 10000).alias("lag_p99"),
        F.max("lag").alias("lag_max"),
    )
