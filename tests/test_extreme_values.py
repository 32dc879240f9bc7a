"""Readings that are valid but unusual don't stop a job."""

import time

from pyspark.sql import functions as F

from tidewater.operators import windows
from tidewater.plans import sensor_reports

ARRIVAL = "timestamp'2026-03-14 00:00:01'"


def test_lag_profile_of_a_sensor_without_times(spark, tmp_path):
    (spark.sql(f"select 1L seq, 'a' id, cast(null as bigint) ts, 1 vc, {ARRIVAL} arrival_time")
     .write.parquet(f"{tmp_path}/sensor_readings.parquet"))
    row = sensor_reports.arrival_lag_profile(spark, str(tmp_path)).first()
    assert (row.readings, row.timed, row.within_bound_share) == (1, 0, None)


def test_large_windows_drop_copies_in_little_time(spark):
    rows = spark.range(40_000).selectExpr(
        "id div 2 as seq", "'a' as id", "id div 2 as ts", "cast(id div 2 as int) as vc")
    start = time.time()
    row = windows.window_contents(rows.withColumn("t", F.expr(ARRIVAL)), F.col("t"),
                                  "10 seconds").select("cnt").first()
    assert row.cnt == 20_000 and time.time() - start < 20


def test_top_levels_report_lists_what_the_ranking_has(spark, tmp_path):
    (spark.createDataFrame([(i, "a", 101, [5, 5, 7, 7, 7, 9][i]) for i in range(6)],
                           "seq long, id string, ts long, vc int")
     .withColumn("arrival_time", F.expr(ARRIVAL)).write.parquet(f"{tmp_path}/sensor_readings.parquet"))
    rows = sensor_reports.top_n_report(spark, str(tmp_path)).collect()
    assert len(rows) == 2
    assert all([tuple(e) for e in r.top] == [(1, 7, 3), (2, 5, 2)] and r.n == 2 for r in rows)
