"""Golden tests on small inline inputs, including odd rows."""

from pyspark.sql import functions as F

from tidewater.functions.parsing import reading_fields
from tidewater.operators import (alerts, ranking, rolling, transforms,
                                 windows)
from tidewater.operators.ingest import parse_reading_lines, rejected_lines, valid_readings
from tidewater.operators.readings import event_time
from tidewater.operators.upsert import apply_upserts, latest_per_key

READING = "seq long, id string, ts long, vc int"


def readings(spark, rows):
    """Rows as (id, ts, vc) in arrival order; seq is the position."""
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], READING)


def rows_of(df, *cols):
    return [tuple(r) for r in df.select(*cols).orderBy(*cols).collect()]


def test_project_id_keeps_duplicates(spark):
    df = readings(spark, [("s1", 1, 1), ("s1", 2, 3), ("s3", 3, 4)])
    assert [r.id for r in transforms.project_id(df).orderBy("seq").collect()] == ["s1", "s1", "s3"]


def test_conditional_expand(spark):
    df = readings(spark, [("s1", 1, 1), ("s2", 11, 13), ("s2", 13, 121), ("s3", 5, 421),
                          ("S1", 1, 1), (" s1", 1, 1), (None, 1, 1)])
    out = transforms.conditional_expand(df).orderBy("seq", "pos")
    assert [r.value for r in out.collect()] == ["1", "11", "13", "13", "121"]


def test_rolling_sum_first_and_last_ts(spark):
    df = readings(spark, [("s1", 1, 1), ("s1", 11, 11), ("s1", 13, 21), ("s2", 5, 2), ("s3", 5, 3)])
    first = rolling.rolling_sum_first_ts(df)
    assert rows_of(first, "seq", "id", "ts", "vc_total") == [
        (1, "s1", 1, 1), (2, "s1", 1, 12), (3, "s1", 1, 33), (4, "s2", 5, 2), (5, "s3", 5, 3)]
    df = readings(spark, [("s1", 1, 1), ("s1", 2, 3), ("s3", 3, 4), ("s3", 4, 10)])
    last = rolling.rolling_sum_last_ts(df)
    assert rows_of(last, "seq", "id", "ts", "vc_total") == [
        (1, "s1", 1, 1), (2, "s1", 2, 4), (3, "s3", 3, 4), (4, "s3", 4, 14)]


def test_rolling_follows_arrival_not_time(spark):
    df = readings(spark, [("s1", 5, 1), ("s1", 9, 2), ("s1", 3, 4)])
    assert rows_of(rolling.rolling_sum_first_ts(df), "seq", "ts", "vc_total") == [
        (1, 5, 1), (2, 5, 3), (3, 5, 7)]
    assert rows_of(rolling.rolling_sum_last_ts(df), "seq", "ts", "vc_total") == [
        (1, 5, 1), (2, 9, 3), (3, 3, 7)]


def test_rolling_null_levels_keys_and_copies(spark):
    rows = [(1, None, 1, None), (2, None, 2, 4), (3, "", 3, 5), (3, "", 3, 5), (4, "s1", None, None),
            (5, "s1", 7, 2), (6, "S1", 8, 1)]
    df = spark.createDataFrame(rows, READING)
    out = rows_of(rolling.rolling_sum_first_ts(df), "seq", "id", "ts", "vc_total")
    assert out == [(1, None, 1, None), (2, None, 1, 4), (3, "", 3, 5), (4, "s1", None, None),
                   (5, "s1", None, 2), (6, "S1", 8, 1)]
    final = rolling.rolling_sum_last_ts_final(df)
    assert rows_of(final.filter(F.col("id").isNull()), "ts", "vc_total") == [(2, 4)]


def test_alert_rules(spark):
    df = readings(spark, [("s1", t, v) for t, v in enumerate([5, 15, 26, 12, 1])])
    both = alerts.level_alerts(df, alerts.BOTH_ABOVE, 10)
    assert [r.seq for r in both.orderBy("seq").collect()] == [3, 4]
    jump = alerts.level_alerts(df, alerts.JUMP, 10)
    assert [r.seq for r in jump.orderBy("seq").collect()] == [3, 4, 5]


def test_alert_extreme_levels_do_not_overflow(spark):
    df = readings(spark, [("s1", 1, -2147483648), ("s1", 2, 2147483647), ("s1", 3, None),
                          ("s1", 4, 50)])
    jump = alerts.level_alerts(df, alerts.JUMP, 10)
    assert [r.seq for r in jump.orderBy("seq").collect()] == [2]


WINDOW_ROWS = [("s1", t, v) for t, v in [(1, 1), (2, 1), (3, 2), (6, 2), (7, 2), (8, 3), (11, 3),
                                         (13, 1)]]


def test_time_windows(spark):
    df = readings(spark, WINDOW_ROWS)
    tumbling5 = windows.window_reduce(df, event_time("ts"), "5 seconds")
    assert [r.vc_sum for r in tumbling5.orderBy("window_start").collect()] == [4, 7, 4]
    tumbling10 = windows.window_reduce(df, event_time("ts"), "10 seconds")
    assert [r.vc_sum for r in tumbling10.orderBy("window_start").collect()] == [11, 4]


def test_sliding_top_two(spark):
    df = readings(spark, WINDOW_ROWS)
    counts = windows.value_counts(df, event_time("ts"), "10 seconds", "5 seconds")
    top = ranking.top_n(counts, 2).select(F.unix_seconds("window_start").alias("s"), "rnk",
                                          "vc", "cnt")
    assert rows_of(top, "s", "rnk", "vc", "cnt") == [
        (-5, 1, 1, 2), (-5, 2, 2, 1), (0, 1, 2, 3), (0, 2, 1, 2),
        (5, 1, 2, 2), (5, 2, 3, 2), (10, 1, 1, 1), (10, 2, 3, 1)]
    entries = ranking.explode_entries(ranking.top_n_entries(counts, 2))
    assert rows_of(entries, "window_start", "rnk", "vc", "cnt") == rows_of(
        ranking.top_n(counts, 2), "window_start", "rnk", "vc", "cnt")


def test_sessions(spark):
    df = readings(spark, [("s1", 0, 1), ("s1", 5, 2), ("s1", 11, 3), ("s2", 3, None)])
    out = windows.sessions(df, 5).select(
        "id", F.unix_seconds("session_start").alias("s"), F.unix_seconds("session_end").alias("e"),
        "cnt", "vc_sum")
    assert rows_of(out, "id", "s", "e", "cnt", "vc_sum") == [
        ("s1", 0, 10, 2, 3), ("s1", 11, 16, 1, 3), ("s2", 3, 8, 1, None)]


def test_reading_line_parsing(spark):
    # Made-up lines covering each parsing rule.
    lines = ["s1,1,2,extra", ",1,2", "s1,+1,-2", "s1, 1,2", "s1,1", "s1,1,", "s1,1,1.5",
             "s1,1,2147483648", "", "s1,1,2\r", "s1,١,2", "\"q\",007,3", None]
    df = spark.createDataFrame([(i, f"f{i}", i, v) for i, v in enumerate(lines)],
                               "line_id long, file_name string, line_no int, value string")
    parsed = parse_reading_lines(df)
    good = rows_of(valid_readings(parsed), "seq", "id", "ts", "vc")
    assert good == [(0, "s1", 1, 2), (1, "", 1, 2), (2, "s1", 1, -2), (11, "\"q\"", 7, 3)]
    bad = rejected_lines(parsed)
    assert bad.count() + len(good) == len(lines)
    assert bad.filter(F.col("reason").isNull() | (F.col("reason") == "")).count() == 0


def test_tokenize_like_java_split(spark):
    # Lines made up for the test.
    df = spark.createDataFrame([(1, "a  b "), (2, " a"), (3, ""), (4, "   "), (5, None),
                                (6, "x\ty z\r")], "line_id long, value string")
    toks = rows_of(transforms.tokenize(df), "line_id", "pos", "word")
    assert toks == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (2, 0, ""), (2, 1, "a"), (3, 0, ""),
                    (6, 0, "x\ty z\r")]


def test_running_word_count(spark):
    df = spark.createDataFrame([(1, "a b a"), (2, "b")], "line_id long, value string")
    counts = rolling.running_count(transforms.tokenize(df), ["word"], ["line_id", "pos"])
    assert rows_of(counts, "line_id", "pos", "word", "cnt") == [
        (1, 0, "a", 1), (1, 1, "b", 1), (1, 2, "a", 2), (2, 0, "b", 2)]


def test_increment_and_merge(spark):
    from tidewater.plans.ingest_jobs import increment_lines
    df = spark.createDataFrame([(1, "1"), (2, "-1"), (3, "x"), (4, "2147483647"),
                                (5, "2147483648"), (6, None), (7, "+3")], "seq long, value string")
    out = increment_lines(df)
    assert rows_of(out.filter("reason is null"), "seq", "plus_one") == [
        (1, 2), (2, 0), (4, 2147483648), (7, 4)]
    letters = spark.createDataFrame([(1, "a"), (2, "1")], "seq long, value string")
    merged = transforms.merge_streams(df.limit(2), letters)
    assert merged.count() == 4


def test_upsert_replay_changes_nothing(spark):
    target = spark.createDataFrame([("1", 1, 1)], "id string, ts long, vc int")
    changes = spark.createDataFrame([(1, "1", 9, 9), (2, "2", 2, 2), (3, None, 5, 5)],
                                    "seq long, id string, ts long, vc int")
    latest = latest_per_key(changes, ["id"]).drop("seq")
    once = apply_upserts(target, latest, ["id"], order=None)
    twice = apply_upserts(once, latest, ["id"], order=None)
    assert rows_of(once, "id", "ts", "vc") == [("1", 9, 9), ("2", 2, 2)]
    assert rows_of(twice, "id", "ts", "vc") == rows_of(once, "id", "ts", "vc")


def test_user_changes_from_literal_values(spark):
    from tidewater.plans.upsert_jobs import user_changes_from_values
    target = spark.createDataFrame([(3, "old"), (4, "kept")], "id long, name string")
    changes = user_changes_from_values(spark, [(1, 3, "a"), (2, 5, "O'Neil"), (3, 5, None)])
    out = apply_upserts(target, latest_per_key(changes, ["id"]).drop("seq"), ["id"], order=None)
    assert rows_of(out, "id", "name") == [(3, "a"), (4, "kept"), (5, None)]


def test_reading_fields_reason_is_set_only_for_bad_lines(spark):
    df = spark.createDataFrame([("s1,1,2",), ("s1,x,2",)], "value string")
    out = [r.f.reason for r in df.select(reading_fields(F.col("value")).alias("f")).collect()]
    assert out[0] is None and out[1]


def test_arrival_lag_profile_against_exact_values(spark):
    import numpy as np

    from tests.helpers import data_dir
    from tidewater.plans.sensor_reports import arrival_lag_profile
    base = data_dir("odd")
    got = {r.id: r for r in arrival_lag_profile(spark, base).collect()}
    raw = spark.read.parquet(f"{base}/sensor_readings.parquet").dropDuplicates(["seq"]) \
        .select("id", "ts", (F.unix_micros("arrival_time") / 1e6).alias("at")).toPandas()
    for key, grp in raw.groupby(raw["id"].fillna("<no id>"), dropna=False):
        k = None if key == "<no id>" else key
        lag = (grp["at"] - grp["ts"]).dropna().to_numpy()
        row = got[k]
        assert row.readings == len(grp) and row.timed == len(lag)
        if len(lag):
            assert abs(row.lag_max - lag.max()) < 1e-6
            assert abs(row.within_bound_share - float((lag <= 3).mean())) < 1e-9
            lo, hi = np.quantile(lag, [0.49, 0.51]) if len(lag) > 50 else (lag.min(), lag.max())
            assert lo - 1e-6 <= row.lag_p50 <= hi + 1e-6


def test_parse_increment_expression_matches_task_mapping(spark):
    from tidewater.plans.ingest_jobs import increment_lines
    # Made-up lines: valid, signed, padded, out of range, foreign digits, empty, null.
    values = ["7", "+7", "-0", "0007", " 7", "7 ", "2147483647", "-2147483648", "2147483648",
              "١", "", None, "1e3", "0x10"]
    df = spark.createDataFrame(list(enumerate(values)), "seq long, value string")
    by_expr = {r.seq: r.plus_one for r in transforms.parse_increment(df).collect()}
    by_task = {r.seq: r.plus_one for r in increment_lines(df).collect()}
    assert by_expr == by_task
    assert by_expr[0] == 8 and by_expr[2] == 1 and by_expr[6] == 2147483648
    assert by_expr[4] is None and by_expr[8] is None and by_expr[9] is None
