"""Sources, sinks and caller-logic operators on small inputs."""

import os

import pandas as pd
from pyspark.sql import functions as F

from tidewater.operators import custom, windows
from tidewater.operators.readings import event_time
from tidewater.sinks import jdbc, kafka
from tidewater.operators.upsert import key_history
from tidewater.sources.lines import read_numbered_lines, read_text_lines
from tidewater.operators.records import drop_retried


def test_text_lines_keep_numbers_and_carriage_returns(spark, tmp_path):
    # Landing files made up for the test.
    (tmp_path / "a.csv").write_bytes(b"s1,1,2\ns2,3,4\r\n\nlast")
    (tmp_path / "b.csv").write_bytes(b"only\n")
    rows = sorted((os.path.basename(r.file_name), r.line_no, r.value)
                  for r in read_text_lines(spark, str(tmp_path)).collect())
    assert rows == [("a.csv", 1, "s1,1,2"), ("a.csv", 2, "s2,3,4\r"), ("a.csv", 3, ""),
                    ("a.csv", 4, "last"), ("b.csv", 1, "only")]


def test_map_with_setup_runs_setup_once_per_task(spark):
    df = spark.range(0, 300, numPartitions=3).withColumnRenamed("id", "n")

    def setup(task):
        return f"{task.name}:{os.getpid()}:{id(task)}"

    def fn(batch: pd.DataFrame, task) -> pd.DataFrame:
        return batch.assign(token=task.resources, task_index=task.index)

    out = custom.map_with_setup(df, fn, "n long, token string, task_index int", setup=setup)
    per_task = out.groupBy("task_index").agg(F.countDistinct("token").alias("tokens"),
                                             F.count("n").alias("rows")).collect()
    assert len(per_task) == 3
    assert all(r.tokens == 1 and r.rows == 100 for r in per_task)


def test_tasks_report_one_setup_and_one_teardown(spark):
    from tidewater.plans.ingest_jobs import increment_with_events
    lines = spark.range(0, 90, numPartitions=3).selectExpr("id AS seq", "string(id) AS value")
    events = increment_with_events(lines).where("event IS NOT NULL").collect()
    assert sorted((e.task_index, e.event, e.lines) for e in events) == [
        (i, *event) for i in range(3) for event in (("setup", 0), ("teardown", 30))]


def test_running_fold_equals_a_plain_fold(spark, monkeypatch):
    # Not commutative, so a wrong order shows; segments of five rows.
    monkeypatch.setattr(custom, "width_for_rows", lambda df, value: 5)
    rows = [(i, None if i % 7 == 0 else "ab"[i % 3 == 0], str(i) if i % 4 else None)
            for i in range(60)]
    df = spark.createDataFrame(rows, "seq long, id string, text string")

    def join(a, b):
        return ((a[0] or "") + "," + (b[0] or ""),)

    want, sofar = [], {}
    for seq, key, text in rows:
        sofar[key] = join(sofar[key], (text,)) if key in sofar else (text,)
        want.append((key, seq, *sofar[key]))
    got = custom.running_fold(df, ["id"], ["text"], join)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == want
    assert custom.running_fold(df.limit(0), ["id"], ["text"], join).count() == 0


def test_fold_and_accumulator_match_builtins(spark):
    rows = [(i, "s1" if i % 3 else "s2", i * 2, None if i % 5 == 0 else i) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, vc int") \
        .withColumn("_w", windows.time_window(event_time("ts"), "10 seconds"))
    item = F.struct("seq", "ts", F.col("vc").cast("bigint").alias("vc"))
    folded = custom.window_fold(df, ["id", "_w"], item, lambda acc, x: F.struct(
        x["seq"].alias("seq"), x["ts"].alias("ts"),
        F.coalesce(acc["vc"] + x["vc"], acc["vc"], x["vc"]).alias("vc")))
    acc = custom.Accumulator(add={"t": F.col("vc").cast("long")}, merge={"t": F.sum},
                             result=lambda s: s["t"])
    summed = custom.window_aggregate(df, ["id", "_w"], acc, with_bounds="_w")
    want = {(r.id, r["_w"].start): (r.ts, r.vc_sum) for r in df.groupBy("id", "_w").agg(
        F.max_by("ts", "seq").alias("ts"), F.sum("vc").alias("vc_sum")).collect()}
    got_fold = {(r.id, r["_w"].start): (r.result.ts, r.result.vc) for r in folded.collect()}
    got_acc = {(r.id, r.window_start): r.result for r in summed.collect()}
    assert got_fold == want
    assert got_acc == {k: v[1] for k, v in want.items()}


def test_window_process_emits_any_number_of_rows(spark):
    rows = [(1, "s1", 1, 5), (2, "s1", 2, 9), (3, "s1", 3, 9), (4, "s2", 4, None)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, vc int")
    contents = windows.window_contents(df, event_time("ts"), "10 seconds")
    from tidewater.plans.custom_jobs import PEAKS_SCHEMA, window_peaks
    out = custom.window_process(contents, window_peaks, PEAKS_SCHEMA)
    assert sorted(r.seq for r in out.collect()) == [2, 3]


def test_sliding_contents_hold_every_reading_once_per_window(spark):
    # Sensor names and times made up for the test: null, repeated, before 1970, and at window edges.
    rows = [(1, "a", 1, 5, -13.0), (2, None, 2, None, 0.0), (2, None, 2, None, 0.0), (3, "a", None, 7, 9.999999),
            (4, "A ", 4, 1, 10.0), (5, "a", 5, 2, None), (6, "a", 6, 3, 12.0), (7, "", 7, 4, 61.5)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, vc int, at double") \
        .withColumn("at", F.col("at").cast("timestamp"))
    for kind in ("timestamp", "timestamp_ntz"):
        times = df.withColumn("at", F.col("at").cast(kind))
        for size, slide in (("10 seconds", "5 seconds"), ("7 seconds", "3 seconds"), ("4 seconds", "4 seconds")):
            want = times.distinct().groupBy("id", F.window("at", size, slide).alias("w")).agg(
                F.count("*").alias("cnt"), F.sort_array(F.collect_list(F.struct("seq", "ts", "vc"))).alias("items")) \
                .select("id", "w.start", "w.end", "cnt", "items")
            got = windows.window_contents(times, "at", size, slide)
            assert [t for _, t in got.dtypes] == [t for _, t in want.dtypes]
            assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, map(tuple, want.collect())))


def test_sliding_contents_group_readings_before_repeating_them(spark):
    df = spark.range(4_000).selectExpr("id as seq", "'a' as id", "id as ts", "1 as vc",
                                       "timestamp_seconds(id) as at")
    got = windows.window_contents(df, "at", "10 seconds", "5 seconds")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and plan.count("Exchange") == 1


def test_kafka_records_round_trip_and_retries(spark):
    # Lines and broker records made up for the test.
    lines = spark.createDataFrame([(1, "s1,1,2"), (2, ""), (3, None)], "line_id long, value string")
    records = kafka.as_records(lines, F.col("value"), F.col("line_id"))
    assert records.columns == ["key", "value", "headers"]
    back = sorted(tuple(r) for r in kafka.record_ids(records).collect())
    assert back == [(1, "s1,1,2"), (2, ""), (3, None)]
    raw = spark.createDataFrame(
        [(None, b"a", "t", 1, 5, 0), (None, b"a", "t", 0, 9, 0), (b"k", b"a", "t", 0, 1, 0),
         (None, None, "t", 2, 2, 0), (None, None, "t", 2, 3, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestampType int") \
        .withColumn("timestamp", F.lit("2026-03-14 00:00:00").cast("timestamp"))
    kept = sorted((r.partition, r.offset) for r in drop_retried(raw).collect())
    assert kept == [(0, 1), (0, 9), (2, 2)]


def test_merge_statements():
    ansi = jdbc.merge_statement("sensor", "sensor_staging", ["id"], ["id", "ts", "vc"])
    assert ansi.startswith("MERGE INTO sensor t USING sensor_staging s ON (t.id = s.id)")
    assert "WHEN NOT MATCHED THEN INSERT (id, ts, vc) VALUES (s.id, s.ts, s.vc)" in ansi
    mysql = jdbc.merge_statement("users", "users_staging", ["id"], ["id", "name"], "mysql")
    assert mysql.endswith("ON DUPLICATE KEY UPDATE name = VALUES(name)")


def test_numbered_lines_do_not_depend_on_how_a_file_is_split(spark, tmp_path):
    # A file made up for the test.
    lines = [f"{i} {'x' * (i % 90)}\r" if i % 5 else "" for i in range(2000)]
    (tmp_path / "lines.txt").write_text("".join(f"{x}\n" for x in lines), newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        got = read_numbered_lines(spark, str(tmp_path / "lines.txt"))
        assert got.rdd.getNumPartitions() > 4
        assert [r.value for r in got.orderBy("line_no").collect()] == lines
        assert {r.line_no for r in got.collect()} == set(range(1, 2001))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_history_of_a_name_that_comes_back(spark):
    changes = spark.createDataFrame([(1, 7, "a"), (2, 7, "b"), (3, 7, "b"), (4, 7, "a"), (5, 8, None)],
                                    "seq long, id long, name string")
    snapshot = spark.createDataFrame([(7, "a")], "id long, name string")
    got = key_history(changes, snapshot, "id", "name").orderBy("id", "version").collect()
    assert [tuple(r) for r in got] == [(7, 1, "a", None, 2), (7, 2, "b", 2, 4), (7, 3, "a", 4, None),
                                       (8, 1, None, 5, None)]
