"""Streams replayed file by file equal the table results, across restarts."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.helpers import assert_same_rows, data_dir, spark_rows
from tidewater import schemas
from tidewater.operators import alerts, rolling
from tidewater.operators.transforms import tokenize
from tidewater.plans import ingest_jobs, upsert_jobs
from tidewater.plans.upsert_jobs import latest_version
from tidewater.sinks.files import finish, read_batches
from tidewater.sources.tables import read_table, stream_files

PARTS = 4
READINGS_WITH_POS = T.StructType(schemas.SENSOR_READINGS.fields + [T.StructField("_pos", T.LongType())])


def _split(spark, df, folder, order, parts=PARTS):
    """Write ``df`` as ``parts`` files in ``order``; returns their folders."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p}")
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(path, landing, i):
    """Move part ``i`` into the landing folder, newer than every earlier part."""
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            target = os.path.join(str(landing), f"{i:03d}-{f}")
            os.link(os.path.join(path, f), target)
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture
def readings_parts(spark, tmp_path):
    base = data_dir("odd")
    df = read_table(spark, base, "sensor_readings")
    # Files follow arrival order (seq); every repeated delivery of a reading
    # arrives after the original, in the last file.
    copy_rank = F.row_number().over(Window.partitionBy("seq").orderBy("arrival_time"))
    ordered = df.withColumn("_pos", F.when(copy_rank > 1, F.col("seq") + (1 << 40))
                            .otherwise(F.col("seq")))
    return df, _split(spark, ordered, str(tmp_path / "parts"), ["_pos"])


def test_upsert_stream_equals_table_and_replay(spark, tmp_path, readings_parts):
    table, paths = readings_parts
    base = data_dir("odd")
    snapshot = read_table(spark, base, "sensor_snapshot")
    landing = tmp_path / "landing"
    landing.mkdir()
    run = str(tmp_path / "run")
    schema = READINGS_WITH_POS
    for i, p in enumerate(paths):
        _land(p, landing, i)
        if i in (1, len(paths) - 1):
            finish(upsert_jobs.upsert_readings_stream(
                stream_files(spark, str(landing), schema, max_files_per_trigger=1), snapshot, run))
    got = latest_version(spark, run).select("id", "ts", "vc")
    want = upsert_jobs.sensor_sql_to_jdbc_job(spark, base)
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_ingest_resumes_without_loss_or_repeats(spark, tmp_path):
    lines = read_table(spark, data_dir("odd"), "sensor_lines")
    paths = _split(spark, lines, str(tmp_path / "parts"), ["line_id"])
    landing = tmp_path / "landing"
    landing.mkdir()
    run = str(tmp_path / "run")
    for i, p in enumerate(paths):
        _land(p, landing, i)
        if i in (1, len(paths) - 1):
            finish(ingest_jobs.ingest_sensor_lines(
                stream_files(spark, str(landing), schemas.SENSOR_LINES, max_files_per_trigger=1), run))
    readings = read_batches(spark, f"{run}/readings")
    rejects = read_batches(spark, f"{run}/rejects")
    assert readings.count() + rejects.count() == lines.count()
    assert readings.select("seq").distinct().count() == readings.count()


def test_late_readings_and_repeats_in_later_batches_equal_table(spark, tmp_path):
    from tidewater.streaming import carried_scans
    # Readings made up for the test: s1 comes out of order, a null sensor in order.
    batches = [[(1, "s1", 10, 20), (2, "s1", 11, 30), (5, "s1", 14, 5), (7, None, 1, 1)],
               [(3, "s1", 12, 40), (4, "s1", 13, 50), (6, "s1", 15, 60), (2, "s1", 11, 30),
                (7, None, 1, 1), (8, None, 2, 2)]]
    schema = schemas.SENSOR_READINGS
    columns = ["seq", "id", "ts", "vc"]
    landing = tmp_path / "landing"
    landing.mkdir()
    scans = {"sum": carried_scans.rolling_sum_scan(True), "alert": carried_scans.level_alert_scan()}
    frames = []
    for i, rows in enumerate(batches):
        frame = spark.createDataFrame(rows, "seq long, id string, ts long, vc int")
        frames.append(frame)
        part = str(tmp_path / f"part-{i}")
        frame.select(*[(F.col(f.name) if f.name in columns else F.lit(None)).cast(f.dataType)
                       .alias(f.name) for f in schema]).coalesce(1).write.parquet(part)
        _land(part, landing, i)
        for name, scan in scans.items():  # a stop after each batch
            finish(carried_scans.continue_scan(stream_files(spark, str(landing), schema),
                                               str(tmp_path / name), scan, ["id"]))
    table = frames[0].union(frames[1])
    for name, want in {"sum": rolling.rolling_sum_first_ts(table),
                       "alert": alerts.level_alerts(table)}.items():
        got = carried_scans.read_results(spark, str(tmp_path / name), ["id"])
        assert_same_rows(spark_rows(got, want.columns), spark_rows(want))


def test_rows_are_summarised_once_for_results_and_state(spark, tmp_path):
    from tidewater.streaming import carried_scans
    landing, run, built, plans = tmp_path / "landing", str(tmp_path / "run"), [], []
    spark.range(100).select(*[F.col("id").cast(f.dataType).alias(f.name) if f.name != "arrival_time"
                              else F.timestamp_seconds("id").alias(f.name)
                              for f in schemas.SENSOR_READINGS]).write.parquet(str(landing))

    def scan(rows, state):
        built.append(carried_scans.count_window_scan()(rows, state))
        return built[-1]

    def deliver(rows, batch_id):
        plans.append(built[-1][1]._jdf.queryExecution().executedPlan().toString())

    finish(carried_scans.continue_scan(stream_files(spark, str(landing), schemas.SENSOR_READINGS),
                                       run, scan, ["id"], deliver=deliver))
    assert len(plans) == 1 and "InMemoryTableScan" in plans[0]
    assert not built[0][2].storageLevel.useMemory


def test_rows_of_a_batch_are_dealt_out_once(spark, tmp_path):
    from tidewater.streaming import carried_scans
    landing, built, plans = tmp_path / "landing", [], []
    spark.range(100).select("id", F.col("id").alias("seq")).selectExpr(
        "seq", "cast(id % 3 as string) id", "seq ts", "1 vc").write.parquet(str(landing))

    def scan(rows, state):
        built.append(carried_scans.count_window_scan()(rows, state))
        return built[-1]

    def deliver(rows, batch_id):
        plans.append(built[-1][0]._jdf.queryExecution().executedPlan().toString())

    finish(carried_scans.continue_scan(
        stream_files(spark, str(landing), "seq long, id string, ts long, vc int"),
        str(tmp_path / "run"), scan, ["id"], deliver=deliver))
    # Results are built from the dealt-out rows and the summaries, both held ready.
    assert len(plans) == 1 and plans[0].count("InMemoryTableScan") >= 2
    assert not built[0][3].storageLevel.useDisk


def test_carried_word_count_equals_table(spark, tmp_path):
    from tidewater.streaming import carried_scans
    lines = read_table(spark, data_dir("odd"), "text_lines")
    paths = _split(spark, lines, str(tmp_path / "parts"), ["line_id"])
    landing = tmp_path / "landing"
    landing.mkdir()
    run = str(tmp_path / "run")
    for i, p in enumerate(paths):
        _land(p, landing, i)
        if i in (1, len(paths) - 1):
            finish(carried_scans.continue_scan(
                tokenize(stream_files(spark, str(landing), schemas.TEXT_LINES,
                                      max_files_per_trigger=1)),
                run, carried_scans.word_count_scan(), ["word"], "line_id", drop_repeats=False))
    got = read_batches(spark, f"{run}/out")
    want = rolling.running_count(tokenize(lines), ["word"], ["line_id", "pos"])
    assert_same_rows(spark_rows(got, want.columns), spark_rows(want))


def test_broker_ingest_across_batches_counts_each_send_once(spark, tmp_path):
    from tidewater.plans import broker_jobs
    from tests.helpers import duck_rows
    base = data_dir("odd")
    records = read_table(spark, base, "sensor_records")
    paths = _split(spark, records, str(tmp_path / "parts"), list(broker_jobs.RECORD_ORDER),
                   parts=6)
    landing = tmp_path / "landing"
    landing.mkdir()
    run = str(tmp_path / "run")
    for i, p in enumerate(paths):
        _land(p, landing, i)
        if i in (2, len(paths) - 1):
            finish(broker_jobs.ingest_records(
                stream_files(spark, str(landing), schemas.KAFKA_RECORDS, max_files_per_trigger=1),
                run))
    got = broker_jobs.read_readings(spark, run)
    cols = ["partition", "offset", "id", "ts", "vc", "record_time"]
    assert_same_rows(spark_rows(got, cols),
                     duck_rows(broker_jobs.KAFKA_READINGS_INGEST_SQL, base, cols))


def test_broker_retry_in_a_later_batch_is_dropped(spark, tmp_path):
    from tidewater.plans import broker_jobs
    # Records made up for the test: one send, its retry one batch later, one new send.
    t0 = "2026-03-14 00:00:00"
    batches = [
        [(None, b"s1,10,5", "tank-levels", 0, 1, t0, 0)],
        [(None, b"s1,10,5", "tank-levels", 0, 5, t0, 0),
         (b"s2", b"s2,11,6", "tank-levels", 3, 2, "2026-03-14 00:00:01", 0)],
    ]
    landing = tmp_path / "landing"
    run = str(tmp_path / "run")
    for i, rows in enumerate(batches):
        part = str(tmp_path / f"part-{i}")
        spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                    "offset long, timestamp string, timestampType int") \
            .withColumn("timestamp", F.col("timestamp").cast("timestamp")) \
            .select(*schemas.KAFKA_RECORDS.fieldNames()).coalesce(1).write.parquet(part)
        landing.mkdir(exist_ok=True)
        _land(part, landing, i)
        finish(broker_jobs.ingest_records(
            stream_files(spark, str(landing), schemas.KAFKA_RECORDS, max_files_per_trigger=1),
            run))
    got = sorted((r.partition, r.offset, r.id) for r in
                 broker_jobs.read_readings(spark, run).collect())
    assert got == [(0, 1, "s1"), (3, 2, "s2")]
