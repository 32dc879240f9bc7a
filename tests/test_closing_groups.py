"""Event-time streams give the same rows however their input is cut."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidewater import schemas
from tidewater.plans import broker_jobs, sensor_reports
from tidewater.sinks.files import finish, read_batches
from tidewater.sources.tables import stream_files
from tidewater.streaming import carried_scans

READING = schemas.READING


def run_cut(spark, folder, frames, schema, start, stops=()):
    """Land one file per frame, running the stream after each of ``stops`` and at the end."""
    landing = folder / "landing"
    landing.mkdir(parents=True)
    for i, frame in enumerate(frames):
        part = folder / f"part-{i}"
        frame.select(*[F.col(f.name).cast(f.dataType) for f in schema]).coalesce(1).write.parquet(str(part))
        for f in part.glob("*.parquet"):
            os.link(f, landing / f"{i:03d}-{f.name}")
            os.utime(landing / f"{i:03d}-{f.name}", (1_700_000_000 + i, 1_700_000_000 + i))
        if i in stops or i == len(frames) - 1:
            finish(start(stream_files(spark, str(landing), schema, max_files_per_trigger=1)))


def readings(spark, rows):
    return spark.createDataFrame(rows, READING)


def plain_sessions(rows, gap=5, delay=3):
    """Sessions by going through all readings one by one."""
    largest, sessions = None, []  # id, times, levels
    for _, sensor, ts, vc in sorted(dict.fromkeys(rows), key=lambda r: r[0]):
        if ts is None:
            continue
        mark = -float("inf") if largest is None else largest - delay
        near = [s for s in sessions if s[0] == sensor and max(s[1]) + gap > mark
                and any(abs(ts - t) <= gap for t in s[1])]
        if near or ts + gap > mark:
            sessions = [s for s in sessions if s not in near]
            sessions.append((sensor, [ts, *(t for s in near for t in s[1])],
                             [vc, *(v for s in near for v in s[2])]))
        largest = ts if largest is None else max(largest, ts)
    return sorted((str(i), min(t), max(t) + gap, len(t),
                   sum(v for v in vs if v is not None) if any(v is not None for v in vs) else None)
                  for i, t, vs in sessions)


def test_corrections_of_a_window_closed_too_early(spark, tmp_path):
    rows = [(i + 1, "s", t, t) for i, t in enumerate([1, 7, 2, 8, 3, 9, 4, 13])]
    readings(spark, rows + rows[:2]).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    got = sensor_reports.late_window_corrections(spark, str(tmp_path)).collect()
    assert [(r.id, r.window_start.second, r.emitted_cnt, r.emitted_vc_sum, r.cnt, r.vc_sum)
            for r in got] == [("s", 0, 2, 3, 4, 10)]


def records(spark, rows):
    """Made-up broker records: key, value, partition, offset, second."""
    return spark.createDataFrame(
        [(k, v, "tank-levels", p, o, s, 0) for k, v, p, o, s in rows],
        "key binary, value binary, topic string, partition int, offset long, timestamp long, timestampType int"
    ).withColumn("timestamp", F.timestamp_seconds("timestamp"))


@pytest.mark.parametrize("cuts", [[7], [1, 2, 3, 4, 5, 6, 7], [3, 7]])
def test_alarms_are_raised_and_cleared_once(spark, tmp_path, cuts):
    levels = [5, 15, 26, 12, 1, 30, 2]
    rows = [(None, f"s,{i},{v}".encode(), i % 2, i, 100 + i) for i, v in enumerate(levels)]
    run = str(tmp_path / "run")
    topic = []
    frames = [records(spark, rows[a:b]) for a, b in zip([0, *cuts], cuts)]
    run_cut(spark, tmp_path, frames, schemas.KAFKA_RECORDS, lambda s: broker_jobs.publish_alarms(
        s, run, lambda changes, _: topic.extend(changes.collect())), stops={0})
    got = carried_scans.read_results(spark, run, ["id"]).orderBy("ts").collect()
    assert [(r.event, r.vc, r.offset) for r in got] == [("raised", 26, 2), ("cleared", 1, 4)]
    assert len(topic) == 2 and bytes(topic[0].key) == b"s"


def test_retries_count_once_however_late_and_at_the_smallest_place(spark, tmp_path):
    first = [(None, b"s,1,20", 3, 7, 0), (b"s", b"s,2,20", 1, 1, 1), (None, b"s,3,x", 0, 1, 2)]
    later = [(None, b"s,1,20", 5, 9, 0), (None, b"s,9,1", 0, 5, 1200), (b"s", b"s,2,20", 0, 8, 1)]
    last = [(None, b"s,1,20", 2, 9, 0), (None, b"s,3,x", 4, 4, 2), (b"s", b"s,2,20", 4, 8, 1)]
    frames = [records(spark, rows) for rows in (first, later, last)]
    run, alarms = str(tmp_path / "run"), str(tmp_path / "alarms")
    run_cut(spark, tmp_path / "a", frames, schemas.KAFKA_RECORDS,
            lambda s: broker_jobs.ingest_records(s, run), stops={0, 1})
    got = broker_jobs.read_readings(spark, run).orderBy("ts").collect()
    assert [(r.ts, r.partition, r.offset) for r in got] == [(1, 2, 9), (2, 0, 8), (9, 0, 5)]
    assert read_batches(spark, f"{run}/rejects").count() == 1
    run_cut(spark, tmp_path / "b", frames, schemas.KAFKA_RECORDS,
            lambda s: broker_jobs.publish_alarms(s, alarms, lambda *_: None))
    got = carried_scans.read_results(spark, alarms, ["id"]).orderBy("ts").collect()
    assert [(r.event, r.ts, r.partition, r.offset) for r in got] == [("raised", 2, 0, 8), ("cleared", 9, 0, 5)]
