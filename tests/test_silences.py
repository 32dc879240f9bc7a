"""Silent sensors: the same silences however the readings are cut into batches."""

import datetime as dt

import pytest

from tidewater.sinks.files import finish
from tidewater.sources.tables import stream_files
from tidewater.streaming.silences import read_silences, watch_silences


def at(minute):
    return dt.datetime(2024, 1, 1, 0, 0) + dt.timedelta(minutes=minute)


@pytest.mark.parametrize("cuts", [[7], [1, 3, 3], [2, 2, 1, 2]])
def test_silences_for_any_batch_cuts(spark, tmp_path, cuts):
    # A watch of an hour, made up for the test; nobody hears from s3.
    rows = [(None, at(0)), ("s1", at(4)), ("s1", at(9)), ("s2", at(10)), ("s1", at(12)),
            ("s2", at(14.9)), (None, at(60))]
    schema = "id string, arrival_time timestamp"
    known = spark.createDataFrame([("s1",), ("s3",), (None,)], "id string")
    path, run = str(tmp_path / "in"), str(tmp_path / "run")
    for size in cuts:  # the job stops after each file and resumes
        part, rows = rows[:size], rows[size:]
        table = spark.createDataFrame(part, schema)
        table.coalesce(1).write.mode("append").parquet(path)
        stream = stream_files(spark, path, table.schema)
        finish(watch_silences(stream, known, run))
    got = {tuple(r) for r in read_silences(spark, run).collect()}
    assert got == {("s1", at(4), at(9)), ("s1", at(12), None), ("s2", at(14.9), None),
                   ("s3", at(0), None)}
