"""Results do not depend on how the order is cut into segments."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, data_dir, duck_rows, spark_rows
from tidewater.operators.ordered import width_for_rows
from tidewater.plans import broker_jobs
from tidewater.sources.tables import read_table
from tidewater.streaming import closing_groups


@pytest.fixture(scope="module")
def odd_readings(spark):
    return read_table(spark, data_dir("odd"), "sensor_readings").select("seq", "id", "ts", "vc")


def test_records_top_n_with_one_second_segments(spark, monkeypatch):
    base = data_dir("odd")
    monkeypatch.setattr(closing_groups, "width_for_rows", lambda *_: 1_000_000)
    df = broker_jobs.kafka_sliding_top_n(spark, base)
    assert_same_rows(spark_rows(df), duck_rows(broker_jobs.KAFKA_SLIDING_TOP_N_SQL, base,
                                                df.columns))


def test_width_for_rows_bounds_rows_per_segment(spark):
    df = spark.range(0, 10_000).withColumn("t", (F.col("id") / 10).cast("long"))
    width = width_for_rows(df, F.col("t"), target_rows=100)
    assert width == 10
    assert width_for_rows(df.limit(0), F.col("t")) == 1
