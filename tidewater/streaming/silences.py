"""Sensors that fall silent, and when they came back.

Time is when readings arrive.  ``<run_dir>/heard/version=<n>`` holds when each
sensor was last heard after micro-batch ``n``; it and the outputs are written anew
if a batch runs again, so restarts change nothing.  Batches must follow each
other in order of arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sinks.files import read_batches, stream_foreach_batch


def watch_silences(stream: DataFrame, known: DataFrame, run_dir: str, seconds: int = 300,
                   available_now: bool = True):
    """Write ``alarms`` (id, silent_since) and ``returns`` (with back_at) below ``run_dir``.

    A sensor is silent once ``seconds`` pass without a reading; the arrival of any
    sensor's readings moves the clock.  The ids of ``known`` count as heard when the
    watch starts, others from their first reading.  Null ids only move the clock.
    """
    def long(since: Column, until: Column) -> Column:
        return F.unix_micros(until) - F.unix_micros(since) >= seconds * 1_000_000

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # No silence fits between readings of one slot, so its first and last will do.
        slot = F.floor(F.unix_micros("arrival_time") / F.lit(seconds * 1_000_000))
        spans = batch.groupBy("id", slot.alias("slot")).agg(
            F.min("arrival_time").alias("first_at"), F.max("arrival_time").alias("last_at"))
        spans = spans.select("id", "first_at", "last_at", F.lit(False).alias("alarmed"))
        if batch_id:
            before = spark.read.parquet(f"{run_dir}/heard/version={batch_id - 1}")
        else:
            start = batch.agg(F.min("arrival_time")).first()[0]
            before = known.where(F.col("id").isNotNull()).select("id").distinct().select(
                "id", F.lit(start).alias("last_at"), F.lit(False).alias("alarmed"))
        spans = spans.unionByName(before.withColumn("first_at", F.col("last_at")))
        in_order = Window.partitionBy("id").orderBy("first_at", "last_at")
        spans = spans.withColumn("back_at", F.lead("first_at").over(in_order)).persist()
        try:
            clock = spans.agg(F.max("last_at")).first()[0]
            silent = spans.where(F.col("id").isNotNull() & long(
                F.col("last_at"), F.coalesce("back_at", F.lit(clock)))) \
                .withColumnRenamed("last_at", "silent_since")
            for name, rows in {
                "alarms": silent.where(~F.col("alarmed")).select("id", "silent_since"),
                "returns": silent.where(F.col("back_at").isNotNull())
                           .select("id", "silent_since", "back_at"),
            }.items():
                rows.write.mode("overwrite").parquet(f"{run_dir}/{name}/batch_id={batch_id}")
            (spans.where(F.col("back_at").isNull())
             .select("id", "last_at", (F.col("alarmed") | long(F.col("last_at"), F.lit(clock)))
                     .alias("alarmed"))
             .write.mode("overwrite").parquet(f"{run_dir}/heard/version={batch_id}"))
        finally:
            spans.unpersist()

    return stream_foreach_batch(stream, step, f"{run_dir}/checkpoint", available_now)


def read_silences(spark: SparkSession, run_dir: str) -> DataFrame:
    """Every alarm so far, with ``back_at`` if the sensor came back."""
    return read_batches(spark, f"{run_dir}/alarms").join(
        read_batches(spark, f"{run_dir}/returns"), ["id", "silent_since"], "left")
