"""Broker records on a stream, each send counted once however late its retries come.

A producer that retries writes the same key, value and producer time at a new
offset, sometimes much later.  ``<run_dir>/sends`` remembers every send by a
digest, in one folder per hour of producer time, and a batch reads only the
hours its own records belong to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.records import drop_retried, live_records
from tidewater.sinks.files import path_exists


def send_digest() -> Column:
    """What a record and its retries have in common, nulls included."""
    def part(column: str) -> Column:
        return F.coalesce(F.sha2(F.col(column).cast("binary"), 256), F.lit("-"))

    return F.sha2(F.concat_ws("|", part("topic"), part("key"), part("value"),
                              F.coalesce(F.unix_micros("timestamp").cast("string"), F.lit("-"))), 256)


def new_sends(batch: DataFrame, batch_id: int, run_dir: str, topic: str) -> DataFrame:
    """Live records of ``topic`` that count from this batch on, one per send.

    The smallest (partition, offset) of a send counts.  So a retry counts if it
    is smaller than the record counted before, which ``withdrawn_partition``
    and ``withdrawn_offset`` then name; they are null for a send's first record.
    """
    spark = batch.sparkSession
    hour = F.coalesce(F.floor(F.unix_micros("timestamp") / 3_600_000_000), F.lit(0))
    sends = (drop_retried(live_records(batch, topic))
             .withColumn("send", send_digest()).withColumn("hour", hour))
    earlier = _remembered(spark, run_dir, batch_id, sends)
    known = F.struct("withdrawn_partition", "withdrawn_offset")
    fresh = sends.join(earlier, ["hour", "send"], "left").where(
        F.col("withdrawn_partition").isNull() | (F.struct("partition", "offset") < known))
    path = f"{run_dir}/counted/batch_id={batch_id}"
    fresh.write.mode("overwrite").parquet(path)
    fresh = spark.read.schema(fresh.schema).parquet(path)
    (fresh.select("hour", "send", "partition", "offset").repartition("hour")
     .write.mode("overwrite").partitionBy("hour").parquet(f"{run_dir}/sends/batch_id={batch_id}"))
    return fresh.drop("send", "hour")


def _remembered(spark: SparkSession, run_dir: str, batch_id: int, sends: DataFrame) -> DataFrame:
    """The record that counts so far for each send of the hours in ``sends``."""
    schema = "batch_id long, hour long, send string, partition int, offset long"
    if path_exists(spark, f"{run_dir}/sends"):
        hours = [r.hour for r in sends.select("hour").distinct().collect()]  # no more than hours
        store = (spark.read.schema(schema).option("basePath", f"{run_dir}/sends")
                 .parquet(f"{run_dir}/sends").where(F.col("hour").isin(hours))
                 .where(F.col("batch_id") < batch_id))
    else:
        store = spark.createDataFrame([], schema)
    first = store.groupBy("hour", "send").agg(F.min(F.struct("partition", "offset")).alias("r"))
    return first.select("hour", "send", F.col("r.partition").alias("withdrawn_partition"),
                        F.col("r.offset").alias("withdrawn_offset"))


def standing(records: DataFrame, run_dir: str) -> DataFrame:
    """``records`` without those that a smaller retry has replaced since."""
    gone = records.sparkSession.read.parquet(f"{run_dir}/counted").where(
        F.col("withdrawn_partition").isNotNull()).select(
        F.col("withdrawn_partition").alias("partition"), F.col("withdrawn_offset").alias("offset"))
    return records.join(gone, ["partition", "offset"], "left_anti")
