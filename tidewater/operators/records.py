"""Broker records in the Kafka source schema: retries, tombstones, values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def drop_retried(records: DataFrame, same: tuple[str, ...] = ("topic", "key", "value", "timestamp")
                 ) -> DataFrame:
    """One record per producer send: retries repeat ``same`` at a new offset.

    Records equal in every ``same`` column (nulls equal, bytes exact) are one
    send; the one with the smallest ``(partition, offset)`` is kept whole.
    A grouped ``min`` of ``struct(partition, offset, ...)`` picks it with
    map-side partial aggregation, so a burst of retries never piles up in a
    single task.
    """
    rest = [c for c in records.columns if c not in same]
    order = ["partition", "offset"] + [c for c in rest if c not in ("partition", "offset")]
    # Grouping treats nulls as equal, which is the rule for retries.
    picked = records.groupBy(*same).agg(F.min(F.struct(*order)).alias("_r"))
    return picked.select(*same, *[F.col(f"_r.{c}").alias(c) for c in order]) \
                 .select(*records.columns)


def record_values(records: DataFrame) -> DataFrame:
    """``partition, offset, value``: record values decoded as UTF-8 text."""
    return records.select("partition", "offset", F.col("value").cast("string").alias("value"))


def live_records(records: DataFrame, topic: str) -> DataFrame:
    """Records of ``topic`` that carry a value (tombstones skipped)."""
    return records.filter((F.col("topic") == topic) & F.col("value").isNotNull())
