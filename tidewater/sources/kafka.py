"""Broker (Kafka) topics as sources.

The jobs here take a DataFrame in the Kafka source schema (``key, value,
topic, partition, offset, timestamp, timestampType``), so the same code runs
on a live topic and on records stored as files.  The Kafka connector jar
(``spark-sql-kafka``) must be on the classpath for the live form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Records per micro-batch unless a job says otherwise.
DEFAULT_MAX_OFFSETS_PER_TRIGGER = 10_000_000


def kafka_stream(spark: SparkSession, servers: str, topics: str,
                 starting_offsets: str = "latest", group_id: str | None = None,
                 max_offsets_per_trigger: int | None = DEFAULT_MAX_OFFSETS_PER_TRIGGER,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topics`` (comma separated) as a stream.

    ``group_id`` sets the consumer group (``kafka.group.id``); offsets are
    tracked in the query's checkpoint, so a restart resumes where it stopped.
    ``max_offsets_per_trigger`` bounds each micro-batch.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def kafka_batch(spark: SparkSession, servers: str, topics: str,
                starting_offsets: str = "earliest", ending_offsets: str = "latest") -> DataFrame:
    """Read a bounded range of ``topics`` as a table."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topics)
            .option("startingOffsets", starting_offsets)
            .option("endingOffsets", ending_offsets)
            .load())
