"""Publishing rows to a broker topic.

Spark's Kafka sink delivers **at least once**: after a failure, records of
the last micro-batch may be sent again.  Every record therefore carries a
stable ``record_id`` header (and the same value), so that readers drop
repeats, for example with ``dropDuplicatesWithinWatermark`` or
:func:`tidewater.operators.records.drop_retried`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

CHECKPOINT_INTERVAL = "2 seconds"


def as_records(df: DataFrame, value: Column, record_id: Column, key: Column | None = None
               ) -> DataFrame:
    """Rows in the Kafka sink schema: ``key, value, headers``.

    ``value`` is sent as UTF-8 text, unchanged even when empty; ``key`` is
    null for unkeyed records; ``record_id`` travels as a header.
    """
    header = F.struct(F.lit("record_id").alias("key"),
                      record_id.cast("string").cast("binary").alias("value"))
    return df.select(
        (key.cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key"),
        value.cast("binary").alias("value"),
        F.array(header).alias("headers"))


def record_ids(records: DataFrame) -> DataFrame:
    """Read back ``record_id, value`` from records carrying the id header."""
    hdr = F.filter(F.col("headers"), lambda h: h["key"] == "record_id")
    return records.select(F.element_at(hdr, 1)["value"].cast("string").cast("bigint")
                          .alias("record_id"), F.col("value").cast("string").alias("value"))


def publish_stream(records: DataFrame, servers: str, topic: str, checkpoint: str,
                   interval: str = CHECKPOINT_INTERVAL) -> StreamingQuery:
    """Send a stream of records to ``topic``, checkpointing every ``interval``."""
    return (records.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval)
            .start())
