"""Explicit schemas of the inputs and outputs.  Nothing is inferred from data."""

from pyspark.sql import types as T

READING = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
])

SENSOR_READINGS = T.StructType(READING.fields + [
    T.StructField("arrival_time", T.TimestampType()),
])

# One reading inside a window's contents.
ITEM = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
])

SENSOR_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

# The record schema of Spark's Kafka source.
KAFKA_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value", T.StringType()),
])

SEQ_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
])

USER_ROWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

USER_TABLE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

SENSOR_TABLE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
])
