"""Readings: the typed form of sensor input, and its basic clean-up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READING_COLUMNS = ["seq", "id", "ts", "vc"]
# Epoch seconds of 0001-01-01 and of the end of 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def distinct_readings(df: DataFrame, seq: str = "seq") -> DataFrame:
    """One row per ``seq``: redelivered copies of a reading collapse to one.

    Copies are identical rows, so keeping any of them is exact.  One shuffle
    by ``seq``, evenly spread because ``seq`` is unique per reading.
    """
    return df.dropDuplicates([seq])


def event_time(ts: str | Column = "ts") -> Column:
    """Event time from epoch seconds, as a Spark timestamp.

    Null for a number outside the years 1 to 9999, which no timestamp holds.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.when(col.between(FIRST_SECOND, LAST_SECOND), col))


def stamp_arrival(df: DataFrame, column: str = "arrival_time") -> DataFrame:
    """Add the processing time at which each row entered the job.

    On a stream this is the micro-batch's timestamp, the clock that
    processing-time windows use; on a table every row gets the query's time.
    """
    return df.withColumn(column, F.current_timestamp())
