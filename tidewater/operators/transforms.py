"""Row transforms: projections, conditional expansion, tokenizing, merging.

All are narrow (no shuffle): each output row depends on one input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import parse_integer


def project_id(readings: DataFrame) -> DataFrame:
    """The id of every reading, duplicates kept.

    Keying a stream by id routes rows but never changes them, so the plan is
    a projection with no exchange.
    """
    return readings.select("seq", "id")


def conditional_expand(readings: DataFrame, first_id: str = "s1",
                       second_id: str = "s2") -> DataFrame:
    """Level as text for ``first_id``; time then level for ``second_id``.

    Other ids, null included, give no rows.  Output ``seq, pos, value``.
    """
    idc = F.col("id")
    # The filter reaches the parquet scan and drops other sensors before any
    # later shuffle; the expansion below then emits one or two rows per reading.
    readings = readings.filter(idc.isin(first_id, second_id))
    out = (F.when(idc == first_id, F.array(F.col("vc").cast("string")))
            .when(idc == second_id, F.array(F.col("ts").cast("string"),
                                            F.col("vc").cast("string"))))
    return readings.select("seq", F.posexplode(out).alias("pos", "value"))


def space_tokens(line: Column) -> Column:
    """Split a line at every single space, as Java's ``String.split(" ")`` does.

    Leading and inner empty tokens stay; trailing empty tokens are dropped;
    an empty line is one empty token; a line of spaces only, or null, gives
    none.  Only U+0020 separates: tabs, no-break spaces and carriage returns
    stay inside tokens (``rtrim`` removes spaces only).
    """
    trimmed = F.rtrim(line)
    return (F.when(line.isNull(), F.lit(None))
             .when(line == "", F.array(F.lit("")))
             .when(trimmed == "", F.lit(None))
             .otherwise(F.split(trimmed, " ", -1)))


def tokenize(lines: DataFrame, line_id: str = "line_id", value: str = "value") -> DataFrame:
    """One row per token: ``line_id, pos, word``."""
    return lines.select(line_id, F.posexplode(space_tokens(F.col(value))).alias("pos", "word"))


def parse_increment(lines: DataFrame, seq: str = "seq", value: str = "value") -> DataFrame:
    """Integer lines plus one, in 64 bits; adds ``plus_one`` (null if invalid)."""
    parsed = parse_integer(F.col(value), "int")
    return lines.withColumn("plus_one", parsed.cast("bigint") + F.lit(1))


def merge_streams(numbers: DataFrame, letters: DataFrame, seq: str = "seq",
                  value: str = "value") -> DataFrame:
    """Both inputs as one, tagged with their origin; every row is kept."""
    a = numbers.select(F.lit("number").alias("origin"), F.col(seq).alias("seq"),
                       F.col(value).alias("value"))
    b = letters.select(F.lit("letter").alias("origin"), F.col(seq).alias("seq"),
                       F.col(value).alias("value"))
    return a.unionByName(b)
