"""Turning raw reading lines into typed readings, and quarantining the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import reading_fields


def parse_reading_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``id, ts, vc, reason`` parsed from ``id,ts,vc`` text in ``value``.

    ``reason`` is null for a valid line.  Columns of ``lines`` with those
    names are replaced.
    """
    keep = [c for c in lines.columns if c not in ("id", "ts", "vc", "reason")]
    return lines.withColumn("_p", reading_fields(F.col(value))).select(
        *keep, "_p.id", "_p.ts", "_p.vc", "_p.reason")


def valid_readings(parsed: DataFrame, seq: str = "line_id") -> DataFrame:
    """Valid parsed lines as readings ``seq, id, ts, vc``."""
    return parsed.filter(F.col("reason").isNull()).select(
        F.col(seq).alias("seq"), "id", "ts", "vc")


def rejected_lines(parsed: DataFrame, columns: tuple[str, ...] = (
        "line_id", "file_name", "line_no", "value")) -> DataFrame:
    """Lines that failed parsing, with their context and the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(*columns, "reason")
