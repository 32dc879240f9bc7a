"""Spans found in texts: their schema, and digests of them for comparison."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, LongType, StringType, StructField,
                               StructType)

# Code points, end exclusive.  ``by_rule``: a fixed pattern found it.
SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()),
                   StructField("end", LongType()), StructField("by_rule", BooleanType())])
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                  ("end", pa.int64()), ("by_rule", pa.bool_())]))


def spans_schema(id_col: str, id_type: DataType) -> StructType:
    return StructType([StructField(id_col, id_type), StructField("spans", ArrayType(SPAN))])


def count_kind(kind: str) -> Column:
    """Spans of a kind that the fixed patterns found."""
    return F.size(F.filter("spans", lambda s: s["by_rule"] & (s["kind"] == kind))).cast("long")


def joined(spans: Column) -> Column:
    """``kind:start:end`` of the spans in their order, joined by commas."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def rule_digest() -> Column:
    """SHA-256 of the spans that the fixed patterns found."""
    return F.sha2(joined(F.filter("spans", lambda s: s["by_rule"])), 256)
