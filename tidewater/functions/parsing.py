"""Column expressions that validate and parse text fields.

A number field is an optional ``+`` or ``-`` followed by ASCII digits only --
no spaces, no other digit scripts, no decimal point -- and must fit its
integer type.  The pattern is anchored with ``\\z`` because ``$`` would also
accept a trailing line terminator such as a carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, nothing else.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def is_signed_digits(text: Column) -> Column:
    """True when ``text`` is an optional sign and ASCII digits only."""
    return text.rlike(SIGNED_DIGITS)


def parse_integer(text: Column, type_name: str) -> Column:
    """``text`` as ``type_name`` (``int`` or ``bigint``), null when invalid.

    Out-of-range values are null rather than errors, and a bare cast is never
    applied to unchecked text because a cast trims white space.
    """
    return F.when(is_signed_digits(text), text.try_cast(type_name))


def reading_fields(value: Column) -> Column:
    """Parse an ``id,ts,vc`` line into a struct of ``(id, ts, vc, reason)``.

    The line is split at every comma with no quoting or trimming; fields past
    the third are ignored.  ``reason`` is null for a valid line and names the
    first failure otherwise.
    """
    parts = F.split(value, ",", -1)
    n = F.size(parts)
    ts_text = F.get(parts, 1)
    vc_text = F.get(parts, 2)
    ts = parse_integer(ts_text, "bigint")
    vc = parse_integer(vc_text, "int")
    reason = (
        F.when(value.isNull(), F.lit("null line"))
        .when(n < 3, F.lit("fewer than 3 fields"))
        .when(~is_signed_digits(ts_text), F.lit("ts is not an integer"))
        .when(ts.isNull(), F.lit("ts out of 64-bit range"))
        .when(~is_signed_digits(vc_text), F.lit("vc is not an integer"))
        .when(vc.isNull(), F.lit("vc out of 32-bit range"))
    )
    return F.struct(
        F.get(parts, 0).alias("id"),
        ts.alias("ts"),
        vc.alias("vc"),
        reason.alias("reason"),
    )
