"""Level alerts that compare each reading with the key's previous reading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import DEFAULT_SEGMENT_WIDTH, keyed_scan

BOTH_ABOVE = "both_above"
JUMP = "jump"


def level_alerts(readings: DataFrame, rule: str = BOTH_ABOVE, threshold: int = 10,
                 keys: Sequence[str] = ("id",),
                 width: int | None = DEFAULT_SEGMENT_WIDTH) -> DataFrame:
    """Readings that alert against the previous reading of their key.

    ``both_above``: the level and the previous level both exceed
    ``threshold``.  ``jump``: they differ by more than ``threshold``, computed
    in 64 bits so extreme levels cannot overflow.  A key's first reading and
    any comparison involving a null level never alert.
    Output ``seq, <keys>, vc, prev_vc``.
    """
    scanned = keyed_scan(readings, keys, prevs=["vc"], width=width)
    vc, prev = F.col("vc"), F.col("vc_prev")
    if rule == BOTH_ABOVE:
        cond = (vc > threshold) & (prev > threshold)
    elif rule == JUMP:
        cond = F.abs(vc.cast("bigint") - prev.cast("bigint")) > threshold
    else:
        raise ValueError(f"unknown alert rule {rule!r}")
    return scanned.filter(F.coalesce(cond, F.lit(False))).select(
        "seq", *keys, "vc", prev.alias("prev_vc"))
