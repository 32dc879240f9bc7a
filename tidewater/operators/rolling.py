"""Rolling per-key aggregates: one output row per input row, in arrival order.

These are ordered left folds -- a key's first row passes through, and each
later row adds its level to the running total -- expressed as the two-level
ordered scan of :mod:`tidewater.operators.ordered`.  The ``*_final`` forms
give only each key's last state and are plain grouped aggregates with
map-side partial aggregation, so hot keys cost nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import DEFAULT_SEGMENT_WIDTH, keyed_scan


def rolling_sum_first_ts(readings: DataFrame, keys: Sequence[str] = ("id",),
                         width: int | None = DEFAULT_SEGMENT_WIDTH) -> DataFrame:
    """Running sum of ``vc`` per key, carrying the key's first ``ts``.

    Output ``seq, <keys>, ts, vc_total``: ``ts`` is the ts of the key's
    earliest reading, ``vc_total`` the 64-bit sum through this reading.
    """
    scanned = keyed_scan(readings, keys, sums=["vc"], firsts=["ts"], width=width)
    return scanned.select("seq", *keys, F.col("ts_first").alias("ts"),
                          F.col("vc_run").alias("vc_total"))


def rolling_sum_last_ts(readings: DataFrame, keys: Sequence[str] = ("id",),
                        width: int | None = DEFAULT_SEGMENT_WIDTH) -> DataFrame:
    """Running sum of ``vc`` per key, keeping each reading's own ``ts``."""
    scanned = keyed_scan(readings, keys, sums=["vc"], width=width)
    return scanned.select("seq", *keys, "ts", F.col("vc_run").alias("vc_total"))


def _final(readings: DataFrame, keys: Sequence[str], pick) -> DataFrame:
    # Copies of one seq are collapsed by grouping on (key, seq) first; both
    # aggregates combine partially before their shuffles.
    one = readings.groupBy(*keys, "seq").agg(F.first("ts").alias("ts"),
                                             F.first("vc").alias("vc"))
    return one.groupBy(*keys).agg(
        pick(F.col("ts"), F.col("seq")).alias("ts"),
        F.sum(F.col("vc").cast("bigint")).alias("vc_total"))


def rolling_sum_first_ts_final(readings: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Each key's last rolling state: first reading's ``ts`` and the total."""
    return _final(readings, keys, F.min_by)


def rolling_sum_last_ts_final(readings: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Each key's last rolling state: latest arrival's ``ts`` and the total."""
    return _final(readings, keys, F.max_by)


def running_count(tokens: DataFrame, keys: Sequence[str], order: Sequence[str],
                  width: int | None = DEFAULT_SEGMENT_WIDTH, out: str = "cnt") -> DataFrame:
    """Number of rows of the same key at or before each row, in ``order``.

    Every row counts (no de-duplication): this is the running word count.
    """
    scanned = keyed_scan(tokens, keys, order=order, width=width, dedupe=False)
    return scanned.withColumnRenamed("rn", out)
