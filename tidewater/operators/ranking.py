"""Top-N per window: the most frequent values of each window.

Values are ranked by count descending, ties broken by the value ascending,
with ``row_number`` so a window yields ``min(n, distinct values)`` rows.  On
tables Catalyst turns the rank filter into a ``WindowGroupLimit`` on both
sides of the shuffle; on streams, where ranking windows are not allowed, the
top entries are picked per window with ``sort_array`` and ``slice``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(counts: DataFrame, n: int = 2, group: tuple[str, ...] = ("window_start", "window_end"),
          value: str = "vc", count: str = "cnt") -> DataFrame:
    """Rows ``<group>, rnk, value, count`` for the top ``n`` values per group."""
    w = Window.partitionBy(*group).orderBy(F.col(count).desc(), F.col(value).asc())
    ranked = counts.withColumn("rnk", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rnk") <= n).select(*group, "rnk", value, count)


def top_n_entries(counts: DataFrame, n: int = 2,
                  group: tuple[str, ...] = ("window_start", "window_end"),
                  value: str = "vc", count: str = "cnt") -> DataFrame:
    """One row per group with ``top``: ``n`` entries ``struct<rnk, vc, cnt>``.

    Works on tables and streams alike (no ranking window): the group's
    ``(-count, value)`` pairs are sorted and cut to ``n``.  Each group holds one
    entry per distinct value, which stays small for levels.
    """
    picked = counts.groupBy(*group).agg(
        F.slice(F.sort_array(F.collect_list(
            F.struct((-F.col(count)).alias("neg"), F.col(value).alias("v")))), 1, n).alias("_top"))
    top = F.transform(
        F.col("_top"),
        lambda e, i: F.struct((i + 1).cast("int").alias("rnk"), e["v"].alias(value),
                              (-e["neg"]).alias(count)))
    return picked.select(*group, top.alias("top"))


def explode_entries(entries: DataFrame, group: tuple[str, ...] = ("window_start", "window_end"),
                    value: str = "vc", count: str = "cnt") -> DataFrame:
    """Flatten ``top`` arrays back to ``<group>, rnk, value, count`` rows."""
    return entries.select(*group, F.explode("top").alias("e")).select(
        *group, F.col("e.rnk").alias("rnk"), F.col(f"e.{value}").alias(value),
        F.col(f"e.{count}").alias(count))
