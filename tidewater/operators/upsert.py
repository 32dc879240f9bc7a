"""Keyed upserts: the latest change per key overwrites the table's row.

A change is an ``INSERT`` into a table with a primary key; a repeated key
overwrites.  The table after a set of changes is the old table with each
changed key replaced by its latest change.  Latest-per-key is a grouped
``max_by`` (partial aggregation, so a hot key is combined map-side), and the
merge is one full outer join on the key.  Replaying the same changes gives
the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import keyed_scan


def latest_per_key(changes: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """The change with the largest ``order`` for each key; null keys dropped."""
    values = [c for c in changes.columns if c not in keys]
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    picked = changes.filter(cond).groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(order)).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def apply_upserts(table: DataFrame, changes: DataFrame, keys: Sequence[str],
                  order: str | None = "seq") -> DataFrame:
    """``table`` after upserting ``changes`` (already one row per key).

    With ``order``, the table may carry that column from earlier upserts and
    a change only replaces a row whose ``order`` is null or smaller, so a
    late copy of an older change never overwrites a newer row.  The result
    keeps ``order`` when ``table`` has it.
    """
    values = [c for c in changes.columns if c not in keys]
    t = table.select(*keys, F.struct(*[c for c in table.columns if c not in keys]).alias("_t"))
    c = changes.select(*keys, F.struct(*values).alias("_c"))
    joined = t.join(c, on=list(keys), how="full_outer")
    take_change = F.col("_c").isNotNull()
    if order and order in table.columns:
        take_change = take_change & (F.col("_t").isNull() | F.col(f"_t.{order}").isNull()
                                     | (F.col(f"_c.{order}") > F.col(f"_t.{order}")))
    out_cols = [x for x in table.columns if x not in keys]
    return joined.select(*keys, *[
        F.when(take_change, F.col(f"_c.{x}") if x in values else F.lit(None))
         .otherwise(F.col(f"_t.{x}")).alias(x) for x in out_cols])


def key_history(changes: DataFrame, snapshot: DataFrame, key: str, value: str,
                order: str = "seq") -> DataFrame:
    """Every version that a keyed table's ``value`` has had, one row each.

    ``key, version, value, from_<order>, to_<order>``: versions count from 1.
    The snapshot's has a null beginning, the current one a null end.  A change
    to the value a key already has makes no version; null equals only null.
    """
    rows = changes.select(key, value, order).unionByName(
        snapshot.select(key, value, F.lit(None).cast(changes.schema[order].dataType).alias(order)))
    seen = keyed_scan(rows, [key], [order], prevs=[value], dedupe=False)
    new = seen.where((F.col("rn") == 1) | ~F.col(value).eqNullSafe(F.col(f"{value}_prev")))
    versions = keyed_scan(new.select(key, value, order), [key], [order], dedupe=False).select(
        key, F.col("rn").cast("int").alias("version"), value, F.col(order).alias(f"from_{order}"))
    following = versions.select(key, (F.col("version") - 1).alias("version"),
                                F.col(f"from_{order}").alias(f"to_{order}"))
    return versions.join(following, [key, "version"], "left")
