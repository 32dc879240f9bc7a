"""Order-dependent per-key operators that stay balanced under hot keys.

Running sums, positions, previous values and "last k rows" depend on every
earlier row of a key.  A plain ``Window.partitionBy(key).orderBy(seq)`` puts a
whole key in one task, and one sensor can hold a third of all rows.  Every
operator here therefore runs in two levels:

1. Rows are cut into *segments*: contiguous ranges of the order (by default
   ``floor(seq / width)``, with the width derived from the data).  A window partitioned by ``(key, segment)`` gives
   each row its value *within* the segment, and one aggregate per
   ``(key, segment)`` summarises the segment.
2. The summaries -- one row per key and segment, far fewer than the rows --
   are combined in segment order to give each segment the value carried in
   from all earlier segments of its key.  They are joined back on
   ``(key, segment)``; the big side is already hash-partitioned and sorted on
   those columns, so the join adds no shuffle of the rows.

Repeated deliveries of one reading (equal in every order column) are dropped
inside the segment window, where the copies are neighbours.

Keys are matched exactly and a null key is a key of its own: each key column
is replaced internally by a non-null pair (is-null flag, value or zero) so
that plain equi-joins and hash partitioning apply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Segment widths are chosen from the data (see width_for_rows) unless given:
# between fifty thousand and two million rows per segment.
DEFAULT_SEGMENT_WIDTH = None
MIN_SEGMENT_ROWS = 50_000
MAX_SEGMENT_ROWS = 2_000_000
# Without keys a segment is sorted whole in one task, and there is one summary
# for each, so segments are smaller.  Many small ones also deal out more evenly.
MAX_UNKEYED_ROWS = 50_000
# Up to this many partitions (``spark.shuffle.sort.bypassMergeThreshold``) Spark
# writes shuffled rows straight to disk; beyond, a task gathers them in memory first.
MAX_UNKEYED_PARTITIONS = 200

_UNB = Window.unboundedPreceding
_CUR = Window.currentRow


def _zero_of(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BinaryType):
        return F.lit(bytearray())
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(0).cast("timestamp").cast(dtype)
    return F.lit(0).cast(dtype)


def with_key_surrogates(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add non-null stand-ins for ``keys``; returns the frame and their names."""
    cols: list[str] = []
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for i, k in enumerate(keys):
        df = df.withColumn(f"_kn{i}", F.col(k).isNull()).withColumn(
            f"_kv{i}", F.coalesce(F.col(k), _zero_of(types[k])))
        cols += [f"_kn{i}", f"_kv{i}"]
    return df, cols


def width_for_rows(df: DataFrame, value: Column, target_rows: int | None = None,
                   most: int = MAX_SEGMENT_ROWS) -> int:
    """A segment width for ``value`` that keeps any segment near ``target_rows``.

    One statistics aggregate (count, min, max) gives the average density of
    ``value``; a segment of the returned width holds at most about
    ``target_rows`` rows even if a single key held every row.  Without a
    target, segments aim at a quarter of the rows per task slot, between
    fifty thousand and ``most`` rows, so that small tables still spread
    over every core and large ones keep each segment's sort in memory.
    """
    return _width_and_rows(df, value, target_rows, most)[0]


def _width_and_rows(df: DataFrame, value: Column, target_rows: int | None,
                    most: int) -> tuple[int, int]:
    stats = df.select(value.alias("v")).agg(F.count("v").alias("n"), F.min("v").alias("lo"),
                                            F.max("v").alias("hi")).first()
    if not stats or not stats["n"]:
        return 1, 0
    n = int(stats["n"])
    if target_rows is None:
        slots = df.sparkSession.sparkContext.defaultParallelism
        target_rows = min(most, max(MIN_SEGMENT_ROWS, n // (4 * slots)))
    span = int(stats["hi"]) - int(stats["lo"]) + 1
    return max(1, (span * target_rows) // n), n


def partitions_for_rows(df: DataFrame, rows: int) -> int:
    """Partitions for a scan of ``rows`` rows without keys.

    Their number grows with the table, up to where dealing the rows out would
    take memory for all that a task has read.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism,
               min(MAX_UNKEYED_PARTITIONS, -(-rows // MAX_UNKEYED_ROWS)))


def segment_by_width(order_col: str, width: int) -> Column:
    """Segments of ``width`` consecutive values of a numeric order column."""
    return F.floor(F.col(order_col) / F.lit(width))


class Segmented:
    """Rows of one key-ordered scan, cut into segments and de-duplicated.

    ``rows`` holds the input plus ``_seg`` and the key stand-ins; ``part`` are
    the partition columns of the segment window ``w``; ``kcols`` partition the
    per-key window over segment summaries, ``ws``.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 segment: Column | None = None, dedupe: bool = True,
                 width: int | None = DEFAULT_SEGMENT_WIDTH, partitions: int | None = None):
        order = list(order)
        if segment is None and width is None:
            if keys:
                width = width_for_rows(df, F.col(order[0]))
            else:
                width, rows = _width_and_rows(df, F.col(order[0]), None, MAX_UNKEYED_ROWS)
                partitions = partitions_for_rows(df, rows)
        seg = segment if segment is not None else segment_by_width(order[0], width)
        df, kcols = with_key_surrogates(df, keys)
        self.kcols = kcols
        self.part = kcols + ["_seg"]
        self.order = order
        self.ws = Window.partitionBy(*kcols).orderBy("_seg")
        payload = [c for c in df.columns if c not in kcols]
        df = df.select(*kcols, F.coalesce(seg.cast("long"), F.lit(-(1 << 62))).alias("_seg"),
                       *order, F.struct(*payload).alias("_row"))
        self.source = df
        if partitions:
            df = df.repartition(partitions, *self.part)
        if dedupe:
            # A repeated delivery is an identical row next to its original in
            # segment order.  Comparing whole rows keeps the packed row intact
            # through the shuffle, so the per-row branch and the
            # segment-summary branch share one exchange and Spark runs it once.
            w_row = Window.partitionBy(*self.part).orderBy(*order)
            same = F.lag("_row").over(w_row).eqNullSafe(F.col("_row"))
            df = df.withColumn("_same", F.coalesce(same, F.lit(False))) \
                   .filter(~F.col("_same"))
        df = df.select(*kcols, "_seg", *order,
                       *[F.col(f"_row.{c}").alias(c) for c in payload if c not in order])
        self.w = Window.partitionBy(*self.part).orderBy(*order)
        self.w_run = self.w.rowsBetween(_UNB, _CUR)
        self.rows = df

    def order_struct(self) -> Column:
        return F.struct(*[F.col(c) for c in self.order])

    def join_carry(self, local: DataFrame, carry: DataFrame) -> DataFrame:
        """Attach per-segment carried values to the rows of each segment."""
        return local.join(carry, on=self.part, how="inner")

    def drop_internal(self, df: DataFrame) -> DataFrame:
        return df.drop(*[c for c in df.columns if c.startswith("_")])


def _null_aware_add(a: Column, b: Column) -> Column:
    """a + b where a null term adds nothing; null only when both are null."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def keyed_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",),
               sums: Sequence[str] = (), firsts: Sequence[str] = (),
               prevs: Sequence[str] = (), segment: Column | None = None,
               width: int | None = DEFAULT_SEGMENT_WIDTH, dedupe: bool = True,
               initial: DataFrame | None = None) -> DataFrame:
    """Per key, in ``order``, add running columns to every row.

    * ``rn``: the row's 1-based position within its key.
    * ``<c>_run`` for ``c`` in ``sums``: 64-bit running sum of ``c`` up to and
      including the row; a null adds nothing and the sum is null until the
      key has a non-null value.
    * ``<c>_first`` for ``c`` in ``firsts``: ``c`` of the key's first row.
    * ``<c>_prev`` for ``c`` in ``prevs``: ``c`` of the previous row of the
      key, null for its first row.

    ``initial`` (optional) is the state left by earlier rows, one row per key
    in the form :func:`keyed_scan_state` returns; the scan then continues
    from it, as a stream does from one micro-batch to the next.
    """
    return _keyed_scan(df, keys, order, sums, firsts, prevs, segment, width, dedupe,
                       initial)[0]


def keyed_scan_state(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",),
                     sums: Sequence[str] = (), firsts: Sequence[str] = (),
                     prevs: Sequence[str] = (), segment: Column | None = None,
                     width: int | None = DEFAULT_SEGMENT_WIDTH, dedupe: bool = True,
                     initial: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """:func:`keyed_scan`, plus the state after the last row of every key.

    The state has one row per key: the keys, ``rn``, ``<c>_run`` for sums,
    ``<c>_first`` for firsts, ``<c>_last`` for prevs and ``last_<order[0]>``.
    Keys of ``initial`` without rows here keep their state.  The third frame
    holds the segment summaries that rows and state are both built from: a
    caller who uses both can persist it, and the rows are summarised once.
    """
    rows, carry, kcols = _keyed_scan(df, keys, order, sums, firsts, prevs, segment, width,
                                     dedupe, initial)
    last = carry.filter(F.col("_is_last"))
    state = last.select(
        *[F.when(F.col(f"_kn{i}"), F.lit(None)).otherwise(F.col(f"_kv{i}")).alias(k)
          for i, k in enumerate(keys)],
        (F.col("_orn") + F.col("_scnt")).alias("rn"),
        *[_null_aware_add(F.col(f"_os_{c}"), F.col(f"_ss_{c}")).alias(f"{c}_run") for c in sums],
        *[F.col(f"_of_{c}").alias(f"{c}_first") for c in firsts],
        *[F.col(f"_sl_{c}").alias(f"{c}_last") for c in prevs],
        F.col(f"_slast.{order[0]}").alias(f"last_{order[0]}"),
    )
    if initial is not None:
        untouched = initial.join(
            state.select(*keys), on=[initial[k].eqNullSafe(state[k]) for k in keys],
            how="left_anti")
        state = state.unionByName(untouched.select(*state.columns))
    return rows, state, carry


def _initial_columns(df: DataFrame, keys: Sequence[str], sums, firsts, prevs,
                     initial: DataFrame | None, kcols: list[str]) -> DataFrame | None:
    """Carried-in state as ``_i_*`` columns keyed by the key stand-ins."""
    if initial is None:
        return None
    init, _ = with_key_surrogates(initial, keys)
    return init.select(
        *kcols, F.lit(True).alias("_i_has"), F.col("rn").cast("long").alias("_i_rn"),
        *[F.col(f"{c}_run").alias(f"_i_s_{c}") for c in sums],
        *[F.col(f"{c}_first").alias(f"_i_f_{c}") for c in firsts],
        *[F.col(f"{c}_last").alias(f"_i_p_{c}") for c in prevs])


def _keyed_scan(df, keys, order, sums, firsts, prevs, segment, width, dedupe, initial):
    s = Segmented(df, keys, order, segment, dedupe, width)
    w, w_run = s.w, s.w_run
    ostruct = s.order_struct()
    local = s.rows.select(
        "*",
        F.row_number().over(w).alias("_lrn"),
        *[F.sum(F.col(c).cast("bigint")).over(w_run).alias(f"_ls_{c}") for c in sums],
        *[F.lag(F.col(c)).over(w).alias(f"_lp_{c}") for c in prevs],
    )
    seg = local.groupBy(*s.part).agg(
        F.count(F.lit(1)).alias("_scnt"),
        *[F.sum(F.col(c).cast("bigint")).alias(f"_ss_{c}") for c in sums],
        *[F.min_by(F.col(c), ostruct).alias(f"_sf_{c}") for c in firsts],
        *[F.max_by(F.col(c), ostruct).alias(f"_sl_{c}") for c in prevs],
        F.max(ostruct).alias("_slast"),
    )
    init = _initial_columns(df, keys, sums, firsts, prevs, initial, s.kcols)
    if init is not None:
        seg = seg.join(init, on=s.kcols, how="left")
        has_init = F.coalesce(F.col("_i_has"), F.lit(False))
    else:
        has_init = F.lit(False)
    before = s.ws.rowsBetween(_UNB, -1)
    first_seg = F.row_number().over(s.ws) == 1

    def init_col(name: str) -> Column:
        return F.col(name) if init is not None else F.lit(None)

    carry = seg.select(
        *s.part, "_scnt", "_slast",
        *[f"_ss_{c}" for c in sums], *[f"_sl_{c}" for c in prevs],
        (F.coalesce(init_col("_i_rn"), F.lit(0))
         + F.coalesce(F.sum("_scnt").over(before), F.lit(0))).alias("_orn"),
        *[_null_aware_add(init_col(f"_i_s_{c}"), F.sum(f"_ss_{c}").over(before))
          .alias(f"_os_{c}") for c in sums],
        *[F.when(has_init, init_col(f"_i_f_{c}"))
          .otherwise(F.first(f"_sf_{c}").over(s.ws.rowsBetween(_UNB, _CUR))).alias(f"_of_{c}")
          for c in firsts],
        *[F.when(first_seg, init_col(f"_i_p_{c}")).otherwise(F.lag(f"_sl_{c}").over(s.ws))
          .alias(f"_op_{c}") for c in prevs],
        F.lead("_seg").over(s.ws).isNull().alias("_is_last"),
    )
    joined = s.join_carry(local, carry.select(
        *s.part, "_orn", *[f"_os_{c}" for c in sums], *[f"_of_{c}" for c in firsts],
        *[f"_op_{c}" for c in prevs]))
    out = joined.select(
        "*",
        (F.col("_orn") + F.col("_lrn")).alias("rn"),
        *[_null_aware_add(F.col(f"_os_{c}"), F.col(f"_ls_{c}")).alias(f"{c}_run")
          for c in sums],
        *[F.col(f"_of_{c}").alias(f"{c}_first") for c in firsts],
        *[F.when(F.col("_lrn") == 1, F.col(f"_op_{c}")).otherwise(F.col(f"_lp_{c}"))
          .alias(f"{c}_prev") for c in prevs],
    )
    return s.drop_internal(out), carry, s.kcols


def _last_n(arr: Column, n: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - n + 1, F.lit(1)), n)


def keyed_last_rows(df: DataFrame, keys: Sequence[str], item: Column, size: int,
                    order: Sequence[str] = ("seq",), every: int = 1,
                    segment: Column | None = None, width: int | None = DEFAULT_SEGMENT_WIDTH,
                    dedupe: bool = True, initial: DataFrame | None = None) -> DataFrame:
    """Per key, at every ``every``-th row, the last ``size`` rows as an array.

    Adds ``rn`` (position within the key) and ``items``, the ``item`` values
    of rows ``rn - size + 1 .. rn`` that exist, in order.  Rows whose ``rn``
    is not a multiple of ``every`` are dropped.  A row's window may reach into
    earlier segments; each segment passes on its last ``size - 1`` items, and
    ``size - 1`` earlier segments always suffice because none is empty.
    ``initial`` continues from the state of :func:`keyed_last_rows_state`.
    """
    return _keyed_last_rows(df, keys, item, size, order, every, segment, width, dedupe,
                            initial)[0]


def keyed_last_rows_state(df: DataFrame, keys: Sequence[str], item: Column, size: int,
                          order: Sequence[str] = ("seq",), every: int = 1,
                          segment: Column | None = None,
                          width: int | None = DEFAULT_SEGMENT_WIDTH, dedupe: bool = True,
                          initial: DataFrame | None = None
                          ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """:func:`keyed_last_rows`, plus each key's state: ``rn``, ``tail`` (its
    last ``size - 1`` items) and ``last_<order[0]>``; the segment summaries
    that both are built from, as :func:`keyed_scan_state` returns them; and the
    rows dealt out by segment, which results and summaries are built from."""
    rows, carry, dealt = _keyed_last_rows(df, keys, item, size, order, every, segment, width,
                                          dedupe, initial)
    tail = max(size - 1, 0)
    state = carry.filter(F.col("_is_last")).select(
        *[F.when(F.col(f"_kn{i}"), F.lit(None)).otherwise(F.col(f"_kv{i}")).alias(k)
          for i, k in enumerate(keys)],
        (F.col("_orn") + F.col("_scnt")).alias("rn"),
        _last_n(F.concat(F.coalesce(F.col("_carry"), F.array()), F.col("_slast")), tail)
        .alias("tail"),
        F.col(f"_slastord.{order[0]}").alias(f"last_{order[0]}"),
    )
    if initial is not None:
        untouched = initial.join(
            state.select(*keys), on=[initial[k].eqNullSafe(state[k]) for k in keys],
            how="left_anti")
        state = state.unionByName(untouched.select(*state.columns))
    return rows, state, carry, dealt


def _keyed_last_rows(df, keys, item, size, order, every, segment, width, dedupe, initial):
    s = Segmented(df, keys, order, segment, dedupe, width)
    w = s.w
    tail = max(size - 1, 0)
    local = s.rows.select(
        "*",
        F.row_number().over(w).alias("_lrn"),
        F.collect_list(item).over(w.rowsBetween(1 - size, _CUR)).alias("_lwin"),
    )
    # A segment's last row already has its count and last items.
    seg = local.withColumn("_end", F.lead(F.lit(True)).over(w).isNull()).where("_end").select(
        *s.part, F.col("_lrn").cast("long").alias("_scnt"), F.col("_lwin").alias("_slast"),
        s.order_struct().alias("_slastord"))
    if initial is not None:
        init, _ = with_key_surrogates(initial, keys)
        seg = seg.join(init.select(*s.kcols, F.col("rn").cast("long").alias("_i_rn"),
                                   F.col("tail").alias("_i_tail")), on=s.kcols, how="left")
        i_rn, i_tail = F.col("_i_rn"), F.coalesce(F.col("_i_tail"), F.array())
    else:
        i_rn, i_tail = F.lit(None), F.array()
    before = s.ws.rowsBetween(_UNB, -1)
    recent = F.flatten(F.collect_list(_last_n(F.col("_slast"), tail))
                       .over(s.ws.rowsBetween(-tail, -1))) if tail else F.array()
    carry = seg.select(
        *s.part, "_scnt", "_slast", "_slastord",
        (F.coalesce(i_rn, F.lit(0))
         + F.coalesce(F.sum("_scnt").over(before), F.lit(0))).alias("_orn"),
        _last_n(F.concat(i_tail, recent), tail).alias("_carry") if tail
        else F.array().alias("_carry"),
        F.lead("_seg").over(s.ws).isNull().alias("_is_last"),
    )
    out = s.join_carry(local, carry.select(*s.part, "_orn", "_carry")) \
        .withColumn("rn", F.col("_orn") + F.col("_lrn"))
    if every > 1:
        out = out.filter(F.col("rn") % every == 0)
    both = F.when(F.col("_lrn") >= size, F.col("_lwin")).otherwise(
        F.concat(F.coalesce(F.col("_carry"), F.array()), F.col("_lwin")))
    out = out.withColumn("_both", both).withColumn("items", _last_n(F.col("_both"), size))
    return s.drop_internal(out), carry, s.rows


def running_max_before(df: DataFrame, value: str, order: Sequence[str] = ("seq",),
                       keys: Sequence[str] = (), segment: Column | None = None,
                       width: int | None = DEFAULT_SEGMENT_WIDTH, dedupe: bool = True,
                       out: str | None = None, partitions: int | None = None,
                       cached: bool = False, keep_segment: str | None = None) -> DataFrame:
    """Add the largest ``value`` among strictly earlier rows (null for none).

    With no ``keys`` this is a global running maximum over the whole table,
    still computed segment by segment so no task sees more than a few segments.
    ``partitions`` says over how many the segments are dealt.  Spark doesn't
    share an exchange of ``cached`` rows, so that their segments' maxima, which
    copies don't change, are taken from the cache instead of dealt-out rows.
    ``keep_segment`` names a column for the segment: the rows of one lie in one
    partition, so grouping by it needs no shuffle.
    """
    out = out or f"{value}_max_before"
    s = Segmented(df, keys, order, segment, dedupe, width, partitions)
    local = s.rows.select(
        "*", F.max(value).over(s.w.rowsBetween(_UNB, -1)).alias("_lmax"))
    seg = (s.source.groupBy(*s.part).agg(F.max(f"_row.{value}").alias("_smax")) if cached
           else local.groupBy(*s.part).agg(F.max(value).alias("_smax")))
    carry = seg.select(*s.part, F.max("_smax").over(s.ws.rowsBetween(_UNB, -1)).alias("_omax"))
    res = s.join_carry(local, carry).withColumn(out, F.greatest("_omax", "_lmax"))
    return s.drop_internal(res.withColumn(keep_segment, F.col("_seg")) if keep_segment else res)
