"""Per-key running values on streams, computed with the table algorithm.

Each micro-batch runs the segmented scan of
:mod:`tidewater.operators.ordered`, so a key holding a third of a batch is
still spread over many tasks, and continues from the per-key state the
previous batch left: position, running sums, first and last values, last
order value.  That state is a small table, one row per key, written as
``<run_dir>/state/version=<batch_id>``; rows go to
``<run_dir>/out/batch_id=<batch_id>``.  Both are overwritten when a batch is
run again after a failure, so a replay changes nothing, and a restart
continues from the checkpoint and the last state version.

Batches may be cut anywhere in the order.  Every batch is also kept as
``<run_dir>/rows/batch_id=<batch_id>``.  A row at or before its key's last
processed one is a repeated delivery if an equal key and order value was kept
before, and is dropped.  Otherwise it is a new row that came late: its key is
scanned again from the kept rows, and the key's earlier results are replaced
(``<run_dir>/redone`` names such keys by batch).  :func:`read_results` returns
the results that stand.  A batch in order reads no kept rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tidewater.operators.count_windows import count_window_state
from tidewater.operators.ordered import keyed_scan_state
from tidewater.sinks.files import path_exists, stream_foreach_batch

Scan = Callable[[DataFrame, DataFrame | None], tuple[DataFrame, ...]]


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Equal in all columns, a null equal to a null."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def continue_scan(stream: DataFrame, run_dir: str, scan: Scan, keys: Sequence[str],
                  order: str = "seq", drop_repeats: bool = True, available_now: bool = True,
                  prepare: Callable[[DataFrame, int], DataFrame] | None = None,
                  standing: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                  deliver: Callable[[DataFrame, int], None] | None = None):
    """Run ``scan(rows, state_before) -> (rows_out, state_after, summaries)`` per micro-batch.

    ``summaries`` is what both results are built from; it is worked out once.
    A scan may also return the rows as it deals them out.  They are then dealt
    out once for results and summaries, and kept on disk until the batch is done.

    With ``drop_repeats``, results equal one scan of all rows however the
    batches are cut.  Without it, rows are taken in the order they arrive.
    ``prepare(batch, batch_id)`` gives the rows of a batch, ``standing`` picks
    those kept rows that still count, and ``deliver(rows_out, batch_id)`` hands
    a batch's results on.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        if prepare:
            batch = prepare(batch, batch_id)
        spark = batch.sparkSession
        # A missing version is an error: totals must not start again from zero.
        state = spark.read.parquet(f"{run_dir}/state/version={batch_id - 1}") if batch_id else None
        held = []
        try:
            if drop_repeats:
                # Read back from where they are kept, the rows need no cache.
                path = f"{run_dir}/rows/batch_id={batch_id}"
                batch.write.mode("overwrite").parquet(path)
                batch = spark.read.schema(batch.schema).parquet(path)
            else:
                held.append(batch.persist())
            rows = batch
            if state is not None and drop_repeats:
                rows, state = _resume(batch, batch_id, state)
            rows_out, state_after, summaries, *dealt = scan(rows, state)
            held += [frame.persist(StorageLevel.DISK_ONLY) for frame in dealt]
            held.append(summaries.persist())
            # The state first: it works the summaries out, and the results then find them ready.
            state_after.write.mode("overwrite").parquet(f"{run_dir}/state/version={batch_id}")
            rows_out.write.mode("overwrite").parquet(f"{run_dir}/out/batch_id={batch_id}")
            if deliver:
                deliver(spark.read.schema(rows_out.schema).parquet(f"{run_dir}/out/batch_id={batch_id}"),
                        batch_id)
        finally:
            for frame in held:
                frame.unpersist()

    def _resume(batch: DataFrame, batch_id: int, state: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows to scan and the state to scan them from."""
        spark = batch.sparkSession
        processed = _same(batch, state, keys) & (batch[order] <= state[f"last_{order}"])
        fresh, behind = (batch.join(state, processed, how) for how in ("left_anti", "left_semi"))
        if behind.isEmpty():
            return batch, state
        kept = standing(spark.read.parquet(f"{run_dir}/rows").where(F.col("batch_id") < batch_id)
                        .select(*batch.columns))
        redone = f"{run_dir}/redone/batch_id={batch_id}"
        (behind.join(kept, _same(behind, kept, [*keys, order]), "left_anti")
         .select(*keys).distinct().write.mode("overwrite").parquet(redone))
        late = spark.read.parquet(redone)
        if late.isEmpty():
            return fresh, state
        again = kept.unionByName(batch)
        again = again.join(late, _same(again, late, keys), "left_semi")
        return (fresh.join(late, _same(fresh, late, keys), "left_anti").unionByName(again),
                state.join(late, _same(state, late, keys), "left_anti"))

    return stream_foreach_batch(stream, step, f"{run_dir}/checkpoint", available_now)


def read_results(spark: SparkSession, run_dir: str, keys: Sequence[str]) -> DataFrame:
    """What :func:`continue_scan` wrote, without results replaced since."""
    out = spark.read.parquet(f"{run_dir}/out")
    if path_exists(spark, f"{run_dir}/redone"):
        redone = (spark.read.parquet(f"{run_dir}/redone").groupBy(*keys)
                  .agg(F.max("batch_id").alias("since")))
        out = out.join(redone, _same(out, redone, keys) & (out["batch_id"] < redone["since"]),
                       "left_anti")
    return out.drop("batch_id")


def rolling_sum_scan(keep_first_ts: bool) -> Scan:
    """Running ``vc`` sum per ``id`` with the first or the current ``ts``."""
    def scan(rows: DataFrame, state: DataFrame | None):
        firsts = ["ts"] if keep_first_ts else []
        out, after, summaries = keyed_scan_state(rows.select("seq", "id", "ts", "vc"), ["id"],
                                      sums=["vc"], firsts=firsts, initial=state)
        ts = F.col("ts_first") if keep_first_ts else F.col("ts")
        return out.select("seq", "id", ts.alias("ts"), F.col("vc_run").alias("vc_total")), after, summaries
    return scan


def level_alert_scan(threshold: int = 10) -> Scan:
    """Readings whose level and previous level both exceed ``threshold``."""
    def scan(rows: DataFrame, state: DataFrame | None):
        out, after, summaries = keyed_scan_state(rows.select("seq", "id", "ts", "vc"), ["id"],
                                      prevs=["vc"], initial=state)
        hit = (F.col("vc") > threshold) & (F.col("vc_prev") > threshold)
        return out.filter(F.coalesce(hit, F.lit(False))).select(
            "seq", "id", "vc", F.col("vc_prev").alias("prev_vc")), after, summaries
    return scan


def word_count_scan() -> Scan:
    """Running count per word in ``(line_id, pos)`` order; every token counts."""
    def scan(tokens: DataFrame, state: DataFrame | None):
        out, after, summaries = keyed_scan_state(tokens.select("line_id", "pos", "word"), ["word"],
                                      order=["line_id", "pos"], dedupe=False, initial=state)
        return out.select("line_id", "pos", "word", F.col("rn").alias("cnt")), after, summaries
    return scan


def count_window_scan(size: int = 5, slide: int = 2) -> Scan:
    """Sliding count windows per ``id``, continued across micro-batches."""
    def scan(rows: DataFrame, state: DataFrame | None):
        return count_window_state(rows.select("seq", "id", "ts", "vc"), size, slide,
                                  initial=state)
    return scan
