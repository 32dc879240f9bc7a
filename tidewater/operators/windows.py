"""Time windows (tumbling, sliding) and gap-based sessions over readings.

Windows are half-open ``[start, end)`` and aligned to the Unix epoch in UTC.
Grouping by ``(key, window)`` lets Spark combine partial aggregates on the map
side, so even a 10-hour window of the busiest sensor reaches its reducer as
one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.count_windows import ITEM_FIELDS, items_vc_sum, reading_item
from tidewater.operators.ordered import keyed_scan, running_max_before, width_for_rows
from tidewater.operators.readings import distinct_readings

# Neighbouring sliding windows whose contents are gathered in one group.
WINDOWS_PER_GROUP = 4


def time_window(time: Column | str, size: str, slide: str | None = None) -> Column:
    """Epoch-aligned window struct ``<start, end>`` of a timestamp column."""
    col = F.col(time) if isinstance(time, str) else time
    return F.window(col, size, slide) if slide else F.window(col, size)


def _windowed(readings: DataFrame, keys: Sequence[str], time: Column, size: str,
              slide: str | None) -> DataFrame:
    return distinct_readings(readings).withColumn("_w", time_window(time, size, slide)) \
        .filter(F.col("_w").isNotNull())


def _bounds() -> list[Column]:
    return [F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")]


def window_reduce(readings: DataFrame, time: Column, size: str, slide: str | None = None,
                  keys: Sequence[str] = ("id",)) -> DataFrame:
    """Per key and window: ``ts`` of the latest arrival and the 64-bit level sum."""
    w = _windowed(readings, keys, time, size, slide)
    return w.groupBy(*keys, "_w").agg(
        F.max_by("ts", "seq").alias("ts"),
        F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
    ).select(*keys, *_bounds(), "ts", "vc_sum")


def window_sum_text(readings: DataFrame, time: Column, size: str, slide: str | None = None,
                    keys: Sequence[str] = ("id",)) -> DataFrame:
    """Per key and window: the level sum rendered as base-10 text."""
    w = _windowed(readings, keys, time, size, slide)
    return w.groupBy(*keys, "_w").agg(
        F.sum(F.col("vc").cast("bigint")).cast("string").alias("vc_sum_text"),
    ).select(*keys, *_bounds(), "vc_sum_text")


def window_contents(readings: DataFrame, time: Column, size: str, slide: str | None = None,
                    keys: Sequence[str] = ("id",)) -> DataFrame:
    """Per key and window: count and all readings as structs in ``seq`` order.

    The contents are the result, so each window's rows meet in one place;
    windows of seconds keep that bounded.  Use :func:`window_reduce` when
    only totals are needed.

    A redelivered reading is an identical row with the same time, so it
    falls in the same window as its original.  Sorted, the two are neighbours,
    and the second is dropped there, without a de-duplication shuffle.
    """
    col = F.col(time) if isinstance(time, str) else time
    if slide:
        gathered = _sliding_contents(readings, col, size, slide, keys)
    else:
        w = readings.withColumn("_w", time_window(col, size)).filter(F.col("_w").isNotNull())
        gathered = w.groupBy(*keys, "_w").agg(F.collect_list(reading_item()).alias("items")) \
            .select(*keys, *_bounds(), "items")
    once = F.filter("items", lambda item, i: (i == 0) | (item != F.get("items", i - 1)))
    return gathered.withColumn("items", F.sort_array("items")).withColumn("items", once).select(
        *keys, "window_start", "window_end", F.size("items").cast("bigint").alias("cnt"), "items")


def _micros(duration: str) -> Column:
    return F.unix_micros(F.timestamp_micros(F.lit(0)) + F.lit(duration).cast("interval"))


def _sliding_contents(readings: DataFrame, time: Column, size: str, slide: str,
                      keys: Sequence[str]) -> DataFrame:
    """Readings of each key and sliding window, in no order.

    Grouping holds all rows of a task, so a reading isn't repeated for each of
    its windows first.  It comes once for every run of ``WINDOWS_PER_GROUP``
    neighbouring windows, whose contents are gathered side by side.
    """
    # Bounds have the type that Spark's own windows of this column have.
    kind = readings.select(time_window(time, size, slide)["start"].alias("start")).schema["start"].dataType
    length, step = _micros(size), _micros(slide)
    run = step * WINDOWS_PER_GROUP
    at = F.unix_micros(time.cast("timestamp"))
    earliest = at - length - F.pmod(at - length, step) + step
    runs = F.sequence(earliest - F.pmod(earliest, run), at - F.pmod(at, run), run)
    rows = readings.select(*keys, *ITEM_FIELDS, at.alias("_at"), F.explode(runs).alias("_run")) \
        .withColumn("_at", F.col("_at") - F.col("_run"))
    starts = [step * i for i in range(WINDOWS_PER_GROUP)]
    groups = rows.groupBy(*keys, "_run").agg(*[
        F.collect_list(F.when((F.col("_at") >= start) & (F.col("_at") < start + length),
                              reading_item())).alias(f"_items{i}")
        for i, start in enumerate(starts)])
    windows = groups.select(*keys, F.inline(F.array(*[
        F.struct((F.col("_run") + start).alias("_start"), F.col(f"_items{i}").alias("items"))
        for i, start in enumerate(starts)]))).filter(F.size("items") > 0)
    return windows.select(
        *keys, F.timestamp_micros("_start").cast(kind).alias("window_start"),
        F.timestamp_micros(F.col("_start") + length).cast(kind).alias("window_end"), "items")


def value_counts(readings: DataFrame, time: Column, size: str, slide: str | None = None,
                 value: str = "vc") -> DataFrame:
    """Readings per ``value`` across all keys in each window.

    Readings with a null time or value are left out.
    """
    w = _windowed(readings.filter(F.col(value).isNotNull() & time.isNotNull()), [], time, size,
                  slide)
    return w.groupBy("_w", value).agg(F.count(F.lit(1)).alias("cnt")) \
        .select(*_bounds(), value, "cnt")


def sessions(readings: DataFrame, gap_seconds: int = 5, keys: Sequence[str] = ("id",),
             segment_seconds: int | None = None) -> DataFrame:
    """Per key, gap-based sessions of event time ``ts`` (epoch seconds).

    Readings ordered by ``ts`` belong to one session while each next ``ts`` is
    at most ``gap_seconds`` after the previous one.  Output ``<keys>,
    session_start, session_end`` (last ts plus the gap), ``cnt`` and
    ``vc_sum``.  A session's start is the running maximum of the session
    start times seen so far, so sessions are labelled by the two-level
    ordered scan and then summed with a partial aggregate; no key is ever
    gathered in one task.  Segments are ``segment_seconds`` of event time;
    by default the width is derived from the data's density
    (:func:`tidewater.operators.ordered.width_for_rows`), down to one second.
    """
    base = readings.filter(F.col("ts").isNotNull())
    if segment_seconds is None:
        segment_seconds = width_for_rows(base, F.col("ts"))
    seg = F.floor(F.col("ts") / F.lit(segment_seconds))
    prev = keyed_scan(base, keys, order=["ts", "seq"], prevs=["ts"], segment=seg)
    starts = prev.withColumn(
        "start_here", F.when(F.col("ts_prev").isNull() | (F.col("ts") - F.col("ts_prev") > gap_seconds),
                         F.col("ts")))
    # The start of a row's session is the latest start at or before it: a
    # running maximum, which the ordered scan gives as a running "max before"
    # combined with the row's own start.
    labelled = running_max_before(starts, "start_here", order=["ts", "seq"], keys=keys,
                                  segment=seg, dedupe=False, out="start_before")
    labelled = labelled.withColumn("_sess", F.greatest("start_here", "start_before"))
    return labelled.groupBy(*keys, "_sess").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.max("ts").alias("_last"),
        F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
    ).select(*keys, F.timestamp_seconds("_sess").alias("session_start"),
             F.timestamp_seconds(F.col("_last") + gap_seconds).alias("session_end"),
             "cnt", "vc_sum")


__all__ = ["time_window", "window_reduce", "window_sum_text", "window_contents",
           "value_counts", "sessions", "items_vc_sum"]
