"""Ingest jobs: raw lines in, typed rows and a quarantine out.

Each streaming job reads its input as a file stream with an explicit schema,
writes every micro-batch to durable tables under ``run_dir`` with
idempotent per-batch writes, and resumes from ``<run_dir>/checkpoint`` after
a stop.  The ``(spark, base)`` forms start a fresh run folder below the
session's ``spark.checkpoint.dir``, drain the input and return the result.
"""

from __future__ import annotations

import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators.custom import TaskInfo, map_with_setup
from tidewater.operators.ingest import parse_reading_lines, rejected_lines, valid_readings
from tidewater.operators.transforms import merge_streams as _merge_streams
from tidewater.session import new_run_dir
from tidewater.sinks.files import batch_outputs, finish, read_batches, stream_foreach_batch
from tidewater.sources.tables import read_table, stream_table

log = logging.getLogger("tidewater.ingest")


def ingest_sensor_lines(lines: DataFrame, run_dir: str, available_now: bool = True):
    """Stream reading lines into ``<run_dir>/readings`` and ``<run_dir>/rejects``."""
    write = batch_outputs({
        "readings": (lambda b: valid_readings(b, "line_id"), f"{run_dir}/readings"),
        "rejects": (rejected_lines, f"{run_dir}/rejects"),
    }, prepare=lambda b, _: parse_reading_lines(b))
    return stream_foreach_batch(lines, write, f"{run_dir}/checkpoint", available_now)


def sensor_lines_ingest(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "sensor_lines_ingest")
    lines = stream_table(spark, base, "sensor_lines", schemas.SENSOR_LINES)
    finish(ingest_sensor_lines(lines, run))
    return read_batches(spark, f"{run}/readings")


def parse_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine of the ingest job, computed over the whole table."""
    return rejected_lines(parse_reading_lines(read_table(spark, base, "sensor_lines")))


def increment_batch(batch: pd.DataFrame, task: TaskInfo) -> pd.DataFrame:
    """Parse integer text and add one; invalid text gets a reason instead.

    Valid text is an optional sign and ASCII digits whose value fits 32
    bits.  ``[0-9]`` in Python's ``re`` matches ASCII digits only.  Parsing is
    vectorized: sign and leading zeros are stripped, at most ten digits are
    converted in one call, and the range is checked on the result.
    """
    text = batch["value"]
    ok = text.notna() & text.astype("string").str.fullmatch(r"[+-]?[0-9]+", na=False)
    valid = text[ok].astype(str)
    digits = valid.str.lstrip("+-").str.lstrip("0")
    digits = digits.where(digits != "", "0")
    short = digits.str.len() <= 10
    magnitude = pd.to_numeric(digits[short]).astype("int64")
    parsed = magnitude.where(~valid[short].str.startswith("-"), -magnitude)
    in_range = parsed.between(-2**31, 2**31 - 1)
    values = pd.Series(pd.NA, index=batch.index, dtype="Int64")
    values.loc[parsed.index[in_range]] = parsed[in_range] + 1
    reason = pd.Series(None, index=batch.index, dtype="object")
    reason[~ok] = "not an integer"
    reason.loc[valid.index[~short]] = "out of 32-bit range"
    reason.loc[parsed.index[~in_range]] = "out of 32-bit range"
    reason[text.isna()] = "null line"
    task.resources["lines"] += len(batch)
    return pd.DataFrame({"seq": batch["seq"], "value": text, "plus_one": values,
                         "reason": reason, "task_name": task.name, "task_index": task.index,
                         "event": None, "lines": pd.array([pd.NA] * len(batch), "Int64")})


INCREMENT_SCHEMA = ("seq long, value string, plus_one long, reason string, "
                    "task_name string, task_index int, event string, lines long")


def start_counting(task: TaskInfo) -> dict[str, int]:
    """Setup: the task counts its lines."""
    return {"lines": 0}


def stop_counting(task: TaskInfo) -> None:
    """Teardown: the count goes to the log."""
    log.info("task %s (index %d) mapped %d lines", task.name, task.index, task.resources["lines"])


def task_event(task: TaskInfo, event: str) -> pd.DataFrame:
    """A row that reports a task's setup or teardown, and its lines so far."""
    return pd.DataFrame({"seq": pd.array([pd.NA], "Int64"), "value": None,
                         "plus_one": pd.array([pd.NA], "Int64"), "reason": None,
                         "task_name": task.name, "task_index": task.index, "event": event,
                         "lines": task.resources["lines"]})


def increment_with_events(lines: DataFrame) -> DataFrame:
    """Number lines mapped to ``plus_one`` (null when invalid), and task events.

    Rows with an ``event`` report that a task was set up or torn down; all
    others are lines.
    """
    return map_with_setup(lines, increment_batch, INCREMENT_SCHEMA, setup=start_counting,
                          teardown=stop_counting, report=task_event)


def increment_lines(lines: DataFrame) -> DataFrame:
    """Number lines mapped to ``plus_one`` (null when invalid), without task events."""
    return increment_with_events(lines).where(F.col("event").isNull()).drop("event", "lines")


def increment_number_lines(lines: DataFrame, run_dir: str, available_now: bool = True):
    """Stream number lines into ``results`` and ``rejects`` below ``run_dir``.

    ``tasks`` gets the setup and teardown of every task.
    """
    write = batch_outputs({
        "results": (lambda b: b.filter(F.col("plus_one").isNotNull()).select("seq", "plus_one"),
                    f"{run_dir}/results"),
        "rejects": (lambda b: b.filter(F.col("reason").isNotNull())
                    .select("seq", "value", "reason"), f"{run_dir}/rejects"),
        "tasks": (lambda b: b.filter(F.col("event").isNotNull())
                  .select("task_name", "task_index", "event", "lines"), f"{run_dir}/tasks"),
    }, prepare=lambda b, _: increment_with_events(b))
    return stream_foreach_batch(lines, write, f"{run_dir}/checkpoint", available_now)


def increment_lines_job(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "increment_lines_job")
    lines = stream_table(spark, base, "number_lines", schemas.SEQ_LINES)
    finish(increment_number_lines(lines, run))
    return read_batches(spark, f"{run}/results")


def map_with_setup_job(spark: SparkSession, base: str) -> DataFrame:
    """Number lines mapped per task, with the task that mapped each row.

    Two more rows per task report its setup and teardown.
    """
    return increment_with_events(read_table(spark, base, "number_lines"))


def merge_streams(spark: SparkSession, base: str) -> DataFrame:
    return _merge_streams(read_table(spark, base, "number_lines"),
                          read_table(spark, base, "letter_lines"))


# DuckDB statements stating the same results.
_LINE_FIELDS_SQL = """
WITH p AS (
  SELECT line_id, file_name, line_no, value, string_split(value, ',') AS f FROM sensor_lines),
v AS (
  SELECT *, len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+')
            AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
            AND regexp_full_match(f[3], '[+-]?[0-9]+')
            AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AS ok
  FROM p)
"""

SENSOR_LINES_INGEST_SQL = _LINE_FIELDS_SQL + """
SELECT line_id AS seq, f[1] AS id, CAST(f[2] AS BIGINT) AS ts, CAST(f[3] AS INTEGER) AS vc
FROM v WHERE ok
"""

PARSE_REJECTS_SQL = _LINE_FIELDS_SQL + """
SELECT line_id, file_name, line_no, value FROM v WHERE ok IS NOT TRUE
"""

INCREMENT_LINES_SQL = """
SELECT seq, CAST(value AS BIGINT) + 1 AS plus_one FROM number_lines
WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
"""

MERGE_STREAMS_SQL = """
SELECT 'number' AS origin, seq, value FROM number_lines
UNION ALL SELECT 'letter', seq, value FROM letter_lines
"""
