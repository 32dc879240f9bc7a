"""Jobs on broker records (the Kafka source schema).

In production the records come from :func:`tidewater.sources.kafka.kafka_stream`;
the ``(spark, base)`` forms replay the ``sensor_records`` table, which holds
records in exactly that schema, through a file stream in its place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators.ingest import parse_reading_lines
from tidewater.operators.ordered import keyed_last_rows_state, width_for_rows
from tidewater.operators.records import drop_retried, record_values
from tidewater.plans import stream_jobs
from tidewater.session import new_run_dir
from tidewater.sinks import kafka as kafka_sink
from tidewater.sinks.files import (batch_outputs, finish, read_batches, stream_foreach_batch,
                                   stream_to_table)
from tidewater.sources.tables import read_table, stream_table
from tidewater.streaming import carried_scans, closing_groups
from tidewater.streaming.counted_sends import new_sends, standing

TOPIC = "tank-levels"
# Arrival order of records: producer time, then partition, then offset.
RECORD_ORDER = ("timestamp", "partition", "offset")


def dedupe_kafka_records(spark: SparkSession, base: str) -> DataFrame:
    return drop_retried(read_table(spark, base, "sensor_records"))


# --- source job: values as text ------------------------------------------

def deliver_values(records: DataFrame, run_dir: str, topic: str = TOPIC,
                   available_now: bool = True):
    """Stream ``partition, offset, value`` of ``topic`` to ``<run_dir>/values``."""
    out = record_values(records.filter(F.col("topic") == topic))
    return stream_to_table(out, f"{run_dir}/values", f"{run_dir}/checkpoint", available_now)


def kafka_source_job(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "kafka_source_job")
    finish(deliver_values(stream_table(spark, base, "sensor_records", schemas.KAFKA_RECORDS), run))
    return spark.read.parquet(f"{run}/values")


# --- ingest job: counted records parsed into readings -----------------------

def _parsed(sends: DataFrame) -> DataFrame:
    return parse_reading_lines(sends.withColumn("text", F.col("value").cast("string")), "text")


def ingest_records(records: DataFrame, run_dir: str, topic: str = TOPIC,
                   available_now: bool = True):
    """Stream records into ``<run_dir>/readings`` and ``<run_dir>/rejects``.

    Each send counts once, by its smallest (partition, offset), whatever batch
    that comes in; :func:`read_readings` leaves out records replaced since.
    Outputs are written per batch with overwrite, so a replayed batch changes
    nothing.
    """
    def readings(parsed: DataFrame) -> DataFrame:
        return parsed.where(F.col("reason").isNull()).select(
            "partition", "offset", "id", "ts", "vc", F.col("timestamp").alias("record_time"))

    def rejects(parsed: DataFrame) -> DataFrame:
        return parsed.where(F.col("reason").isNotNull()).select(
            "topic", "partition", "offset", "key", "value", "reason")

    write = batch_outputs({"readings": (readings, f"{run_dir}/readings"),
                           "rejects": (rejects, f"{run_dir}/rejects")},
                          prepare=lambda batch, n: _parsed(new_sends(batch, n, run_dir, topic)))
    return stream_foreach_batch(records, write, f"{run_dir}/checkpoint", available_now)


def read_readings(spark: SparkSession, run_dir: str) -> DataFrame:
    """The readings that :func:`ingest_records` wrote and that still count."""
    return standing(read_batches(spark, f"{run_dir}/readings"), run_dir)


def _records_stream(spark: SparkSession, base: str) -> DataFrame:
    return stream_table(spark, base, "sensor_records", schemas.KAFKA_RECORDS)


def kafka_readings_ingest(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "kafka_readings_ingest")
    finish(ingest_records(_records_stream(spark, base), run))
    return read_readings(spark, run)


# --- alarms: raised while a level stays high, cleared when it falls back ---------

def level_alarm_scan(threshold: int = 10) -> carried_scans.Scan:
    """Changes of each id's alarm.

    An alarm is active exactly when the last two levels are high, so the last
    three levels tell whether a reading raises or clears it, and no state runs
    through all of an id's readings.
    """
    def scan(rows: DataFrame, state: DataFrame | None):
        micros = F.unix_micros("at.timestamp")
        last, after, *shared = keyed_last_rows_state(
            rows, ["id"], F.col("vc"), size=3, order=["at"],
            segment=F.floor(micros / F.lit(width_for_rows(rows, micros))), initial=state)

        def high(back: int) -> Column:
            return F.coalesce(F.get("items", F.size("items") - 1 - back) > threshold, F.lit(False))

        event = (F.when(high(0) & high(1) & ~high(2), "raised")
                 .when(~high(0) & high(1) & high(2), "cleared"))
        return last.withColumn("event", event).where(F.col("event").isNotNull()).select(
            "at.partition", "at.offset", "id", "event", "ts", "vc"), after, *shared
    return scan


def alarm_records(changes: DataFrame) -> DataFrame:
    """Alarm changes as records keyed by sensor; the id tells repeats apart."""
    return kafka_sink.as_records(
        changes, F.to_json(F.struct("id", "event", "ts", "vc")),
        F.concat_ws(":", "partition", "offset"), key=F.col("id"))


def publish_alarms(records: DataFrame, run_dir: str, publish: Callable[[DataFrame, int], None],
                   topic: str = TOPIC, threshold: int = 10, available_now: bool = True):
    """Keep every sensor's alarm on a stream of records and publish its changes.

    Changes are kept in ``<run_dir>/out``, and each batch's go to ``publish``.
    A batch that runs again publishes the same records under the same ids.
    Values that don't parse go to ``<run_dir>/rejects``.
    """
    def readings(batch: DataFrame, batch_id: int) -> DataFrame:
        parsed = _parsed(new_sends(batch, batch_id, run_dir, topic))
        (parsed.where(F.col("reason").isNotNull())
         .select("topic", "partition", "offset", "key", "value", "reason")
         .write.mode("overwrite").parquet(f"{run_dir}/rejects/batch_id={batch_id}"))
        return parsed.where(F.col("reason").isNull()).select(
            F.struct(*RECORD_ORDER).alias("at"), "partition", "offset", "id", "ts", "vc")

    return carried_scans.continue_scan(
        records, run_dir, level_alarm_scan(threshold), ["id"], order="at",
        available_now=available_now, prepare=readings, standing=lambda rows: standing(rows, run_dir),
        deliver=lambda changes, batch_id: publish(alarm_records(changes), batch_id))


def kafka_level_alarm_job(spark: SparkSession, base: str) -> DataFrame:
    """Alarm changes of all sensors.

    Without a broker in reach, the alarm topic is a table in the sink schema.
    """
    run = new_run_dir(spark, "kafka_level_alarm_job")

    def publish(records: DataFrame, batch_id: int) -> None:
        records.write.mode("overwrite").parquet(f"{run}/topic/batch_id={batch_id}")

    finish(publish_alarms(_records_stream(spark, base), run, publish))
    return carried_scans.read_results(spark, run, ["id"])


# --- sink job: lines published as unkeyed records -----------------------------

SINK_INTERVAL = "2 seconds"


def line_records(lines: DataFrame) -> DataFrame:
    """Sensor lines as unkeyed records carrying ``record_id = line_id``."""
    return kafka_sink.as_records(lines, F.col("value"), F.col("line_id"))


def publish_lines(lines: DataFrame, servers: str, topic: str, checkpoint: str):
    """Send lines to ``topic`` at least once, checkpointing every 2 seconds."""
    return kafka_sink.publish_stream(line_records(lines), servers, topic, checkpoint)


def kafka_sink_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish sensor lines and read the topic back as ``record_id, value``.

    Without a broker in reach, the records are appended to a table in the
    sink schema at the same checkpoint interval; reading them back applies
    the same header decoding a consumer would.
    """
    run = new_run_dir(spark, "kafka_sink_job")
    lines = stream_table(spark, base, "sensor_lines", schemas.SENSOR_LINES)
    query = stream_to_table(line_records(lines), f"{run}/topic", f"{run}/checkpoint",
                            processing_time=SINK_INTERVAL)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return kafka_sink.record_ids(spark.read.parquet(f"{run}/topic"))


# --- top-N fed by records --------------------------------------------------------

def records_top_n(records: DataFrame, run_dir: str, topic: str = TOPIC, n: int = 2,
                  size: int = 10, slide: int = 5, delay: int = 3, available_now: bool = True):
    """Top ``n`` levels per sliding window of a stream of records.

    Ranked rows go to ``<run_dir>/ranked`` once a window closes, and values that
    don't parse to ``<run_dir>/rejects``.
    """
    def readings(batch: DataFrame, batch_id: int) -> DataFrame:
        sends = new_sends(batch, batch_id, run_dir, topic)
        # The window of a send counted before has it already.
        parsed = _parsed(sends.where(F.col("withdrawn_partition").isNull()))
        (parsed.where(F.col("reason").isNotNull())
         .select("topic", "partition", "offset", "key", "value", "reason")
         .write.mode("overwrite").parquet(f"{run_dir}/rejects/batch_id={batch_id}"))
        return parsed.where(F.col("reason").isNull()).select(*RECORD_ORDER, "id", "ts", "vc")

    return closing_groups.close_groups(
        records, run_dir, closing_groups.merge_counts(size, slide), stream_jobs.ranked_outputs(n),
        delay, order=RECORD_ORDER, order_number=lambda: F.unix_micros("timestamp"),
        drop_repeats=False, prepare=readings, available_now=available_now)


def kafka_sliding_top_n(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "kafka_sliding_top_n")
    finish(records_top_n(_records_stream(spark, base), run))
    closing_groups.close_rest(spark, run, stream_jobs.ranked_outputs())
    return read_batches(spark, f"{run}/ranked")


# DuckDB statements stating the same results.
DEDUPE_KAFKA_RECORDS_SQL = """
SELECT * FROM sensor_records
QUALIFY row_number() OVER (PARTITION BY topic, key, value, timestamp
                           ORDER BY partition, "offset") = 1
"""

KAFKA_SOURCE_SQL = """
SELECT partition, "offset", decode(value) AS value FROM sensor_records WHERE topic = 'tank-levels'
"""

_COUNTED_RECORDS_SQL = """
WITH c AS (
  SELECT * FROM sensor_records WHERE topic = 'tank-levels' AND value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key, value, timestamp ORDER BY partition, "offset") = 1),
p AS (SELECT *, string_split(decode(value), ',') AS f FROM c),
v AS (
  SELECT partition, "offset", timestamp, f[1] AS id, CAST(f[2] AS BIGINT) AS ts,
         CAST(f[3] AS INTEGER) AS vc
  FROM p
  WHERE len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)
"""

KAFKA_READINGS_INGEST_SQL = _COUNTED_RECORDS_SQL + """
SELECT partition, "offset", id, ts, vc, timestamp AS record_time FROM v
"""

KAFKA_SLIDING_TOP_N_SQL = _COUNTED_RECORDS_SQL + """,
m AS (SELECT *, max(ts) OVER (ORDER BY timestamp, partition, "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm FROM v),
b AS (SELECT vc, (CAST(floor(ts / 5.0) AS BIGINT) - k) * 5 AS ws, wm FROM m, range(2) t(k)),
k AS (SELECT ws, vc, count(*) AS cnt FROM b WHERE wm IS NULL OR ws + 10 > wm GROUP BY ws, vc)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, vc) AS INT) AS rnk, vc, cnt
FROM k QUALIFY rnk <= 2
"""

KAFKA_SINK_SQL = "SELECT line_id AS record_id, value FROM sensor_lines"

KAFKA_LEVEL_ALARM_SQL = _COUNTED_RECORDS_SQL + """,
l AS (SELECT *, vc > 10 AS h0,
             coalesce(lag(vc) OVER o > 10, false) AS h1, coalesce(lag(vc, 2) OVER o > 10, false) AS h2
      FROM v WINDOW o AS (PARTITION BY id ORDER BY timestamp, partition, "offset"))
SELECT partition, "offset", id, CASE WHEN h0 THEN 'raised' ELSE 'cleared' END AS event, ts, vc
FROM l WHERE h1 AND h0 <> h2
"""
