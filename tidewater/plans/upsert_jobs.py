"""Keyed-table jobs: readings and user changes upserted by primary key.

The external table is given as its rows before the job (a snapshot table);
each job returns the table after it.  :func:`tidewater.sinks.jdbc.upsert_jdbc`
applies the same one-row-per-key changes to a live database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators.upsert import apply_upserts, key_history, latest_per_key
from tidewater.session import new_run_dir
from tidewater.sinks.files import finish, stream_foreach_batch
from tidewater.sources.tables import read_table, stream_table

READINGS_VIEW = "readings"


def readings_changes(spark: SparkSession, readings: DataFrame,
                     view: str = READINGS_VIEW) -> DataFrame:
    """Select every reading through a named SQL view, as keyed changes."""
    readings.createOrReplaceTempView(view)
    return spark.sql(f"SELECT seq, id, ts, vc FROM {view}")


def sensor_sql_to_jdbc_job(spark: SparkSession, base: str) -> DataFrame:
    changes = readings_changes(spark, read_table(spark, base, "sensor_readings"))
    latest = latest_per_key(changes, ["id"]).drop("seq")
    return apply_upserts(read_table(spark, base, "sensor_snapshot"), latest, ["id"], order=None)


def user_changes_from_values(spark: SparkSession, rows: list[tuple[int, int, str | None]]
                             ) -> DataFrame:
    """Literal ``(seq, id, name)`` rows as a change table, via SQL ``VALUES``."""
    def lit(v):
        if v is None:
            return "NULL"
        if isinstance(v, str):
            return "'" + v.replace("'", "''") + "'"
        return str(int(v))
    body = ", ".join(f"({lit(s)}, {lit(i)}, {lit(n)})" for s, i, n in rows)
    return spark.sql(f"SELECT CAST(seq AS BIGINT) seq, CAST(id AS BIGINT) id, "
                     f"CAST(name AS STRING) name FROM VALUES {body} AS t(seq, id, name)")


def user_upsert(spark: SparkSession, base: str) -> DataFrame:
    latest = latest_per_key(read_table(spark, base, "user_rows"), ["id"]).drop("seq")
    return apply_upserts(read_table(spark, base, "user_snapshot"), latest, ["id"], order=None)


def user_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Every name that each user has had, and from which change to which."""
    return key_history(read_table(spark, base, "user_rows"), read_table(spark, base, "user_snapshot"),
                       "id", "name")


def upsert_readings_stream(readings: DataFrame, snapshot: DataFrame, run_dir: str,
                           available_now: bool = True):
    """Keep ``<run_dir>/table/version=<n>`` current from a readings stream.

    The table keeps each row's ``seq``; a batch replaces a row only with a
    reading of larger ``seq``, so repeats and replays change nothing.  Batch
    ``n`` reads version ``n - 1`` (the snapshot for the first) and writes
    version ``n`` with overwrite, so a replayed batch rewrites only itself.
    """
    spark = readings.sparkSession
    table = f"{run_dir}/table"
    start = snapshot.select("id", "ts", "vc", F.lit(None).cast("bigint").alias("seq"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        current = start if batch_id == 0 else spark.read.parquet(f"{table}/version={batch_id - 1}")
        latest = latest_per_key(batch.select("seq", "id", "ts", "vc"), ["id"])
        apply_upserts(current, latest, ["id"], order="seq") \
            .write.mode("overwrite").parquet(f"{table}/version={batch_id}")

    return stream_foreach_batch(readings, upsert, f"{run_dir}/checkpoint", available_now)


def latest_version(spark: SparkSession, run_dir: str) -> DataFrame:
    versions = spark.read.parquet(f"{run_dir}/table")
    last = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == last).drop("version")


def readings_upsert_stream(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "readings_upsert_stream")
    stream = stream_table(spark, base, "sensor_readings", schemas.SENSOR_READINGS)
    finish(upsert_readings_stream(stream, read_table(spark, base, "sensor_snapshot"), run))
    return latest_version(spark, run).select("id", "ts", "vc")


SENSOR_UPSERT_SQL = """
WITH l AS (SELECT id, arg_max_null(ts, seq) AS ts, arg_max_null(vc, seq) AS vc
           FROM sensor_readings WHERE id IS NOT NULL GROUP BY id)
SELECT id, ts, vc FROM l
UNION ALL SELECT id, ts, vc FROM sensor_snapshot WHERE id NOT IN (SELECT id FROM l)
"""

USER_UPSERT_SQL = """
WITH l AS (SELECT id, arg_max_null(name, seq) AS name FROM user_rows GROUP BY id)
SELECT id, name FROM l
UNION ALL SELECT id, name FROM user_snapshot WHERE id NOT IN (SELECT id FROM l)
"""

USER_HISTORY_SQL = """
WITH c AS (SELECT id, name, seq FROM user_rows
           UNION ALL SELECT id, name, CAST(NULL AS BIGINT) FROM user_snapshot),
p AS (SELECT *, lag(name) OVER w AS before, row_number() OVER w AS n FROM c
      WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST)),
v AS (SELECT * FROM p WHERE n = 1 OR name IS DISTINCT FROM before)
SELECT id, CAST(row_number() OVER w AS INT) AS version, name, seq AS from_seq, lead(seq) OVER w AS to_seq
FROM v WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST)
"""
