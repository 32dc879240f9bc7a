"""SQL over readings: a named view, queried with Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.tables import read_table

VIEW = "sensor_readings_view"


def register_readings(spark: SparkSession, base: str, view: str = VIEW) -> str:
    read_table(spark, base, "sensor_readings").createOrReplaceTempView(view)
    return view


def sql_view_select(spark: SparkSession, base: str) -> DataFrame:
    """Every stored row of the view, repeats included; reading fields only."""
    view = register_readings(spark, base)
    return spark.sql(f"SELECT seq, id, ts, vc FROM {view}")


def sql_group_sum(spark: SparkSession, base: str) -> DataFrame:
    """Level sum per sensor in SQL; a repeated ``seq`` counts once.

    The inner grouping on ``(id, seq)`` collapses copies; both aggregates
    combine partially before their shuffles.
    """
    view = register_readings(spark, base)
    return spark.sql(f"""
        SELECT id, CAST(SUM(vc) AS BIGINT) AS vc_sum
        FROM (SELECT id, seq, FIRST(vc) AS vc FROM {view} GROUP BY id, seq)
        GROUP BY id""")


SQL_VIEW_SELECT_SQL = "SELECT seq, id, ts, vc FROM sensor_readings"

SQL_GROUP_SUM_SQL = """
SELECT id, CAST(SUM(vc) AS BIGINT) AS vc_sum
FROM (SELECT DISTINCT seq, id, vc FROM sensor_readings) GROUP BY id
"""
