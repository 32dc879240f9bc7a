"""Intermediate tables of one run, in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_run_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_and_free(table: DataFrame, path: str) -> None:
    """Write ``table`` and delete the shuffle files that writing it took.

    Spark keeps them until the driver collects garbage, so the disk would hold
    those of all steps of a run at once.
    """
    conf = table.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        table.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)


class Scratch:
    """Tables that a run writes, reads again and can remove when done with."""

    def __init__(self, spark: SparkSession, job_name: str):
        self._spark, self._root = spark, new_run_dir(spark, job_name)

    def store(self, name: str, table: DataFrame) -> DataFrame:
        """Write ``table`` and return it as read from storage."""
        path = f"{self._root}/{name}"
        write_and_free(table, path)
        return self._spark.read.schema(table.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Delete tables that :meth:`store` wrote and nothing reads any more."""
        for name in names:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._root}/{name}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
