"""Parquet tables, read whole as batches or file by file as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Files per micro-batch unless a job says otherwise: a backlog is worked off
# in bounded batches, so keyed state never sees a whole backlog at once.
DEFAULT_MAX_FILES_PER_TRIGGER = 1000


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(base, name))


def single_file_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    The file stream source lists a directory or a glob; a glob is how one
    stored file, such as a table kept as a single parquet file, becomes a
    stream source.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def stream_files(spark: SparkSession, path: str, schema: StructType,
                 fmt: str = "parquet",
                 max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream the files at ``path`` (a folder or a glob) with a fixed schema.

    ``max_files_per_trigger`` bounds each micro-batch, which bounds the rows
    any one key contributes to a batch of keyed state.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def stream_table(spark: SparkSession, base: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream table ``name`` from ``base`` as a file source."""
    return stream_files(spark, single_file_glob(table_path(base, name)), schema,
                        "parquet", max_files_per_trigger)
