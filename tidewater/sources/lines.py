"""Text line input: landing files of lines, as tables or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import DEFAULT_MAX_FILES_PER_TRIGGER


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` with ``file_name``, ``line_no``, ``value``.

    Each file is read whole so that line numbers are exact (1-based); a line
    keeps everything but its ``\\n`` terminator, so a trailing carriage return
    stays part of the line.  Landing files are bounded in size, which bounds
    one file's row.  A final newline does not start an extra empty line.
    """
    files = spark.read.text(path, wholetext=True).withColumn("file_name", F.input_file_name())
    return lines_of_files(files)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files of any size: ``file_name``, ``line_no`` from 1, ``value``.

    Many tasks read one file, each a range of its bytes.  A first pass counts
    the lines that start in each range, and a range's first number follows from
    the counts before it.  Only a newline ends a line; nothing follows the last
    one.  Both passes must see the same files.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("begin"), "value",
        F.monotonically_increasing_id().alias("at"))
    ranges = lines.groupBy("file_name", "begin").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    earlier = Window.partitionBy("file_name").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("file_name", "begin", (
        F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(ranges, ["file_name", "begin"]).select(
        "file_name", (F.col("at") + F.col("shift")).alias("line_no"), "value")


def lines_of_files(files: DataFrame) -> DataFrame:
    """Split whole-file rows ``(file_name, value)`` into numbered lines."""
    body = F.regexp_replace(F.col("value"), "\n\\z", "")
    split = F.when(F.col("value") == "", F.array()).otherwise(F.split(body, "\n", -1))
    return files.select("file_name", F.posexplode(split).alias("pos", "value")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "value")


def stream_text_lines(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER
                      ) -> DataFrame:
    """New text files under ``path`` as a stream of numbered lines."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.text(path, wholetext=True).withColumn("file_name", F.input_file_name())
    return lines_of_files(files)
