"""Removal of lines that a site repeats on a large share of its pages.

For every host, the pages containing a line are divided by the host's pages,
and lines above a ratio are dropped from the text.  Copies and near copies of
a page count as one page in both numbers; else a page copied often enough
would lose all of its own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.page_lines import normal_lines, page_key, words
from tidewater.llm.scratch import Scratch


def boilerplate_lines(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                      max_ratio: float = 0.02, min_pages: int = 10,
                      scratch: Scratch | None = None) -> DataFrame:
    """``host, lines``: per host the hashes of its boilerplate lines.

    A line qualifies on more than ``max_ratio`` of the host's pages, and on
    ``min_pages`` at least.  So a host has at most 1 / ``max_ratio`` times the
    mean number of lines on a page, whatever its size.  The result reads a
    table ``pages`` of ``scratch``, removable once the result is stored.
    """
    text = F.col("text")
    scratch = scratch or Scratch(docs.sparkSession, "boilerplate")
    pages = scratch.store("pages", docs.select(F.col(text_col).alias("text"), F.xxhash64(host_col).alias("host"))
        .select("host", page_key(words(text)).alias("page"),
                F.transform(normal_lines(text), lambda line: F.xxhash64(line)).alias("lines")))
    totals = (pages.select("host", "page").distinct().groupBy("host")
              .agg(F.count("*").alias("pages")))
    return (pages.select("host", "page", F.explode("lines").alias("line")).distinct()
            .groupBy("host", "line").agg(F.count("*").alias("found"))
            .where(F.col("found") >= min_pages).join(totals, "host")
            .where(F.col("found") > max_ratio * F.col("pages"))
            .groupBy("host").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                     max_ratio: float = 0.02, min_pages: int = 10,
                     removed_col: str | None = None) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text_col``.

    Rows, their number and all other columns stay as they are; a page of
    boilerplate alone is left with an empty text, and a null text stays null.
    Lines compare in lower case with single blanks.  Pages without a host form
    one host.  ``removed_col`` adds the number of lines taken out.
    """
    scratch = Scratch(docs.sparkSession, "boilerplate")
    # Stored first, so that the planner knows its size: few hosts are broadcast.
    listed = scratch.store("lines", boilerplate_lines(docs, text_col, host_col, max_ratio, min_pages,
                                                      scratch))
    scratch.remove("pages")

    def stays(line):
        folded = F.trim(F.regexp_replace(F.lower(line), r"[\x20\x09\x0B-\x0D]+", " "))
        return ~F.array_contains(F.col("lines"), F.xxhash64(folded))

    lines = F.split(F.col(f"doc.{text_col}"), "\n")
    joined = (docs.select(F.struct("*").alias("doc"), F.xxhash64(host_col).alias("host"))
              .join(listed, "host", "left")
              .withColumn("kept", F.when(F.col("lines").isNotNull(), F.filter(lines, stays))))
    removed = F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).cast("long")
    cleaned = joined.select(
        F.when(F.col("kept").isNull(), F.col("doc")).otherwise(F.col("doc").withField(
            f"`{text_col}`", F.array_join("kept", "\n"))).alias("doc"), removed.alias("removed"))
    extra = [F.col("removed").alias(removed_col)] if removed_col else []
    return cleaned.select("doc.*", *extra)
