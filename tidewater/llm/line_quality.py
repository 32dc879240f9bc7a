"""Quality rules for web text: base statistics and lines a host repeats.

Everything here is Spark functions; no Python runs on the executors.

A line that many different documents of one host carry is navigation, a notice
or a template.  Such lines are taken out, and a document with too little left
is rejected.  Documents are told apart by their words outside the line, so that
a page copied a thousand times doesn't condemn its own lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.page_lines import BLANKS, MARKS, let, marks, normal_lines, words
from tidewater.llm.scratch import Scratch

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def repeated_words(page_words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = F.when(F.size(page_words) < 3, F.expr("array()")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(page_words) - 3),
        lambda i: F.xxhash64(F.get(page_words, i), F.get(page_words, i + 1),
                             F.get(page_words, i + 2))))

    def found_twice(ordered):
        twins = F.filter(ordered, lambda x, i: (F.get(ordered, i - 1)["h"] == x["h"])
                         | (F.get(ordered, i + 1)["h"] == x["h"]))
        return F.array_sort(F.transform(twins, lambda x: x["at"]))

    def covered(begins):
        # A window adds its three words, less those the one before it covers.
        return F.aggregate(
            F.transform(begins, lambda at, i: F.least(
                F.lit(3), at - F.coalesce(F.get(begins, i - 1), F.lit(-3)))),
            F.lit(0), lambda total, n: total + n)

    def count(hashes):
        placed = F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at")))
        # Most texts repeat no window and need no sort.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(F.sort_array(placed), lambda ordered: let(found_twice(ordered), covered)))

    return let(windows, count)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                     lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def placed_lines(host: Column, text: Column) -> Column:
    """``line, chars, page`` of every line: its hash, its length, and a key of
    the words outside it, which copies and most near copies of a page share."""
    def smallest_first(lines):
        """The marks of all lines in order, each with its line, and once only."""
        placed = F.flatten(F.transform(lines, lambda x: F.transform(
            x["marks"], lambda m: F.struct(m.alias("mark"), x["line"].alias("line")))))
        return let(F.sort_array(placed), lambda ordered: F.filter(
            ordered, lambda x, i: ~x["mark"].eqNullSafe(F.get(ordered, i - 1)["mark"])))

    def keyed(lines, ordered, first):
        def outside(line):
            # Few lines hold one of the page's first marks; the others share them.
            return F.when(F.exists(first, lambda f: f["line"] == line), F.slice(
                F.filter(ordered, lambda x: x["line"] != line), 1, MARKS)).otherwise(first)

        return F.transform(lines, lambda x: F.struct(
            x["line"].alias("line"), x["chars"].alias("chars"),
            F.xxhash64(F.transform(outside(x["line"]), lambda f: f["mark"])).alias("page")))

    lines = F.transform(normal_lines(text), lambda line: F.struct(
        F.xxhash64(host, line).alias("line"), F.length(line).alias("chars"),
        marks(F.split(line, " ")).alias("marks")))
    return let(lines, lambda ls: let(smallest_first(ls), lambda ordered: let(
        F.slice(ordered, 1, MARKS), lambda first: keyed(ls, ordered, first))))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source", max_documents: int = 30,
                    min_left: float = 0.3, scratch: Scratch | None = None) -> DataFrame:
    """Statistics and a verdict for every row of ``docs``.

    Returns ``id, row_key, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, left_share, kept``.  ``row_key`` hashes id,
    host and text (see :func:`row_key`).  A line found in more than
    ``max_documents`` different documents of a host is taken out; a document
    is kept if the base rules pass and at least ``min_left`` of its characters
    are left.

    A null or empty text has no words and fails the base rules.  Documents
    without a host are one host of their own.  Repeated rows each get a row.
    The result reads a table ``profiles`` of ``scratch``, which a caller can
    remove once the result is stored.
    """
    text = F.col("text")
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.col(host_col).alias("host"),
                        row_key(id_col, host_col, text_col).alias("row_key"))
            .withColumn("words", words(text)))
    profiles = rows.select(
        "id", "row_key",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        let(F.col("words"), repeated_words).cast("long").alias("n_repeat_words"),
        placed_lines(F.col("host"), text).alias("lines"))
    # The texts are read once; the rest works on this small table.
    scratch = scratch or Scratch(docs.sparkSession, "line_quality")
    profiles = scratch.store("profiles", profiles)

    lines = profiles.select("row_key", F.posexplode("lines").alias("at", "l"))
    common = (lines.select("l.line", "l.page").distinct().groupBy("line").count()
              .where(F.col("count") > max_documents).select("line"))
    removed = (lines.select("row_key", "at", "l.line", "l.chars").join(common, "line")
               .select("row_key", "at", "chars").distinct()  # repeated rows count once
               .groupBy("row_key").agg(F.sum("chars").alias("removed")))
    total = F.aggregate("lines", F.lit(0), lambda n, line: n + line["chars"])
    left = F.when(total == 0, 0.0).otherwise(
        1 - F.coalesce(F.col("removed"), F.lit(0)) / total)
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return (profiles.join(removed, "row_key", "left")
            .withColumn("base_failed", base_failed).withColumn("left_share", left)
            .select(F.col("id").alias(id_col), "row_key", "n_words", "word_chars", "n_symbols",
                    "n_dup_lines", "n_repeat_words", "base_failed", "left_share",
                    (~F.col("base_failed") & (F.col("left_share") >= min_left)).alias("kept")))


def row_key(id_col: str, host_col: str, text_col: str) -> Column:
    """A number for a document that equal rows share."""
    return F.xxhash64(F.col(id_col), F.lit("|"), F.col(host_col), F.lit("|"), F.col(text_col))


def drop_rejected(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  host_col: str = "source", **limits) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, unchanged."""
    scratch = Scratch(docs.sparkSession, "line_quality")
    # As a stored table its size is known before the join is planned: a short
    # list of rejects is broadcast and the texts stay where they are.
    rejected = scratch.store("rejected", judge_documents(
        docs, id_col, text_col, host_col, scratch=scratch, **limits)
        .where(~F.col("kept")).select("row_key").distinct())
    scratch.remove("profiles")
    whole = docs.select(F.struct("*").alias("doc"), row_key(id_col, host_col, text_col)
                        .alias("row_key"))
    return whole.join(rejected, "row_key", "left_anti").select("doc.*")
