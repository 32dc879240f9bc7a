"""Jobs over prose lines: tokens and word counts.

Lines split at single spaces exactly as Java's ``String.split(" ")`` does
(see :func:`tidewater.operators.transforms.space_tokens`).  Words match
exactly: case, punctuation and Unicode form all matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import rolling
from tidewater.operators.transforms import tokenize as _tokenize
from tidewater.sources.tables import read_table


def tokens(spark: SparkSession, base: str) -> DataFrame:
    return _tokenize(read_table(spark, base, "text_lines"))


def tokenize(spark: SparkSession, base: str) -> DataFrame:
    return tokens(spark, base)


def word_count_final(spark: SparkSession, base: str) -> DataFrame:
    """Total occurrences per word: a grouped count, combined map-side."""
    return tokens(spark, base).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_running(spark: SparkSession, base: str) -> DataFrame:
    """Running count per word in (line_id, pos) order, one row per token.

    Frequent words are split into segments of line ids (two-level scan), so
    the commonest word never lands whole in one task.
    """
    return rolling.running_count(tokens(spark, base), ["word"], ["line_id", "pos"]) \
        .select("line_id", "pos", "word", "cnt")


# DuckDB: Java-style split at single spaces.  string_split keeps every empty
# token, so trailing empties are removed by trimming trailing spaces first.
TOKENIZE_SQL = """
WITH l AS (
  SELECT line_id, value,
         CASE WHEN value IS NULL THEN NULL
              WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN NULL
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines)
SELECT line_id, CAST(i - 1 AS INT) AS pos, toks[i] AS word
FROM l, range(1, len(toks) + 1) t(i)
WHERE toks IS NOT NULL
"""

WORD_COUNT_FINAL_SQL = f"""
WITH t AS ({TOKENIZE_SQL})
SELECT word, count(*) AS cnt FROM t GROUP BY word
"""

WORD_COUNT_RUNNING_SQL = f"""
WITH t AS ({TOKENIZE_SQL})
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM t
"""
