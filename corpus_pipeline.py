"""From raw documents to token pieces: the stages of corpus preparation.

Each stage takes ``(spark, docs, base)`` and returns a table, which is written
and read again before the next one.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.boilerplate import drop_boilerplate
from tidewater.llm.decontamination import drop_contaminated
from tidewater.llm.jobs import tokenizer_file
from tidewater.llm.line_quality import drop_rejected
from tidewater.llm.near_copies import keep_one_of_each_group
from tidewater.llm.piece_sampling import encode_pieces
from tidewater.session import new_run_dir
from tidewater.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return drop_rejected(docs)


def lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take lines out that a site repeats on many pages."""
    return drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return keep_one_of_each_group(docs, size=5, percent=80)


def benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    return drop_contaminated(docs, read_table(spark, base, "benchmark"))


def pieces(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encode the texts as sampled SentencePiece ids."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), dropout=0.1, seed=1)


STAGES = [("quality rules", quality), ("line dedup", lines), ("near copies", near_copies),
          ("benchmark decontamination", benchmarks), ("sentencepiece encoding", pieces)]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the last result."""
    root = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
