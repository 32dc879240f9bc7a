"""Ready jobs over stored corpora: each takes ``(spark, base)``, where ``base``
is a folder with the tables as ``<name>.parquet``, and covers whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.boilerplate import drop_boilerplate
from tidewater.llm.chat_repair import format_conversations
from tidewater.llm.decontamination import find_benchmark_passages
from tidewater.llm.filter_audit import audit_filters
from tidewater.llm.line_quality import judge_documents
from tidewater.llm.near_copies import near_copy_groups
from tidewater.llm.personal_data import find_personal_data, train_tagger
from tidewater.llm.piece_sampling import encode_pieces
from tidewater.llm.secret_scan import scan_secrets
from tidewater.llm.spans import count_kind, joined, rule_digest
from tidewater.llm.token_counts import count_tokens
from tidewater.llm.token_files import read_token_digests, write_token_files
from tidewater.llm.toxicity import score_toxicity, train_toxicity
from tidewater.llm.vector_clusters import cluster_vectors
from tidewater.session import new_run_dir
from tidewater.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the corpus as token files, an end id after each document, and
    report every document's place and checksum as read back from them."""
    out_dir = new_run_dir(spark, "token_files")
    write_token_files(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"),
                      out_dir, end_id=1)
    return read_token_digests(spark, out_dir)


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context."""
    return count_tokens(read_table(spark, base, "documents"),
                        tokenizer_file("word_bpe_49k.json"), max_tokens=2048)


def boilerplate_report(spark: SparkSession, base: str) -> DataFrame:
    """Every document without its site's boilerplate lines, and their number."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs, removed_col="n_removed_lines")


def line_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return judge_documents(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "left_share")


def secret_scan(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document, with counts and a digest of the rule matches."""
    found = scan_secrets(read_table(spark, base, "documents"),
                         tokenizer_file("byte_bpe_50k.tiktoken"))
    return found.select("doc_id", *[count_kind(k).alias(f"n_{k}") for k in
                                    ("assign", "access", "hex")],
                        rule_digest().alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def piece_sampling(spark: SparkSession, base: str) -> DataFrame:
    """Every document as a sampled sequence of pieces, and whether they decode to it."""
    docs, model = read_table(spark, base, "documents"), tokenizer_file("piece_bpe_32k.model")
    return encode_pieces(docs, model, dropout=0.1, seed=1, exact_col="exact")


def near_copy_join(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    groups = near_copy_groups(read_table(spark, base, "documents"), size=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item."""
    return find_benchmark_passages(read_table(spark, base, "documents"),
                                   read_table(spark, base, "benchmark"))


def chat_format(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation with legal turns, rendered for training."""
    return format_conversations(read_table(spark, base, "conversations"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document, with counts and a digest of rule matches."""
    found = find_personal_data(read_table(spark, base, "documents"), train_tagger())
    return found.select("doc_id", *[count_kind(k).alias(f"n_{k}") for k in
                                    ("email", "ip", "card", "phone")],
                        rule_digest().alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's cluster, with its distance and the clusters' inertia."""
    return cluster_vectors(read_table(spark, base, "embeddings"), k=40, rounds=5)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is toxic; a quarter of the ids is never learned from."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    scored = score_toxicity(docs, train_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """What each of five text filters removes from every source, in every order."""
    return audit_filters(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
