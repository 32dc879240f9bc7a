"""Token counts of whole texts, for budgets and length limits.

Only lengths leave the Arrow function.  Batches are balanced by bytes rather
than rows, and long texts are encoded piece by piece, cut where a cut changes
no token, so that one text needs no more memory than a batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.llm.text_batches import bounded, texts_of
from tidewater.llm.word_tokens import TextEncoder

PIECE_CHARS = 1 << 16
# A single space between two other characters starts a token of its own or is
# dropped in every supported tokenizer.
_SAFE_CUT = re.compile(r"(?<=[^\s])(?= [^\s])")


def safe_pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text at single spaces into pieces of about ``piece_chars``."""
    start = 0
    while len(text) - start > piece_chars:
        cut = _SAFE_CUT.search(text, start + piece_chars)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class _PieceCounter:
    """Counts with a SentencePiece model."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)

    def count(self, texts: pa.Array) -> np.ndarray:
        # The model puts a space before every input, which stands for the
        # space a later piece begins with.
        pieces, rows = [], []
        for row, text in enumerate(texts.to_pylist()):
            for i, piece in enumerate(safe_pieces(text)):
                pieces.append(piece[1:] if i else piece)
                rows.append(row)
        sizes = [len(x) for x in self._model.encode(pieces, num_threads=1)]
        return np.bincount(rows, sizes, len(texts)).astype(np.int64)


def _counter(name: str, content: bytes):
    return (_PieceCounter(content) if name.endswith(".model")
            else TextEncoder(content.decode()))


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text", max_tokens: int = 2048) -> DataFrame:
    """``id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``tokenizer_path`` names a ``.json`` file of the tokenizers library or a
    SentencePiece ``.model``; the session's driver reads it and ships it to
    the tasks.  No begin, end or other special tokens are added.  A null text
    counts as empty; repeated rows and null ids each keep their row.
    """
    with open(tokenizer_path, "rb") as f:
        shipped = docs.sparkSession.sparkContext.broadcast(f.read())
    id_field = StructField(id_col, docs.schema[id_col].dataType)
    schema = StructType([id_field, StructField("n_bytes", LongType()),
                         StructField("n_tokens", LongType())])

    def count(batches):
        counter = _counter(tokenizer_path, shipped.value)
        for batch in bounded(batches, text_col, 16 << 20):
            texts = texts_of(batch, text_col)
            sizes = pa.array(np.diff(np.frombuffer(texts.buffers()[1], np.int32)[
                texts.offset:texts.offset + len(texts) + 1]).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(counter.count(texts))],
                [id_col, "n_bytes", "n_tokens"])

    return (docs.select(id_col, text_col).mapInArrow(count, schema)
            .withColumn("over_limit", F.col("n_tokens") > max_tokens))
