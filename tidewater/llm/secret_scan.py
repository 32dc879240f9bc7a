"""Secrets in texts: fixed patterns, and strings that a tokenizer can't shorten.

A byte-pair vocabulary packs words, names and code into long tokens.  A random
key falls apart into tokens of one or two characters.  Strings with few
characters per token are therefore reported, unless their form is that of a
digest or a common identifier.
"""

from __future__ import annotations

import base64
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.spans import SPANS_ARROW, spans_schema
from tidewater.llm.text_batches import bounded, texts_of

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

MIN_RANDOM_CHARS = 20
MAX_CHARS_PER_TOKEN = 2.2
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % MIN_RANDOM_CHARS)
# Digests of the usual lengths, UUIDs, plain numbers with separators, digests as
# web pages state them, and gene sequences.
# Names made of words need no pattern: the vocabulary has long tokens for them.
_KNOWN = re.compile(
    r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
    r"|[0-9+/_=-]+"
    r"|sha(?:256|384|512)-[A-Za-z0-9+/]+=*"
    r"|[ACGTUN]+|[acgtun]+")
# Folders named by date, as uploads are kept; what follows them is looked at by itself.
_DATED = re.compile(r"(?:[A-Za-z0-9_-]*/)*(?:19|20)[0-9]{2}/(?:0[1-9]|1[0-2])/(?:[0-3][0-9]/)?")
# How the vocabulary's texts are cut before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(rank_file: bytes):
    """A tiktoken encoding from the lines of a rank file."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank)
             for token, rank in (line.split() for line in rank_file.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def find_by_rule(text: str) -> list[tuple[str, int, int]]:
    """Leftmost, non-overlapping matches of each fixed pattern."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def find_random(text: str, encoding, taken: list[tuple[str, int, int]],
                max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """Strings with few characters per token, outside the spans ``taken``."""
    found = []
    for m in _CANDIDATE.finditer(text):
        folders = _DATED.match(m[0])
        begin = m.start() + (folders.end() if folders else 0)
        word = text[begin:m.end()]
        if len(word) < MIN_RANDOM_CHARS or _KNOWN.fullmatch(word):
            continue
        if any(start < m.end() and begin < end for _, start, end in taken):
            continue
        if len(word) < max_chars_per_token * len(encoding.encode_ordinary(word)):
            found.append(("random", begin, m.end()))
    return found


def scan_secrets(docs: DataFrame, rank_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id, spans`` for every row: secrets by start, then kind as in ``KINDS``.

    ``rank_path`` is a tiktoken rank file, read by the session's driver.  A
    null or empty text has no spans; repeated rows each get a row.
    """
    with open(rank_path, "rb") as f:
        shipped = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = spans_schema(id_col, docs.schema[id_col].dataType)

    def scan(batches):
        encoding = load_encoding(shipped.value)
        for batch in bounded(batches, text_col):
            rows = []
            for text in texts_of(batch, text_col).to_pylist():
                ruled = find_by_rule(text)
                spans = ruled + find_random(text, encoding, ruled)
                spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                rows.append([{"kind": k, "start": a, "end": b, "by_rule": k != "random"}
                             for k, a, b in spans])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, SPANS_ARROW)], [id_col, "spans"])

    return docs.select(id_col, text_col).mapInArrow(scan, schema)
