"""Varied SentencePiece segmentations that always decode to the same text.

A merge-type model joins neighbouring pieces, best merge first.  Here each
candidate merge is skipped with a given probability, which a keyed hash of the
candidate decides.  The same key gives the same pieces on every machine and in
every run; another key gives others.  Without dropout the pieces are those of
the model's own encoder.

The agenda of merges is worked off for many words at once: all words are rows
of one matrix, and each step applies every row's best remaining merge.  Words of
thousands of letters get a heap of their own instead.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from tidewater.llm.text_batches import bounded, texts_of

SPACE = "▁"  # how the vocabulary writes a space
# Merges never reach from a word into the spaces after it, nor across lines.
_WORD = re.compile(r" *[^ \n]+| +|\n")
_NONE = np.int32(1 << 30)
_ALL = (1 << 64) - 1
LONG_WORD = 2000  # symbols; longer words are merged one at a time


class PieceVocabulary:
    """Pieces, scores and merges of a SentencePiece model of the merge type."""

    def __init__(self, model: bytes):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        own = [i for i in ids if not (model.is_control(i) or model.is_unknown(i)
                                      or model.is_byte(i) or model.is_unused(i))]
        self.by_text = {self.pieces[i]: i for i in own}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.by_text):
            raise ValueError("pieces reach across words")
        order = sorted(own, key=lambda i: (-model.get_score(i), i))
        self.rank = np.full(len(self.pieces), _NONE, np.int32)
        self.rank[order] = np.arange(len(order))
        self._bytes = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for b, i in enumerate(self.byte_ids):
            self._bytes[i] = bytes([b])

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys of all pairs of pieces that form a piece, and that piece."""
        known, size, pairs = self.by_text, len(self.pieces), []
        for text, whole in known.items():
            for cut in range(1, len(text)):
                left, right = known.get(text[:cut]), known.get(text[cut:])
                if left is not None and right is not None:
                    pairs.append((left * size + right, whole))
        keys, wholes = np.array(sorted(pairs), np.int64).T
        return keys, wholes.astype(np.int32)

    @cached_property
    def merge_of(self) -> dict[int, int]:
        """The piece that each key of :attr:`merges` forms."""
        keys, wholes = self.merges
        return dict(zip(keys.tolist(), wholes.tolist(), strict=True))

    @cached_property
    def _of_char(self) -> np.ndarray:
        """Piece of every single character by code point, -1 for none."""
        table = np.full(0x110000, -1, np.int32)
        for text, piece in self.by_text.items():
            if len(text) == 1:
                table[ord(text)] = piece
        table[ord(" ")], table[ord(SPACE)] = table[ord(SPACE)], -1
        return table

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Single-character pieces of all words in a row, and each word's number.

        A character without a piece becomes the pieces of its bytes.
        """
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        flat, missing = self._of_char[chars], np.flatnonzero(self._of_char[chars] < 0)
        if len(missing):
            spelled = [chr(c).encode() for c in chars[missing].tolist()]
            repeats = np.ones(len(chars), np.int64)
            repeats[missing] = [len(x) for x in spelled]
            np.add.at(sizes, np.searchsorted(np.cumsum(sizes), missing, "right"),
                      repeats[missing] - 1)
            flat = np.repeat(flat, repeats)
            flat[flat < 0] = [self.byte_ids[b] for x in spelled for b in x]
        return flat, sizes

    def decode(self, ids) -> str:
        """The exact text that was encoded."""
        # Without the space before every text.
        return b"".join(map(self._bytes.__getitem__, ids))[1:].decode()


def _mix(x: np.ndarray) -> np.ndarray:
    """A good 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _mix_one(x: int) -> int:
    """:func:`_mix` of one Python number."""
    x = ((x ^ (x >> 30)) * 0xBF58476D1CE4E5B9) & _ALL
    x = ((x ^ (x >> 27)) * 0x94D049BB133111EB) & _ALL
    return x ^ (x >> 31)


def _dropped(keys: np.ndarray, spots: np.ndarray, pairs: np.ndarray, dropout: float) -> np.ndarray:
    """Whether each candidate merge is skipped: its place, where its halves meet, and its pair."""
    limit = np.uint64(int(dropout * 2.0 ** 64 * (1 - 2.0 ** -53)))
    return _mix(_mix(keys ^ spots) + pairs.astype(np.uint64)) < limit


def _spots(at: np.ndarray, then: np.ndarray) -> np.ndarray:
    return (at.astype(np.uint64) << np.uint64(32)) | then.astype(np.uint64)


def merge_long_word(vocabulary: PieceVocabulary, symbols: np.ndarray, key: int,
                    dropout: float) -> tuple[np.ndarray, list[int], list[int]]:
    """One word merged with a heap as its agenda, so that its length hardly matters.

    Returns the symbols, -1 where one was merged away, and the places and pairs
    of the merges made.
    """
    merge_of, rank = vocabulary.merge_of, vocabulary.rank.tolist()
    pieces, size, width = symbols.tolist(), len(vocabulary.pieces), len(symbols)
    following, before = list(range(1, width + 1)), list(range(-1, width - 1))
    limit = int(dropout * 2.0 ** 64 * (1 - 2.0 ** -53))

    def candidate(at):
        """The merge of the symbol ``at`` with the one after it, unless it is skipped."""
        then = following[at]
        if then < width:
            pair = pieces[at] * size + pieces[then]
            whole, spot = merge_of.get(pair), at << 32 | then
            if whole is not None and (not limit or _mix_one((_mix_one(key ^ spot) + pair) & _ALL) >= limit):
                return rank[whole], at, then, pair
        return None

    agenda = [c for c in map(candidate, range(width)) if c]
    heapify(agenda)
    spots, pairs = [], []
    while agenda:
        _, at, then, pair = heappop(agenda)
        if pieces[at] < 0 or following[at] != then or pieces[at] * size + pieces[then] != pair:
            continue  # one of its symbols has changed since
        pieces[at], pieces[then], after = merge_of[pair], -1, following[then]
        spots.append(at << 32 | then)
        pairs.append(pair)
        following[at] = after
        if after < width:
            before[after] = at
        for place in (at, before[at]):
            if place >= 0 and (new := candidate(place)):
                heappush(agenda, new)
    return np.array(pieces, np.int32), spots, pairs


def merge_words(vocabulary: PieceVocabulary, words: list[str], keys: np.ndarray,
                dropout: float, done: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all words in a row, and how many each word has.

    ``keys`` holds one dropout key per word.  ``done`` collects the merges made,
    as arrays of word numbers, places and pairs.
    """
    flat, sizes = vocabulary.symbols(words)
    begins = np.cumsum(sizes) - sizes
    merged, order, start = np.full(len(flat), -1, np.int32), np.argsort(sizes, kind="stable"), 0
    ordered = sizes[order]
    long_from = int(np.searchsorted(ordered, LONG_WORD, "right"))
    for word in order[long_from:].tolist():
        inside = slice(begins[word], begins[word] + sizes[word])
        merged[inside], spots, pairs = merge_long_word(vocabulary, flat[inside], int(keys[word]), dropout)
        if done is not None:
            done.append((np.full(len(spots), word), np.array(spots, np.uint64), np.array(pairs, np.int64)))
    while start < long_from:
        # Rows of similar length share a matrix of bounded size.
        width = max(8, int(ordered[start] * 1.25))
        stop = min(int(np.searchsorted(ordered, width, "right")), long_from,
                   start + max(1, (1 << 20) // width))
        rows, width = order[start:stop], int(ordered[stop - 1])
        inside = np.arange(width) < sizes[rows][:, None]
        places = (begins[rows][:, None] + np.arange(width))[inside]
        matrix = np.full((len(rows), width), -1, np.int32)
        matrix[inside] = flat[places]
        merged[places] = _merge_matrix(vocabulary, matrix, keys[rows], dropout, rows,
                                       done)[inside]
        start = stop
    kept = np.concatenate([[0], np.cumsum(merged >= 0)])
    return merged[merged >= 0], kept[begins + sizes] - kept[begins]


def _merge_matrix(vocabulary, matrix: np.ndarray, keys: np.ndarray, dropout: float,
                  numbers: np.ndarray, done: list | None) -> np.ndarray:
    """Rows of symbols, -1 behind their end and where a symbol was merged away."""
    pair_keys, wholes = vocabulary.merges
    n, width = matrix.shape
    size = len(vocabulary.pieces)
    following = np.tile(np.arange(1, width + 1, dtype=np.int32), (n, 1))
    before = following - 2
    rank = np.full((n, width), _NONE, np.int32)

    def rate(rows, at):
        """Rank of the merge of the symbol ``at`` with the one after it."""
        then = following[rows, at]
        right = np.where(then < width, matrix[rows, np.minimum(then, width - 1)], -1)
        key = matrix[rows, at].astype(np.int64) * size + right
        place = np.minimum(np.searchsorted(pair_keys, key), len(pair_keys) - 1)
        ok = (right >= 0) & (pair_keys[place] == key)
        if dropout > 0:
            ok &= ~_dropped(keys[rows], _spots(at, then), key, dropout)
        rank[rows, at] = np.where(ok, vocabulary.rank[wholes[place]], _NONE)

    rows, at = np.nonzero(matrix >= 0)
    if not len(rows):
        return matrix
    rate(rows, at)
    active = np.arange(n)
    while len(active):
        best = rank[active].argmin(axis=1)  # the leftmost of equals
        going = rank[active, best] < _NONE
        active, at = active[going], best[going]
        if not len(active):
            break
        then = following[active, at]
        key = matrix[active, at].astype(np.int64) * size + matrix[active, then]
        if done is not None:
            done.append((numbers[active], _spots(at, then), key))
        matrix[active, at] = wholes[np.searchsorted(pair_keys, key)]
        matrix[active, then], rank[active, then] = -1, _NONE
        after = following[active, then]
        following[active, at] = after
        inside = after < width
        before[active[inside], after[inside]] = at[inside]
        rate(active, at)
        left = before[active, at]
        has_left = left >= 0
        rate(active[has_left], left[has_left])
    return matrix


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges in a row."""
    return np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def sample_pieces(vocabulary: PieceVocabulary, texts: list[str], keys: list[int],
                  dropout: float, block: int = 1 << 18) -> list[np.ndarray]:
    """Piece ids of each text; every word is cut by its text's key and its place.

    Each distinct word is merged once without dropout.  That result holds
    wherever none of its merges is skipped; all other words are merged anew.
    """
    numbers: dict[str, int] = defaultdict(count().__next__)
    split = [np.fromiter(map(numbers.__getitem__, _WORD.findall(f" {t}") if t else ()), np.int64)
             for t in texts]
    words, done = list(numbers), []
    pool, sizes = merge_words(vocabulary, words, np.zeros(len(words), np.uint64), 0.0, done)
    begins = np.cumsum(sizes) - sizes
    made, spots, pairs = map(np.concatenate, zip(*done)) if done else np.zeros((3, 0), np.int64)
    order = np.argsort(made, kind="stable")
    spots, pairs = spots[order].astype(np.uint64), pairs[order]
    merges = np.bincount(made.astype(np.int64), minlength=len(words))
    first = np.cumsum(merges) - merges

    lengths = np.array([len(x) for x in split], np.int64)
    every = np.concatenate([np.zeros(0, np.int64), *split])
    place = _mix(_ranges(np.zeros(len(split), np.int64), lengths).astype(np.uint64) + np.uint64(1))
    every_key = _mix(np.repeat(np.array(keys, np.uint64), lengths) ^ place)
    pieces, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for start in range(0, len(every), block):
        own, own_keys = every[start:start + block], every_key[start:start + block]
        again = np.zeros(0, np.int64)
        if dropout > 0:
            at, word = _ranges(first[own], merges[own]), np.repeat(np.arange(len(own)), merges[own])
            again = np.unique(word[_dropped(own_keys[word], spots[at], pairs[at], dropout)])
        new, new_sizes = merge_words(vocabulary, [words[i] for i in own[again].tolist()],
                                     own_keys[again], dropout)
        source, length = begins[own], sizes[own]
        source[again], length[again] = len(pool) + np.cumsum(new_sizes) - new_sizes, new_sizes
        pieces.append(np.concatenate([pool, new])[_ranges(source, length)])
        counts.append(length)
    ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))])[np.cumsum(lengths)]
    return np.split(np.concatenate(pieces), ends[:-1]) if texts else []


def encode_pieces(docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0,
                  id_col: str = "doc_id", text_col: str = "text",
                  exact_col: str | None = None) -> DataFrame:
    """``id, pieces`` for every row: piece ids that decode to the exact text.

    Every word of every document is cut on its own, by a hash of the id, the
    text, the word's place and ``seed``.  A null text gives null pieces, an
    empty text none; repeated rows are cut alike.  ``exact_col`` adds whether
    the pieces, decoded again, are the text.
    """
    with open(model_path, "rb") as f:
        shipped = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType),
                         StructField("pieces", ArrayType(IntegerType())),
                         *([StructField(exact_col, BooleanType())] if exact_col else [])])

    def encode(batches):
        import xxhash

        vocabulary = PieceVocabulary(shipped.value)
        for batch in bounded(batches, text_col, 1 << 20):
            texts = texts_of(batch, text_col).to_pylist()
            keys = [xxhash.xxh64_intdigest(t.encode(), xxhash.xxh64_intdigest(repr(i), seed))
                    for i, t in zip(batch.column(0).to_pylist(), texts, strict=True)]
            pieces = sample_pieces(vocabulary, texts, keys, dropout)
            ends = np.cumsum([0, *map(len, pieces)])
            missing = batch.column(text_col).is_null()
            columns = [batch.column(0), pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.concatenate(pieces), pa.int32()),
                mask=missing)]
            if exact_col:
                exact = [vocabulary.decode(p.tolist()) == t
                         for p, t in zip(pieces, texts, strict=True)]
                columns.append(pa.array(exact, pa.bool_(), mask=missing.to_numpy(False)))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id, text`` from ``id, pieces``; null pieces give a null text."""
    with open(model_path, "rb") as f:
        shipped = encoded.sparkSession.sparkContext.broadcast(f.read())
    schema = StructType([StructField(id_col, encoded.schema[id_col].dataType),
                         StructField(text_col, StringType())])

    def decode(batches):
        vocabulary = PieceVocabulary(shipped.value)
        for batch in batches:
            texts = [None if p is None else vocabulary.decode(p)
                     for p in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             [id_col, text_col])

    return encoded.select(id_col, "pieces").mapInArrow(decode, schema)
