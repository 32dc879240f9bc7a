"""Token ids of many texts at once from a tokenizer file.

A tokenizer that splits at white space and drops it gives a word the same ids
wherever the word stands.  Such a tokenizer then encodes each distinct word of
a batch once, instead of every occurrence.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewater.llm.text_batches import words_of

MAX_CACHED_WORDS = 200_000
# Precomposed Latin letters end here; beyond, normalization may change a word.
_LATIN_END = "ɐ"


def splits_at_white_space(tokenizer_json: str) -> bool:
    """Whether white space always ends a token and never becomes one."""
    config = json.loads(tokenizer_json)
    pattern = json.dumps(config.get("pre_tokenizer") or {})
    steps = json.dumps(config.get("normalizer") or {})
    return (r"[^\\s\\p{L}\\p{N}]+" in pattern and r"\\s+" not in pattern
            and '"invert": true' in pattern and "Prepend" not in steps
            and not any(t["lstrip"] or t["rstrip"] or " " in t["content"]
                        for t in config["added_tokens"]))


class TextEncoder:
    """Encodes texts exactly as the tokenizers library does, without adding
    special tokens; their strings inside a text are treated as the file says."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer

        config = json.loads(tokenizer_json)
        self._whole = Tokenizer.from_str(tokenizer_json)
        self._whole.no_truncation()
        self._whole.no_padding()
        self._added = [t["content"] for t in config["added_tokens"]]
        self._by_word = splits_at_white_space(tokenizer_json)
        self._folds_case = "Lowercase" in json.dumps(config.get("normalizer") or {})
        self._cache: dict[str, list[int]] = {}

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._whole.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        if len(self._cache) > MAX_CACHED_WORDS:
            self._cache.clear()
        cache, tokenize, rest = self._cache, self._whole.model.tokenize, []
        for word in words:
            if word not in cache:
                # Lower-case Latin letters pass every step before the merges
                # as one piece; only their bytes are renamed.
                if word.isalpha() and max(word) < _LATIN_END and word.lower() == word:
                    named = word if word.isascii() else _byte_letters(word)
                    cache[word] = [t.id for t in tokenize(named)]
                else:
                    rest.append(word)
        cache.update(zip(rest, self._encode_whole(rest), strict=True))
        return [cache[word] for word in words]

    def _plan(self, texts: pa.Array) -> tuple[pa.Array, list[int]]:
        """Texts ready to split into words; rows that need the whole text."""
        special = np.zeros(len(texts), bool)
        for content in self._added:
            special |= pc.match_substring(texts, content, ignore_case=self._folds_case).to_numpy(
                zero_copy_only=False)
        if special.any():
            texts = pc.if_else(pa.array(special), "", texts)
        if self._folds_case:
            # Fewer distinct words: case is folded anyway, and a letter and
            # the full stop or comma after it are always separate pieces.
            texts = pc.replace_substring_regex(pc.ascii_lower(texts),
                                               r"([a-z])([.,])(\s|$)", r"\1 \2\3")
        return texts, np.flatnonzero(special).tolist()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        if not self._by_word:
            return np.array([len(x) for x in self._encode_whole(texts.to_pylist())], np.int64)
        plain, special = self._plan(texts)
        words, offsets = words_of(plain)
        sizes = np.array([len(x) for x in self._encode_words(words.dictionary.to_pylist())],
                         np.int64)
        total = np.concatenate([[0], np.cumsum(sizes[words.indices.to_numpy()])])
        counts = total[offsets[1:]] - total[offsets[:-1]]
        for row in special:
            counts[row] = len(self._encode_whole([texts[row].as_py()])[0])
        return counts.astype(np.int64)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each text, in order."""
        if not self._by_word:
            yield from (np.array(x, np.uint32) for x in self._encode_whole(texts.to_pylist()))
            return
        plain, special = self._plan(texts)
        words, offsets = words_of(plain)
        encoded = self._encode_words(words.dictionary.to_pylist())
        sizes = np.array([len(x) for x in encoded], np.int64)
        pool = np.fromiter((i for x in encoded for i in x), np.uint32, int(sizes.sum()))
        begins, index = np.cumsum(sizes) - sizes, words.indices.to_numpy()
        whole = set(special)
        for row in range(len(texts)):
            if row in whole:
                yield np.array(self._encode_whole([texts[row].as_py()])[0], np.uint32)
                continue
            own = index[offsets[row]:offsets[row + 1]]
            length = sizes[own]
            ends = np.cumsum(length)
            # Position in the pool: each word's begin, then step by step.
            at = np.repeat(begins[own] - (ends - length), length)
            yield pool[at + np.arange(len(at))]


# Byte-level merges name every byte by a printable character: printable Latin-1
# bytes by themselves, the others from 256 on in byte order.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_NAMES = {b: chr(256 + i) for i, b in
               enumerate(b for b in range(256) if b not in _PRINTABLE)}


def _byte_letters(word: str) -> str:
    return word.encode().decode("latin-1").translate(_BYTE_NAMES)
