"""Tokenizer file loading, and word-level encoding with a cache so that frequent words are encoded only once."""

import os
from collections.abc import Callable, Collection
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa

from duebook.llm.arrays import (
    to_binary_array,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from duebook.llm.words import Texts

TOKEN_ID = np.dtype("<u4")

_REMEMBERED_WORDS = 2**20
_IDS_PER_WORD = 4
# A cache key holds the word's bytes, with its length in the last byte.
_KEY_BYTES = 24
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def read_vocabulary(name: str, folder: str | os.PathLike | None = None) -> bytes:
    """Read a tokenizer file from ``folder`` (default ``TOKENIZER_DIR``). Executors receive its bytes, not its path."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def has_plain_added_tokens(tokenizer_config: dict) -> bool:
    """Return whether all added tokens are matched literally and never span whitespace."""
    options = ("lstrip", "rstrip", "single_word", "normalized")
    return all(
        token["content"].split() == [token["content"]]
        and not any(token[option] for option in options)
        for token in tokenizer_config["added_tokens"]
    )


class _WordCache:
    """Fixed-size, direct-mapped cache of token ids for short words, using 48 bytes for each of ``size`` slots.

    A word's hash selects its slot, evicting any previous entry. The slot stores the whole word, so a collision
    only causes a cache miss. Token ids live in a ring buffer, and an entry expires once its ids are overwritten.
    """

    def __init__(self, size: int) -> None:
        # Each slot is a key plus a packed integer: the first id's offset in the high bytes, the id count in the lowest.
        self._slots = np.zeros((size, _KEY_BYTES // 8 + 1), np.uint64)
        self._ring = np.zeros(size * _IDS_PER_WORD, TOKEN_ID)
        self._written = 0

    def _locate(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index, key and slot of each word that is short enough to cache."""
        words = Texts(column)
        lengths = np.diff(words.offsets)
        cacheable = np.flatnonzero(lengths < _KEY_BYTES)
        key_parts = [
            words.read(
                np.minimum(words.offsets[cacheable] + offset, len(words.data)),
                lengths[cacheable] - offset,
            )
            for offset in range(0, _KEY_BYTES, 8)
        ]
        key_parts[-1] |= lengths[cacheable].view(np.uint64) << 56
        hashes = reduce(lambda acc, part: mix64(acc ^ part), key_parts, 0)
        return (
            cacheable,
            np.column_stack(key_parts),
            (hashes % len(self._slots)).view(np.int64),
        )

    def recall(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the indices of the words found in the cache, and their packed token ids."""
        cacheable, keys, slots = self._locate(words)
        entries = self._slots.take(slots, axis=0)
        starts, counts = np.divmod(entries[:, -1].astype(np.int64), 256)
        is_hit = (entries[:, :-1] == keys).all(axis=1) & (
            self._written - starts <= len(self._ring)
        )
        ids = self._ring[
            concat_ranges(starts[is_hit], counts[is_hit]) % len(self._ring)
        ]
        return cacheable[is_hit], to_binary_array(
            ids, lengths_to_offsets(counts[is_hit])
        )

    def learn(self, words: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        cacheable, keys, slots = self._locate(words)
        counts = np.diff(offsets)[cacheable]
        fits = (counts < 256) & (np.cumsum(counts) <= len(self._ring))
        positions = self._written + lengths_to_offsets(counts[fits])
        self._ring[np.arange(positions[0], positions[-1]) % len(self._ring)] = ids[
            concat_ranges(offsets[cacheable[fits]], counts[fits])
        ]
        self._slots[slots[fits]] = np.column_stack(
            [keys[fits], (positions[:-1] * 256 + counts[fits]).view(np.uint64)]
        )
        self._written = int(positions[-1])


class WordwiseEncoder:
    """Caching encoder for tokenizers in which a space or newline after non-whitespace always starts a new token.

    Texts are split at those boundaries into words, which keep their leading whitespace. ``encode_words`` is called
    only for words missing from this process's cache, and returns their token ids and offsets. Texts are also split
    between an ASCII letter and any ASCII character in ``punctuation``, which must always start a new token there.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        punctuation: Collection[str] = (),
    ) -> None:
        self._encode_words = encode_words
        self._marks = punctuation
        self._memory = _WordCache(_REMEMBERED_WORDS)

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        hits, cached_ids = self._memory.recall(words)
        misses = np.delete(np.arange(len(words)), hits)
        uncached_words = words.take(misses)
        ids, offsets = self._encode_words(
            [word.decode(errors="replace") for word in uncached_words.to_numpy(False)]
        )
        self._memory.learn(uncached_words, ids, offsets)
        packed = pa.concat_arrays(
            [cached_ids, to_binary_array(ids.astype(TOKEN_ID), offsets)]
        )
        return packed.take(np.argsort(np.append(hits, misses), kind="stable"))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        texts = Texts(column)
        is_split = np.zeros(len(texts.data) + 1, bool)
        is_split[1:-1] = (
            (texts.data[1:] == ord(" ")) | (texts.data[1:] == ord("\n"))
        ) & ~texts.matches(r"\s")[:-1]
        for char in self._marks:
            preceding = np.flatnonzero(texts.data[1:] == ord(char))
            is_split[preceding[_IS_ASCII_LETTER[texts.data[preceding]]] + 1] = True
        is_split[texts.offsets] = True
        boundaries = np.flatnonzero(is_split)
        words = to_binary_array(texts.data, boundaries).dictionary_encode()
        ids, word_offsets = from_binary(
            self._packed_ids(words.dictionary).take(words.indices), TOKEN_ID
        )
        return ids, word_offsets[np.searchsorted(boundaries, texts.offsets)]
