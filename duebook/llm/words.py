"""Vectorized word splitting and hashing for batches of texts, operating directly on their UTF-8 bytes."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from duebook.llm.arrays import (
    from_binary,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Words up to this many bytes are hashed in vectorized 8-byte steps; longer words are hashed individually.
_LONG_WORD_THRESHOLD = 48
# Scripts written without spaces, where each character is treated as a separate term.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@cache
def _character_class_mask(character_class: str) -> np.ndarray:
    """Return a boolean mask, indexed by code point, of the characters in ``character_class``."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(len(all_chars), bool)
    for match in regex.finditer(f"{character_class}+", all_chars):
        mask[match.start() : match.end()] = True
    return mask


class Texts:
    """A batch of texts, stored as concatenated bytes in ``data`` and delimited by ``offsets``. Nulls are empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        self.data, self.offsets = from_binary(column, np.uint8)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _eight_bytes(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def read(self, positions: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Read ``counts`` bytes (at most eight) from each position as a little-endian integer."""
        return self._eight_bytes[positions] & _LOW_BYTE_MASKS.take(counts, mode="clip")

    def characters(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the code point and byte width of the character starting at each position."""
        lead_bytes = self.data[positions].astype(np.int32)
        widths = 1 + (lead_bytes >= 0xC0) + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
        code_points = np.where(widths == 1, lead_bytes, lead_bytes & (0x7F >> widths))
        for offset in (1, 2, 3):
            pending = np.flatnonzero(widths > offset)
            code_points[pending] = (
                code_points[pending] << 6
                | self.data[positions[pending] + offset] & 0x3F
            )
        return code_points, widths

    @cached_property
    def wide_characters(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The position, code point and byte width of every non-ASCII character."""
        positions = np.flatnonzero(self.data >= 0xC0)
        return positions, *self.characters(positions)

    def matches(self, character_class: str) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a character in ``character_class``."""
        class_mask = _character_class_mask(character_class)
        byte_mask = np.frombuffer(
            bytearray(self.data).translate(class_mask[:128].tobytes() + bytes(128)),
            bool,
        )
        positions, code_points, widths = self.wide_characters
        in_class = class_mask[code_points]
        byte_mask[concat_ranges(positions[in_class], widths[in_class])] = True
        return byte_mask

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))


@dataclass(frozen=True)
class Words:
    """Byte ranges of words. The words of text ``i`` have indices from ``offsets[i]`` up to ``offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def _from_flags(
        cls, texts: Texts, in_word: np.ndarray, boundaries: np.ndarray
    ) -> Words:
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[boundaries] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:])
        return cls(
            texts, starts, ends - starts + 1, np.searchsorted(starts, texts.offsets)
        )

    @classmethod
    def between_spaces(cls, column: pa.Array | pa.ChunkedArray) -> Words:
        """Split texts on ASCII whitespace (U+0020 and U+0009 to U+000D)."""
        texts = Texts(column)
        return cls._from_flags(
            texts, (texts.data != 32) & (texts.data - np.uint8(9) > 4), texts.offsets
        )

    @classmethod
    def terms(
        cls,
        column: pa.Array | pa.ChunkedArray,
        character_class: str = r"[\p{L}\p{M}\p{N}]",
    ) -> Words:
        """Lowercase the texts and extract runs of ``character_class`` as terms."""
        texts = Texts(pc.utf8_lower(column))
        positions, code_points, widths = texts.wide_characters
        unspaced = _character_class_mask(_UNSPACED_SCRIPT_PATTERN)[code_points]
        boundaries = np.concatenate(
            [texts.offsets, positions[unspaced], positions[unspaced] + widths[unspaced]]
        )
        return cls._from_flags(texts, texts.matches(character_class), boundaries)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across processes."""
        hashes = mix64(
            self.texts.read(self.starts, self.lengths)
            + self.lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_THRESHOLD, 8):
            remaining_bytes = self.lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ self.texts.read(self.starts[pending] + offset, remaining_bytes)
            )
            pending = pending[remaining_bytes > 8]
        for word_index, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.texts.data[start : start + length]
            )
        return hashes

    def heads(self, size: int) -> np.ndarray:
        """Hash each word's prefix of ``size`` bytes (at most seven). The high bits of the hash are well mixed."""
        return (
            self.texts.read(self.starts, np.minimum(self.lengths, size)) << 8 | size
        ) * _HASH_MULTIPLIER

    def tails(self, size: int) -> np.ndarray:
        """Hash each word's suffix, as ``heads`` does for prefixes."""
        num_bytes = np.minimum(self.lengths, size)
        return (
            self.texts.read(self.starts + self.lengths - num_bytes, num_bytes) << 8
            | 8 + size
        ) * _HASH_MULTIPLIER

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams of ``width`` words within each text, in order, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return (
            rolling_hashes(self.hashes, width)[
                concat_ranges(self.offsets[:-1], counts)
            ],
            counts,
        )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for every sliding window of ``width`` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)
