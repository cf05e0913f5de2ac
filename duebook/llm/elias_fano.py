"""Elias-Fano encoding: n sorted integers in a universe of size u take about ``2 + log2(u / n)`` bits each.

The low bits of each value are stored verbatim. The high bits are stored in unary: value i sets bit ``high + i`` of a
bit vector. Reading value i requires a select query for the i-th set bit. The position of every 256th set bit is
sampled so that select scans only a few words.
"""

import struct
from collections.abc import Sequence

import numpy as np

# First value, value count, and number of low bits per value.
_HEADER = struct.Struct("<qIB")
_SAMPLE = np.dtype("<u4")
_SAMPLE_INTERVAL = 256


def _unpack_bits(packed: np.ndarray) -> np.ndarray:
    return np.unpackbits(packed, bitorder="little")


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing sequence of signed 64-bit integers."""
    values = np.asarray(values, np.int64)
    if not len(values) or (values[1:] < values[:-1]).any():
        raise ValueError("expected at least one number, in ascending order")
    offsets = (values - values[0]).view(np.uint64)
    num_low_bits = max((int(offsets[-1]) // len(values)).bit_length() - 1, 0)
    lows = (offsets[:, None] >> np.arange(num_low_bits, dtype=np.uint64) & 1).astype(
        bool
    )
    set_bit_positions = (offsets >> num_low_bits).view(np.int64) + np.arange(
        len(values)
    )
    highs = np.zeros(set_bit_positions[-1] + 1, bool)
    highs[set_bit_positions] = True
    samples = set_bit_positions[::_SAMPLE_INTERVAL].astype(_SAMPLE)
    sections = (
        samples,
        np.packbits(lows, bitorder="little"),
        np.packbits(highs, bitorder="little"),
    )
    return _HEADER.pack(values[0], len(values), num_low_bits) + b"".join(
        section.tobytes() for section in sections
    )


class EliasFano(Sequence):
    """Random-access view over the output of ``encode``. Indexing decodes only the requested value."""

    def __init__(self, encoded: bytes) -> None:
        self._first, self._count, self._low_bits = _HEADER.unpack_from(encoded)
        self._samples = np.frombuffer(
            encoded, _SAMPLE, -(-self._count // _SAMPLE_INTERVAL), _HEADER.size
        )
        payload = np.frombuffer(
            encoded, np.uint8, offset=_HEADER.size + self._samples.nbytes
        )
        self._lows, self._highs = np.split(
            payload, [-(-self._count * self._low_bits // 8)]
        )

    def __len__(self) -> int:
        return self._count

    def _select(self, index: int) -> int:
        sample_idx, offset = divmod(index, _SAMPLE_INTERVAL)
        start = int(self._samples[sample_idx])
        stop = (
            int(self._samples[sample_idx + 1]) // 8 + 1
            if sample_idx + 1 < len(self._samples)
            else None
        )
        return start + int(
            np.flatnonzero(_unpack_bits(self._highs[start // 8 : stop])[start % 8 :])[
                offset
            ]
        )

    def __getitem__(self, index: int) -> int:
        index = range(self._count)[index]
        byte, shift = divmod(index * self._low_bits, 8)
        low = int.from_bytes(
            self._lows[byte : byte + 9].tobytes(), "little"
        ) >> shift & (2**self._low_bits - 1)
        return self._first + ((self._select(index) - index) << self._low_bits | low)

    def to_numpy(self) -> np.ndarray:
        highs = np.flatnonzero(_unpack_bits(self._highs)) - np.arange(self._count)
        lows = _unpack_bits(self._lows)[: self._count * self._low_bits].reshape(
            self._count, self._low_bits
        )
        return self._first + (
            highs << self._low_bits | lows @ (1 << np.arange(self._low_bits))
        )
