"""Exact SentencePiece token counts for texts of any length, using overlapping chunks.

The encoder's memory use and time per character grow with input length, so long texts are encoded in chunks.
Tokens near a chunk's edges may differ from those of the full text, so adjacent chunks are spliced at a shared token
boundary that is provably safe: no vocabulary piece contains the character pair around it, so no token can span it
in any context and both sides encode independently. If the overlap has no such boundary, its size is doubled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from duebook.llm.tasks import Columns, select_id_and_text, kept_in_worker, map_slices

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Detects models that normalise text or strip whitespace, since either would change this string.
_PROBE_TEXT = "  A\N{LATIN SMALL LIGATURE FI}e\N{COMBINING ACUTE ACCENT}\t\n  x "


class _Chunk(NamedTuple):
    """Token ids for ``text[start:stop]``, with each token's end offset in the full text."""

    start: int
    stop: int
    ids: np.ndarray
    ends: np.ndarray

    def tokens_before(self, offset: int) -> int:
        return int(np.searchsorted(self.ends, offset, "right"))


class ChunkedEncoder:
    """Chunked SentencePiece encoder. Exact offsets and safe splicing require byte fallback and no normalisation."""

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        pieces = [
            processor.id_to_piece(token_id)
            for token_id in range(processor.get_piece_size())
        ]
        byte_tokens = {
            token_id: int(piece[1:-1], 16)
            for token_id, piece in enumerate(pieces)
            if processor.is_byte(token_id)
        }
        expected = _PROBE_TEXT.replace(" ", _SPACE_MARKER)
        normalised = processor.normalize(_PROBE_TEXT)
        if not byte_tokens or normalised not in (expected, _SPACE_MARKER + expected):
            raise ValueError(
                "the model must have byte fallback and must not normalise text"
            )
        self._prefix_chars = len(normalised) - len(expected)
        self._chars = np.array([len(piece) for piece in pieces])
        self._chars[list(byte_tokens)] = [
            byte & 0xC0 != 0x80 for byte in byte_tokens.values()
        ]
        self._inner_pairs = {
            piece[pos : pos + 2] for piece in pieces for pos in range(len(piece) - 1)
        }

    def _chunk(self, text: str, start: int, stop: int) -> _Chunk:
        ids = np.array(self._library.encode(text[start:stop]), np.int32)
        return _Chunk(
            start,
            min(stop, len(text)),
            ids,
            start - self._prefix_chars + np.cumsum(self._chars[ids]),
        )

    def _seam(self, text: str, left: _Chunk, right: _Chunk) -> int | None:
        overlap_ends = left.ends[
            left.tokens_before(right.start) : left.tokens_before(left.stop - 1)
        ]
        for offset in np.intersect1d(
            overlap_ends, right.ends[: right.tokens_before(left.stop)]
        ).tolist():
            if (
                text[offset - 1 : offset + 1].replace(" ", _SPACE_MARKER)
                not in self._inner_pairs
            ):
                return offset
        return None

    def encode(
        self, text: str, chunk_chars: int, overlap_chars: int
    ) -> Iterator[np.ndarray]:
        """Yield token id arrays whose concatenation equals the SentencePiece encoding of the full text."""
        left = self._chunk(text, 0, chunk_chars)
        emit_start = 0
        overlap = overlap_chars
        while left.stop < len(text):
            start = left.stop - overlap
            right = self._chunk(text, start, start + max(chunk_chars, 2 * overlap))
            boundary = self._seam(text, left, right)
            if boundary is None:
                overlap *= 2
                left = self._chunk(text, left.start, start + overlap)
            else:
                yield left.ids[emit_start : left.tokens_before(boundary)]
                left = right
                emit_start = right.tokens_before(boundary)
                overlap = overlap_chars
        yield left.ids[emit_start:]


def count_tokens(
    docs: DataFrame, model: bytes, chunk_chars: int = 4096, overlap_chars: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` (excluding BOS and EOS) for each row, without a shuffle.

    Null and empty texts count as 0, and long texts are not truncated. Null ids and duplicate rows are preserved
    and other columns are ignored. Empty input returns no rows.
    """
    if not 2 <= overlap_chars <= chunk_chars // 2:
        raise ValueError(
            "the overlap must be at least 2 characters and at most half a chunk"
        )

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        encoder = kept_in_worker(ChunkedEncoder, model)
        texts = batch["text"].fill_null("")
        counts = [
            sum(map(len, encoder.encode(text, chunk_chars, overlap_chars)))
            for text in texts.to_pylist()
        ]
        return batch["doc_id"], pc.binary_length(texts), counts

    return map_slices(
        select_id_and_text(docs),
        count_batch_tokens,
        "doc_id long, n_bytes long, n_tokens long",
    )
