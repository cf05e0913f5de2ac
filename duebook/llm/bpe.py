"""Byte-pair encoding (BPE) and decoding with contiguous rank arrays.

Each word is stored as a row of token ids and a row of merge ranks, one per adjacent pair. Each step finds the minimum
rank, merges that pair and updates the two neighbouring ranks. Words with the same token count share one matrix, so
each step is vectorised across them. The tokenizers library is used only for normalisation and pre-tokenization.
"""

import heapq
import json
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from duebook.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
)
from duebook.llm.tasks import Columns, select_id_and_text, kept_in_worker, map_slices
from duebook.llm.vocabularies import TOKEN_ID, WordwiseEncoder, has_plain_added_tokens

# Scanning is quadratic in word length, so words longer than this many bytes use a heap instead.
_SHORT_WORD_THRESHOLD = 96
_SLICE_BYTES = 2 * 2**20
_NO_MERGE = np.iinfo(np.int32).max


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Visible bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        model["type"] != "BPE"
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "byte_fallback",
                    "ignore_merges",
                ),
            )
        )
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or (config["decoder"] or last_step)["type"] != "ByteLevel"
        or not has_plain_added_tokens(config)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported, with or without a suffix for word ends"
        )


class MergeTable:
    """Lookup table of a vocabulary's ranked BPE merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list) -> None:
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        keys = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in pairs],
            np.int64,
        )
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]
        self._results = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )
        self._rank_of = dict(zip(keys.tolist(), range(len(keys))))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_MERGE)

    def _delete_boundaries(
        self, tokens: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at ``merge_pos`` in each row, shrinking both matrices by one column."""
        (num_rows, width), rows = tokens.shape, np.arange(len(tokens))
        tokens[rows, merge_pos + 1] = self._results[ranks[rows, merge_pos]]
        mask = np.arange(width) != merge_pos[:, None]
        tokens = tokens[mask].reshape(num_rows, width - 1)
        ranks = ranks[mask[:, :-1]].reshape(num_rows, width - 2)
        for neighbour in (merge_pos - 1, merge_pos):
            rows = np.flatnonzero((neighbour >= 0) & (neighbour < width - 2))
            columns = neighbour[rows]
            ranks[rows, columns] = self._rank(
                tokens[rows, columns], tokens[rows, columns + 1]
            )
        return tokens, ranks

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Merge a long word using an array-backed linked list. Each candidate packs (rank, position) into one int."""
        tokens = array(
            "i", np.pad(symbols.astype(np.intc), 1, constant_values=-1).tobytes()
        )
        prev_pos = array("i", range(-1, len(tokens)))
        next_pos = array("i", range(1, len(tokens) + 1))

        def get_pair_rank(pos: int) -> int:
            return self._rank_of.get(
                tokens[pos] << 32 | tokens[next_pos[pos]], _NO_MERGE
            )

        # Initial candidates go in a sorted array, so the heap holds only the pairs created by merges.
        ranks = self._rank(symbols[:-1], symbols[1:]).astype(np.int64)
        positions = np.flatnonzero(ranks != _NO_MERGE)
        initial = array(
            "q", np.sort(ranks[positions] << 32 | positions + 1)[::-1].tobytes()
        )
        heap = []
        while initial or heap:
            candidate = (
                initial.pop()
                if initial and (not heap or initial[-1] < heap[0])
                else heapq.heappop(heap)
            )
            rank, pos = divmod(candidate, 2**32)
            if get_pair_rank(pos) == rank:
                tokens[pos], tokens[next_pos[pos]] = self._results[rank], -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for neighbour in (prev_pos[pos], pos):
                    if (new_rank := get_pair_rank(neighbour)) != _NO_MERGE:
                        heapq.heappush(heap, new_rank << 32 | neighbour)
        merged = np.frombuffer(tokens, np.intc)
        return merged[merged >= 0]

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each word, lowest rank first and leftmost on ties. Return token ids and offsets."""
        lengths, merged = np.diff(offsets), symbols.copy()
        counts = lengths.copy()
        max_width = int(lengths[lengths <= _SHORT_WORD_THRESHOLD].max(initial=1))
        active_words = np.empty(0, np.int64)
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_words = np.flatnonzero(lengths == width)
            new_tokens = symbols[offsets[new_words, None] + np.arange(width)]
            active_words = np.concatenate([active_words, new_words])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._rank(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            merge_pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(merge_pos)), merge_pos] == _NO_MERGE
            (
                merged[offsets[active_words[done], None] + np.arange(width)],
                counts[active_words[done]],
            ) = (tokens[done], width)
            active_words = active_words[~done]
            tokens, ranks = self._delete_boundaries(
                tokens[~done], ranks[~done], merge_pos[~done]
            )
        merged[offsets[active_words]], counts[active_words] = tokens[:, 0], 1
        for word in np.flatnonzero(lengths > _SHORT_WORD_THRESHOLD):
            ids = self._merge_long(symbols[offsets[word] : offsets[word + 1]])
            merged[offsets[word] : offsets[word] + len(ids)], counts[word] = ids, len(
                ids
            )
        return merged[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)


class BytePairCodec:
    """BPE codec that matches the tokenizers library for the same file, without adding or skipping special tokens."""

    def __init__(self, tokenizer_file: bytes) -> None:
        config = json.loads(tokenizer_file)
        _validate_tokenizer(config)
        model = config["model"]
        preprocessor = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalise = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._merges = MergeTable(model["vocab"], model["merges"])

        # In pre-tokenized text, each added token is a single placeholder character above the byte alphabet.
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._stand_ins = {
            content: chr(512 + i) for i, content in enumerate(added_tokens)
        }
        self._added = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
        )
        alphabet = _byte_alphabet()
        suffix = model["end_of_word_suffix"] or ""
        self._inner_ids = np.array([0] * 512 + list(added_tokens.values()), np.int32)
        self._final_ids = self._inner_ids.copy()
        for char in alphabet:
            self._inner_ids[ord(char)] = model["vocab"][char]
            self._final_ids[ord(char)] = model["vocab"][char + suffix]
        boundary_cases = [
            (left, space + right)
            for left in "a1."
            for space in " \n"
            for right in "a1. \n"
        ]
        if any(
            self._words(left + right) != self._words(left) + self._words(right)
            for left, right in boundary_cases
        ):
            raise ValueError(
                "the tokenizer must start a new word at white space that follows a visible character"
            )
        self._wordwise = WordwiseEncoder(self._encode_texts)

        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | added_tokens).items()
        }
        self._restores_bytes = config["decoder"] is not None

        def token_to_bytes(token: str) -> bytes:
            is_byte_level = self._restores_bytes and alphabet.keys() >= set(token)
            return bytes(map(alphabet.get, token)) if is_byte_level else token.encode()

        self._tokens = pa.array(
            [
                token_to_bytes(id_to_token.get(i, ""))
                for i in range(max(id_to_token) + 1)
            ],
            pa.binary(),
        )

    def _words(self, text: str) -> list[str]:
        words = []
        for part in self._added.split(text):
            if part in self._stand_ins:
                words.append(self._stand_ins[part])
            else:
                words += [word for word, _ in self._split(self._normalise(part))]
        return words

    def _encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = [], [0]
        for text in texts:
            words += self._words(text)
            text_offsets.append(len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(list(map(len, words)))
        symbols = self._inner_ids[code_points]
        symbols[offsets[1:] - 1] = self._final_ids[code_points[offsets[1:] - 1]]
        ids, word_offsets = self._merges.apply(symbols, offsets)
        return ids, word_offsets[text_offsets]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        return self._wordwise.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token ids, skipping unknown ones. If no decoder is configured, join the tokens with spaces."""
        unknown = np.flatnonzero(ids >= len(self._tokens))
        tokens = to_list_array(
            self._tokens.take(np.delete(ids, unknown)),
            offsets - np.searchsorted(unknown, offsets),
        )
        if not self._restores_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode(
    docs: DataFrame, tokenizer_file: bytes, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``ids`` (little-endian uint32), without a shuffle.

    ``with_decoded`` adds the ``decoded`` text in the same pass. Null and empty texts produce no tokens and decode to
    an empty string; long texts and long words are never truncated. Rows with a null ``doc_id`` and duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    _validate_tokenizer(json.loads(tokenizer_file))

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        codec = kept_in_worker(BytePairCodec, tokenizer_file)
        ids, offsets = codec.encode(batch["text"])
        decoded = [codec.decode(ids, offsets)] if with_decoded else []
        return (
            batch["doc_id"],
            np.diff(offsets),
            to_binary_array(ids, offsets),
            *decoded,
        )

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return map_slices(select_id_and_text(docs), encode_batch, schema, size=_SLICE_BYTES)


def decode(encoded: DataFrame, tokenizer_file: bytes) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` text for ``ids`` from ``encode``. Null ``ids`` are treated as empty."""
    _validate_tokenizer(json.loads(tokenizer_file))

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], kept_in_worker(BytePairCodec, tokenizer_file).decode(
            *from_binary(batch["ids"], TOKEN_ID)
        )

    projected = encoded.select(col("doc_id").cast("long"), "ids")
    return map_slices(
        projected, decode_batch, "doc_id long, decoded string", column="ids"
    )
