"""On-disk token store: one concatenated id array in ``doc_id`` order, with Elias-Fano encoded document boundaries.

The array is split at document boundaries into segments of a few megabytes. Each segment has three binary columns:

``ids``         little-endian token ids, 2 bytes each if the vocabulary fits and 4 otherwise
``boundaries``  each document's start offset in ``ids``, plus the final end offset (Elias-Fano)
``doc_ids``     the document ids (Elias-Fano)

Segments are Parquet rows under ``segments``, so Spark's commit protocol handles task failures and any file system
is supported. The ``parts`` directory is written last and records each partition's start offset in the array.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exists, lit, spark_partition_id
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from duebook.llm import elias_fano
from duebook.llm.arrays import to_binary_array, from_binary, lengths_to_offsets
from duebook.llm.elias_fano import EliasFano
from duebook.llm.tasks import (
    Columns,
    select_id_and_text,
    kept_in_worker,
    map_partitions,
)
from duebook.llm.vocabularies import TOKEN_ID, WordwiseEncoder, has_plain_added_tokens

_SEGMENT_SCHEMA = (
    "part int, start long, n_tokens long, first_doc_id long, last_doc_id long, id_bytes int, "
    "ids binary, boundaries binary, doc_ids binary"
)
_DOCUMENT_SCHEMA = "part int, doc_id long, start long, n_tokens long, ids binary"
# By default Parquet buffers 100 rows before checking their size, which here would be hundreds of megabytes.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}
_SEGMENT_TEXT_BYTES = 4 * 2**20
_WORDS_PER_CALL = 64
# Represents a space in byte-level vocabularies.
_SPACE_MARKER = "\N{LATIN CAPITAL LETTER G WITH DOT ABOVE}"
_SENTENCE_PUNCTUATION = set(".,;:!?")
# Code points below this take at most two UTF-8 bytes and cover the Latin, Greek, Cyrillic, Hebrew and Arabic alphabets.
_ALPHABET_CODE_POINT_LIMIT = 0x800


def _supports_wordwise_encoding(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and has_plain_added_tokens(config)
    )


def _plain_word_pattern(tokenizer: Tokenizer, tokens: Iterable[str]) -> str:
    """Build a regex for words that encode identically when concatenated without the expensive pre-tokenizer split.

    Such a word is a space followed by letters (as defined by the pre-tokenizer) that never precede a space in a token.
    """
    chars_before_space = {
        left
        for token in tokens
        for left, right in pairwise(token)
        if right == _SPACE_MARKER
    }
    letters = ""
    for character in map(chr, range(_ALPHABET_CODE_POINT_LIMIT)):
        (piece, _), *extra_pieces = tokenizer.pre_tokenizer.pre_tokenize_str(
            "a" + character
        )
        if not extra_pieces and piece[-1] not in chars_before_space:
            letters += character
    return f"^ [{letters}]+$" if letters else "^$"


def _split_into_phrases(words: Iterable[str]) -> list[list[str]]:
    """Group words into phrases that the pre-tokenizer regex is guaranteed to split at every word boundary."""
    phrases: list[list[str]] = []
    for previous, word in pairwise([" ", *words]):
        if (
            not previous[-1].isspace()
            and word[0] in " \n"
            and len(phrases[-1]) < _WORDS_PER_CALL
        ):
            phrases[-1].append(word)
        else:
            phrases.append([word])
    return phrases


class LibraryEncoder:
    """Wrapper around ``tokenizers`` that encodes each distinct word only once if the tokenizer config allows it."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self._library = Tokenizer.from_buffer(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self.vocabulary_size = max(self._library.get_vocab().values()) + 1
        config = json.loads(tokenizer_json)
        self._wordwise = None
        if _supports_wordwise_encoding(config):
            vocabulary = config["model"]["vocab"]
            added_tokens = config["added_tokens"]
            punctuation = _SENTENCE_PUNCTUATION.difference(
                *(token["content"] for token in added_tokens)
            )
            self._wordwise = WordwiseEncoder(self._encode_words, punctuation)
            self._plain_word = _plain_word_pattern(self._library, vocabulary)
            self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
            for token, token_id in vocabulary.items():
                self._token_bytes[token_id] = len(token)
            for token in added_tokens:
                self._token_bytes[token["id"]] = len(token["content"].encode())

    def _encode_texts(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        # A batch size of 1 keeps encoding on the task's own thread.
        id_lists = [
            self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(id_lists), TOKEN_ID), lengths_to_offsets(
            list(map(len, id_lists))
        )

    def _encode_phrases(self, phrases: list[list[str]], split: bool) -> np.ndarray:
        self._library.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=split)
        return self._encode_texts(map("".join, phrases))[0]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Batch words whose tokens cannot merge into shared calls, then recover word boundaries from byte lengths."""
        word_array = pa.array(words, pa.large_string())
        is_plain = pc.match_substring_regex(word_array, self._plain_word).to_numpy(
            zero_copy_only=False
        )
        plain_words, other_words = (
            list(compress(words, mask.tolist())) for mask in (is_plain, ~is_plain)
        )
        batches = [
            plain_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(plain_words), _WORDS_PER_CALL)
        ]
        ids = np.append(
            self._encode_phrases(batches, split=False),
            self._encode_phrases(_split_into_phrases(other_words), split=True),
        )
        order = np.argsort(~is_plain, kind="stable")
        word_starts = lengths_to_offsets(pc.binary_length(word_array).to_numpy()[order])
        packed = to_binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_starts),
        )
        return from_binary(packed.take(np.argsort(order)), TOKEN_ID)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        return (
            self._wordwise.encode(texts)
            if self._wordwise
            else self._encode_texts(texts.fill_null("").to_pylist())
        )


def _read_segment(segment: dict, requested_ids: list[int] | None) -> Columns:
    ids = np.frombuffer(segment["ids"], f"<u{segment['id_bytes']}")
    doc_ids = EliasFano(segment["doc_ids"])
    boundaries = EliasFano(segment["boundaries"])
    if requested_ids is None:
        offsets = boundaries.to_numpy()
        matched_ids, starts, stops = doc_ids.to_numpy(), offsets[:-1], offsets[1:]
        packed = to_binary_array(ids.astype(TOKEN_ID), offsets)
    else:
        ids_in_range = requested_ids[
            bisect_left(requested_ids, doc_ids[0]) : bisect_right(
                requested_ids, doc_ids[-1]
            )
        ]
        positions = [
            pos
            for doc_id in ids_in_range
            for pos in range(
                bisect_left(doc_ids, doc_id), bisect_right(doc_ids, doc_id)
            )
        ]
        matched_ids = [doc_ids[pos] for pos in positions]
        starts, stops = (
            np.array([boundaries[pos + shift] for pos in positions], np.int64)
            for shift in (0, 1)
        )
        packed = [
            ids[start:stop].astype(TOKEN_ID).tobytes()
            for start, stop in zip(starts, stops)
        ]
    return (
        np.full(len(matched_ids), segment["part"]),
        matched_ids,
        segment["start"] + starts,
        stops - starts,
        packed,
    )


class TokenStore:
    """A Parquet-backed store of tokenized documents."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def segments(self) -> DataFrame:
        return self.spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{self.path}/segments")

    def write(self, docs: DataFrame, tokenizer_json: bytes, end_id: int) -> None:
        """Tokenize each text in full, append ``end_id`` and write the ids. The store directory must not exist yet.

        Texts are shuffled once, to range-partition by ``doc_id``. A null or empty text is stored as just ``end_id``,
        and a very long text gets its own segment. Rows with duplicate ids are all stored, ordered by text.
        Rows with a null id cannot be ordered and are dropped. Other columns are ignored, and empty input
        produces an empty store.
        """
        if not 0 <= end_id < 2**32:
            raise ValueError("end_id must be an unsigned 32-bit number")

        def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            start = 0
            for batch in batches:
                encoder = kept_in_worker(LibraryEncoder, tokenizer_json)
                doc_ids = batch["doc_id"].to_numpy()
                id_bytes = 2 if max(encoder.vocabulary_size - 1, end_id) < 2**16 else 4
                ids, offsets = encoder.encode(batch["text"])
                terminated_ids = np.insert(
                    ids.astype(f"<u{id_bytes}"), offsets[1:], end_id
                )
                metadata = (
                    batch["part"][0].as_py(),
                    start,
                    len(terminated_ids),
                    doc_ids[0],
                    doc_ids[-1],
                    id_bytes,
                )
                encoded_indexes = map(
                    elias_fano.encode, (offsets + np.arange(len(offsets)), doc_ids)
                )
                yield [
                    [value]
                    for value in (*metadata, terminated_ids.tobytes(), *encoded_indexes)
                ]
                start += len(terminated_ids)

        sorted_docs = (
            select_id_and_text(docs)
            .filter("doc_id IS NOT NULL")
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
            .withColumn("part", spark_partition_id())
        )
        segments = map_partitions(
            sorted_docs, build_segments, _SEGMENT_SCHEMA, size=_SEGMENT_TEXT_BYTES
        )
        segments.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(
            f"{self.path}/segments"
        )
        part_sizes = (
            self.segments().groupBy("part").agg(F.sum("n_tokens").alias("size"))
        )
        part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
        part_sizes.select("part", part_start.alias("part_start")).write.parquet(
            f"{self.path}/parts"
        )

    def read(self, doc_ids: Collection[int] | None = None) -> DataFrame:
        """Return ``doc_id``, the global offset ``start``, ``n_tokens`` and ``ids`` (in ``bpe.encode`` format).

        If ``doc_ids`` is given, read only those documents, using Elias-Fano select on the encoded boundaries.
        """
        segments = self.segments()
        requested_ids = None if doc_ids is None else sorted(set(doc_ids))
        if requested_ids:
            first = col("first_doc_id")
            last = col("last_doc_id")
            covers_requested_id = exists(
                lit(requested_ids), lambda doc_id: doc_id.between(first, last)
            )
            segments = segments.filter(
                (first <= requested_ids[-1])
                & (last >= requested_ids[0])
                & covers_requested_id
            )

        def unpack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (
                _read_segment(segment, requested_ids)
                for batch in batches
                for segment in batch.to_pylist()
            )

        # Small enough to broadcast: one row per write task.
        parts = broadcast(
            self.spark.read.schema("part int, part_start long").parquet(
                f"{self.path}/parts"
            )
        )
        documents = map_partitions(
            segments, unpack_segments, _DOCUMENT_SCHEMA, column="ids"
        ).join(parts, "part")
        return documents.selectExpr(
            "doc_id", "part_start + start AS start", "n_tokens", "ids"
        )
