"""Feature extraction for the quality classifier's two document views: text content and page metadata.

Each view yields pairs of parallel arrays: row indices, and 40-bit hashes of the features present in those rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from duebook.llm.arrays import sorted_distinct
from duebook.llm.words import Words

Features = tuple[np.ndarray, np.ndarray]

_ROW_BITS = 24
_RATIO_BINS = np.array([0.01, 0.02, 0.05, 0.08, 0.12, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9])
_WORD_LENGTH_BINS = np.array([2, 3, 4, 5, 6, 7, 8, 10, 14, 20])
_COUNT_BINS = 2.0 ** np.arange(1, 21)


def _hashes_to_features(rows: np.ndarray, hashes: np.ndarray) -> Features:
    return rows, (hashes >> _ROW_BITS).view(np.int64)


def _hash_names(names: list[str]) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(name.encode()) for name in names], np.uint64
    )


def _levels(name: str, values: np.ndarray, thresholds: np.ndarray) -> Features:
    """Thermometer-encode numeric values, emitting one feature for each threshold that a value reaches."""
    rows, threshold_indices = np.nonzero(values[:, None] >= thresholds)
    return _hashes_to_features(
        rows,
        _hash_names([f"{name} >= {threshold}" for threshold in thresholds])[
            threshold_indices
        ],
    )


def distinct(rows: np.ndarray, features: np.ndarray) -> Features:
    pairs = sorted_distinct(
        features.view(np.uint64) << _ROW_BITS | rows.astype(np.uint64)
    )
    return _hashes_to_features((pairs & 2**_ROW_BITS - 1).view(np.int64), pairs)


def content_view(docs: pa.RecordBatch) -> Iterator[Features]:
    """Yield features for terms, term prefixes, word suffixes, character class ratios and n-gram repetition."""
    terms = Words.terms(docs["text"])
    words = Words.between_spaces(docs["text"])
    for hashes in (terms.hashes, terms.heads(4), terms.heads(5), terms.heads(7)):
        yield _hashes_to_features(terms.owners, hashes)
    yield _hashes_to_features(words.owners, words.tails(2))

    n_bytes = np.maximum(np.diff(words.texts.offsets), 1)
    for char_class in (r"\p{Lu}", r"\p{N}", r"[\p{P}\p{S}]"):
        yield _levels(
            char_class,
            words.texts.count(words.texts.matches(char_class)) / n_bytes,
            _RATIO_BINS,
        )
    for ngram_size in (1, 4):
        hashes, counts = terms.windows(ngram_size)
        rows, _ = distinct(
            *_hashes_to_features(np.repeat(np.arange(len(docs)), counts), hashes)
        )
        n_repeats = counts - np.bincount(rows, minlength=len(docs))
        yield _levels(
            f"repeated runs of {ngram_size}",
            n_repeats / np.maximum(counts, 1),
            _RATIO_BINS,
        )


def metadata_view(docs: pa.RecordBatch) -> Iterator[Features]:
    """Yield features for the ``metadata`` values and for page size and layout, independent of vocabulary."""
    for field, column in zip(docs["metadata"].type, docs["metadata"].flatten()):
        encoded = column.dictionary_encode(null_encoding="encode")
        hashes = _hash_names(
            [f"{field.name} = {value!r}" for value in encoded.dictionary.to_pylist()]
        )
        yield _hashes_to_features(
            np.arange(len(docs)), hashes[encoded.indices.to_numpy()]
        )

    words = Words.between_spaces(docs["text"])
    n_bytes = np.diff(words.texts.offsets)
    n_lines = words.texts.count(words.texts.data == ord("\n")) + 1
    yield _levels("bytes", n_bytes, _COUNT_BINS)
    yield _levels("lines", n_lines, _COUNT_BINS)
    yield _levels("bytes per line", n_bytes / n_lines, _COUNT_BINS)
    yield _levels(
        "bytes per word", n_bytes / np.maximum(words.counts, 1), _WORD_LENGTH_BINS
    )


VIEWS = {"content": content_view, "metadata": metadata_view}
