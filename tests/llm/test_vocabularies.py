import numpy as np
import pyarrow as pa
import pytest

from duebook.llm import vocabularies
from duebook.llm.arrays import lengths_to_offsets
from tests.llm.support import EDGE_CASE_TEXTS, generate_text


def code_points(texts):
    return np.array(list(map(ord, "".join(texts))), np.int64), lengths_to_offsets(
        list(map(len, texts))
    )


@pytest.mark.parametrize("room", [4, 100, 10_000])
def test_token_ids_do_not_depend_on_cache_state(monkeypatch, room):
    monkeypatch.setattr(vocabularies, "_REMEMBERED_WORDS", room)
    encoder = vocabularies.WordwiseEncoder(code_points)
    for texts in [
        [None],
        EDGE_CASE_TEXTS,
        *([generate_text(80, seed % 4), ""] for seed in range(9)),
        EDGE_CASE_TEXTS,
        [""],
    ]:
        expected = code_points([text or "" for text in texts])
        np.testing.assert_equal(encoder.encode(pa.array(texts, pa.string())), expected)


def test_short_words_are_encoded_only_once():
    encoded_words = []

    def spy_encode(words):
        encoded_words.extend(words)
        return code_points(words)

    encoder = vocabularies.WordwiseEncoder(spy_encode)
    for text in ("a b b", "a c b"):
        encoder.encode(pa.array([text]))
    assert encoded_words == ["a", " b", " c"]


@pytest.mark.parametrize("room", [1, 7, 64])
def test_cache_distinguishes_words_with_slot_collisions_or_shared_prefixes(
    monkeypatch, room
):
    monkeypatch.setattr(vocabularies, "_REMEMBERED_WORDS", room)
    encoder = vocabularies.WordwiseEncoder(code_points)
    words = [
        "a" * length + suffix
        for length in range(27)
        for suffix in ("b", "c", "\0", "\0\0", "b")
    ]
    for word in [*words, *reversed(words)]:
        np.testing.assert_equal(encoder.encode(pa.array([word])), code_points([word]))
