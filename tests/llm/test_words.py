import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.words import Words
from tests.llm.support import EDGE_CASE_TEXTS, split_words


def unpack_words(words):
    data = words.texts.data.tobytes()
    flat_words = [
        data[start : start + length].decode()
        for start, length in zip(words.starts, words.lengths)
    ]
    return [
        flat_words[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text() | st.text("ab \n\x00", max_size=70)
    )
)
def test_splitting_matches_regex_and_only_equal_words_share_hashes(texts):
    words = Words.between_spaces(pa.array(["skipped", *texts], pa.string())[1:])
    assert unpack_words(words) == [split_words(text) for text in texts]
    flat_words = [word for text_words in unpack_words(words) for word in text_words]
    assert (
        len(set(flat_words))
        == len(set(words.hashes))
        == len(set(zip(flat_words, words.hashes)))
    )


def test_terms_ignore_case_and_punctuation_and_split_unspaced_scripts():
    words = Words.terms(pa.array(["«ÉTÉ»—it’s 42!!", None, "a漢字b 😀"]))
    assert unpack_words(words) == [["été", "it", "s", "42"], [], ["a", "漢", "字", "b"]]


def test_ngram_windows_respect_text_boundaries_and_word_order():
    hashes, counts = Words.between_spaces(pa.array(["a b c", "a", "b  a\nb"])).windows(
        2
    )
    assert counts.tolist() == [2, 0, 2]
    assert hashes[0] == hashes[3] and len(np.unique(hashes)) == 3
