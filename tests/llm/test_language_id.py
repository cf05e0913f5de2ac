import math
import random
from collections import Counter
from itertools import groupby, pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from duebook.llm import queries
from duebook.llm.language_id import identify_languages, train, viterbi
from tests.llm.support import (
    documents,
    make_edge_case_pairs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, values

# Three synthetic languages.
SYLLABLES = {
    "aa": ("ka", "to", "mi", "ré"),
    "bb": ("sch", "ung", "zw", "öl"),
    "cc": ("да", "нет", "жу", "ко"),
}


def generate_language_text(language, num_words, seed=0):
    return generate_text(num_words, seed, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(language, 200, seed), language)
        for language in SYLLABLES
        for seed in range(1, 6)
    ]
    edge_cases = [(None, "dd"), ("no label", None), ("", "aa")]
    return train(
        with_conflicting_columns(make_df("text string, lang string", rows + edge_cases))
    )


@pytest.mark.parametrize("lane_words", [1, 3, 1024])
@pytest.mark.parametrize("penalty", [0.0, 1.0, 50.0])
def test_viterbi_finds_optimal_label_sequence(penalty, lane_words):
    offsets = np.array([0, 6, 6, 7, 14, 18, 18])
    scores = np.random.default_rng(3).normal(size=(18, 3)) * 2
    starts, labels = viterbi(scores, offsets, penalty, lane_words)
    actual = np.repeat(labels, np.diff(starts, append=18))
    for start, stop in pairwise(offsets):
        path_scores = {
            path: scores[range(start, stop), path].sum()
            - penalty * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=stop - start)
            if path
        }
        assert tuple(actual[start:stop]) == max(
            path_scores, key=path_scores.get, default=()
        )


def test_lane_size_does_not_affect_spans_when_scores_carry_across_many_lanes():
    offsets = np.array([0, 3000, 3000, 5000])
    scores = np.random.default_rng(4).normal(size=(5000, 4)).astype(np.float32)
    scores[500:1500] = 0
    scores[3500:] *= 0.01
    single_lane_result = viterbi(scores, offsets, 6.0, lane_words=5000)
    assert len(single_lane_result[0]) > 10
    np.testing.assert_array_equal(
        viterbi(scores, offsets, 6.0, lane_words=64), single_lane_result
    )


def features(word):
    data = word.encode()
    return list(enumerate([data, data[:2], data[:4], data[-2:], data[-4:]]))


def reference_word_scores(word, corpus):
    """Score a word for each language, using exact feature counts over that language's words in ``corpus``."""
    scores = {
        lang: (
            0
            if any(other.isascii() == word.isascii() for other in corpus[lang])
            else -1000
        )
        for lang in corpus
    }
    for feature in features(word):
        freqs = {
            lang: sum(feature in features(other) for other in corpus[lang])
            / len(corpus[lang])
            for lang in corpus
        }
        smoothing = 0.05 * sum(freqs.values()) / len(corpus)
        for lang, freq in freqs.items():
            scores[lang] += (
                math.log((freq + smoothing) / (max(freqs.values()) + smoothing)) / 5
            )
    return scores


def reference_language_spans(words, scores, penalty):
    """Return the dominant language, its score and the (language, text) spans, by trying every label sequence."""

    def score_path(path):
        switches = sum(prev != curr for prev, curr in pairwise(path))
        return (
            sum(scores[word][lang] for word, lang in zip(words, path))
            - penalty * switches
        )

    best_path = max(product(SYLLABLES, repeat=len(words)), key=score_path)
    spans = []
    lang_scores = Counter()
    for lang, labelled in groupby(zip(best_path, words), key=lambda pair: pair[0]):
        span = [word for _, word in labelled]
        odds = {
            other: math.exp(sum(scores[word][other] for word in span))
            for other in SYLLABLES
        }
        lang_scores[lang] += (
            odds[lang] / sum(odds.values()) * len("".join(span)) / len("".join(words))
        )
        spans.append((lang, " ".join(span)))
    return *lang_scores.most_common(1)[0], spans


@pytest.mark.parametrize("penalty", [0.3, 2.0])
def test_training_and_prediction_match_brute_force_with_shared_vocabulary(
    spark, penalty
):
    rng = random.Random(5)
    latin_words = sorted(set(generate_text(20, 1, ("ka", "to", "mi", "ung")).split()))
    vocabularies = {
        "aa": latin_words,
        "bb": latin_words[::-1],
        "cc": generate_language_text("cc", 4).split(),
    }
    corpus = {
        lang: rng.choices(words, range(1, len(words) + 1), k=300)
        for lang, words in vocabularies.items()
    }
    examples = [
        (" ".join(words[offset::2]), lang)
        for lang, words in corpus.items()
        for offset in (0, 1)
    ]
    scores = {
        word: reference_word_scores(word, corpus)
        for word in sorted(set().union(*corpus.values()))
    }
    texts = [
        " ".join(rng.choices(list(scores), k=rng.randint(1, 7))) for _ in range(60)
    ]

    actual = identify_languages(
        documents(texts), train(make_df("text string, lang string", examples)), penalty
    ).collect()
    assert len(actual) == len(texts) and max(len(row.spans) for row in actual) > 2
    for row in actual:
        text = texts[row.doc_id]
        lang, score, spans = reference_language_spans(text.split(), scores, penalty)
        assert [(span.lang, text[span.start : span.end]) for span in row.spans] == spans
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score, abs=1e-5))


@pytest.mark.parametrize("larger", ["aa", "cc"])
def test_tie_break_prefers_language_with_more_training_rows(spark, larger):
    rows = [
        (generate_language_text(language, 50), language)
        for language in ("aa", "cc", larger)
    ]
    model = train(make_df("text string, lang string", rows))
    tied_docs = documents(["kato " * 40 + "дажу " * 40, "дажу " * 40 + "kato " * 40])
    assert (
        values(identify_languages(tied_docs, model), "lang_pred", "score")
        == [(larger, 0.5)] * 2
    )


def test_train_raises_when_max_languages_is_exceeded(spark):
    examples = make_df(
        "text string, lang string",
        [(generate_language_text(language, 5), language) for language in SYLLABLES],
    )
    assert train(examples, max_languages=3).languages == list(SYLLABLES)
    with pytest.raises(ValueError, match="more than 2"):
        train(examples, max_languages=2)


def test_splits_mixed_language_text_into_spans(spark, model):
    parts = [
        ("aa", generate_language_text("aa", 40).upper()),
        ("bb", generate_language_text("bb", 12)),
        ("cc", generate_language_text("cc", 1)),
    ]
    text = "« " + " — ".join(part for _, part in parts) + " »"
    row = identify_languages(documents(["é", text]), model).filter("doc_id = 1").first()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == parts
    assert row.lang_pred == "aa" and 0.5 < row.score < 0.8


def test_ignores_single_foreign_word_and_classifies_unknown_word_by_script(
    spark, model
):
    texts = [
        f"{generate_language_text('aa', 10)} schung {generate_language_text('aa', 10)}",
        "ящерица",
    ]
    assert values(
        identify_languages(documents(texts), model), "doc_id", "spans.lang"
    ) == [(0, ["aa"]), (1, ["cc"])]


def test_handles_edge_case_rows(spark, model):
    pairs = [*make_edge_case_pairs(), (30, "12 - 3 \u0301 😀"), (31, "ελληνικά")]
    rows = identify_languages(
        with_conflicting_columns(documents(pairs)), model
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, _ in pairs)
    for row in rows:
        if any(map(str.isalpha, dict(pairs)[row.doc_id] or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1 and row.spans
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    assert values(identify_languages(documents([None]), model)) == [(0, "und", 0, [])]
    assert identify_languages(documents([]), model).count() == 0
    assert values(identify_languages(documents(["text"]), train(documents([])))) == [
        (0, "und", 0, [])
    ]


def test_held_out_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    docs = queries.read_table(spark, data_dir, "documents")
    predictions = queries.document_languages(spark, data_dir)
    is_correct = values(
        predictions.join(docs, "doc_id").filter("held_out"), expr("lang = lang_pred")
    )
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.97

    masked_docs = docs.withColumn(
        "lang", expr("IF(crc32(binary(string(doc_id))) % 4 = 2, 'xx', lang)")
    )
    masked_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert values(queries.document_languages(spark, str(tmp_path))) == values(
        predictions
    )
