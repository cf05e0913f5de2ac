from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, concat_ws

from duebook.llm import logistic, quality, queries
from duebook.llm.logistic import RIDGE, SparseBinaryMatrix, fit_logistic, sigmoid
from duebook.llm.quality import CoTrainingConfig
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_pairs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, values


def make_junk_filter():
    return {"junk": col("junk") == 1}


def labels(rows):
    return with_conflicting_columns(make_df("doc_id long, junk int", rows))


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus in which every third document is a synthetic ad, all from the same source."""
    rows = [
        (
            {
                "doc_id": doc_id,
                "text": f"{generate_text(60, doc_id)} buy now cheap pills",
                "source": "ads",
            }
            if doc_id % 3 == 0
            else {
                "doc_id": doc_id,
                "text": generate_text(64, doc_id),
                "source": "library",
            }
        )
        for doc_id in range(900)
    ]
    return with_conflicting_columns(
        make_df(DOCUMENT_SCHEMA, [*rows, rows[0], {"doc_id": 900}, {"text": "no id"}])
    )


@pytest.fixture(scope="module")
def model(corpus):
    edge_case_labels = [(0, 0), (1, None), (None, 1), (900, 0), (5000, 1)]
    return quality.train(
        corpus,
        labels(
            [
                *((doc_id, int(doc_id % 3 == 0)) for doc_id in range(400)),
                *edge_case_labels,
            ]
        ),
        make_junk_filter(),
    )


def test_views_exchange_pseudo_labels_and_classify_independently(corpus, model):
    assert min(model.taught.values()) > 0
    for row in quality.score(
        corpus.where("doc_id BETWEEN 400 AND 899"), model
    ).collect():
        assert (
            row.keep
            == (row.content_score > 0.5)
            == (row.metadata_score > 0.5)
            == (row.doc_id % 3 != 0)
        )
        assert row.score == pytest.approx(1 - row.p_junk, abs=1e-5)


@pytest.mark.parametrize(("steps", "caught"), [(0, False), (3, True)])
def test_junk_words_absent_from_labelled_data_require_co_training(spark, steps, caught):
    """Labelled synthetic ads mention pills, while unlabelled ads from the same source mention a casino."""
    ad_phrases = [
        "cheap pills" if doc_id < 600 else "lucky casino" for doc_id in range(1500)
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(30, doc_id)} {generate_text(2, -doc_id) if doc_id % 3 else phrase}",
            None,
            "library" if doc_id % 3 else "ads",
            None,
        )
        for doc_id, phrase in enumerate(ad_phrases)
    ]
    train_labels = labels([(doc_id, int(doc_id % 3 == 0)) for doc_id in range(600)])
    config = CoTrainingConfig(steps=steps, growth=0.1)
    model = quality.train(
        make_df(DOCUMENT_SCHEMA, rows), train_labels, make_junk_filter(), config
    )
    unseen_docs = documents(
        [f"{generate_text(30, 9000)} lucky casino", generate_text(32, 9001)],
        source="forum",
    )
    assert values(quality.score(unseen_docs, model), "doc_id", "keep") == [
        (0, not caught),
        (1, True),
    ]


def test_sparse_solver_matches_spark_ml(spark, monkeypatch):
    monkeypatch.setattr(logistic, "_ENTRIES_AT_ONCE", 100)
    rng = np.random.default_rng(0)
    features = rng.random((400, 12)) < np.linspace(0, 0.4, 12)
    labels = (rng.random(400) < sigmoid(features @ rng.normal(0, 2, 12))) * 1.0
    weights = rng.choice([0.3, 1], 400)
    coefficients = fit_logistic(
        SparseBinaryMatrix(np.nonzero(features)[1], features.sum(axis=1), 12),
        labels,
        np.zeros(13),
        weights,
    )

    # Spark ML ignores constant features such as the intercept column. An all-zero row adds variance without affecting the fit.
    rows = zip(
        (Vectors.dense([*row, 1.0]) for row in features),
        labels.tolist(),
        weights.tolist(),
    )
    train_df = spark.createDataFrame(
        [*rows, (Vectors.dense([0.0] * 13), 0.0, 100.0)],
        ["features", "label", "weight"],
    )
    regression = LogisticRegression(
        regParam=RIDGE / (weights.sum() + 100),
        standardization=False,
        fitIntercept=False,
    )
    expected = (
        regression.setWeightCol("weight")
        .setTol(1e-9)
        .fit(train_df.coalesce(1))
        .coefficients
    )
    assert coefficients == pytest.approx(expected.toArray(), abs=0.02)


def test_calibration_matches_grid_search():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 3, 300)
    y_true = (rng.random(300) < 1 / (1 + np.exp(0.7 - 0.5 * logits))).astype(float)
    slopes, intercepts = np.meshgrid(
        np.arange(0, 1.5, 0.01), np.arange(-1.5, 0.5, 0.01)
    )
    grid_logits = slopes[..., None] * logits + intercepts[..., None]
    best_index = (
        (np.log1p(np.exp(grid_logits)) - y_true * grid_logits).sum(axis=2)
        + ((slopes - 1) ** 2 + intercepts**2) / 4
    ).argmin()
    coefficients = quality.calibrate(
        np.append(logits, 99), np.append(y_true, np.nan), expected=[1.0, 0.0]
    )
    assert coefficients == pytest.approx(
        [slopes.flat[best_index], intercepts.flat[best_index]], abs=0.01
    )


def test_each_view_uses_only_its_own_features(model):
    rows = [
        (0, "buy now", None, "ads", 7),
        (1, "buy now", None, "library", 7),
        (2, "ren sul", None, "ads", 7),
    ]
    baseline, other_source, other_text = sorted(
        quality.score(make_df(DOCUMENT_SCHEMA, rows), model).collect()
    )
    assert (
        baseline.content_score == other_source.content_score != other_text.content_score
    )
    assert (
        baseline.metadata_score
        == other_text.metadata_score
        != other_source.metadata_score
    )


def test_handles_edge_cases_and_empty_input(model):
    docs = with_conflicting_columns(documents(make_edge_case_pairs()))
    rows = quality.score(docs, model).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in make_edge_case_pairs()
    )
    assert sorted((row.doc_id, row.score) for row in rows if not row.keep) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 0),
    ]
    assert values(quality.filter_by_quality(docs, model)) == values(
        docs.where("doc_id IS NULL OR doc_id NOT BETWEEN 0 AND 3")
    )
    assert (
        quality.score(documents([]), model).count()
        == quality.filter_by_quality(documents([]), model).count()
        == 0
    )


@pytest.mark.parametrize("given", [[], [(doc_id, 1) for doc_id in range(20)]])
def test_classifier_rejects_nothing_without_labels_for_both_classes(corpus, given):
    model = quality.train(corpus, labels(given), make_junk_filter())
    assert values(
        quality.score(documents(["text", None]), model), "doc_id", "keep"
    ) == [(0, True), (1, False)]


def test_held_out_accuracy_and_calibration(spark, data_root):
    docs, labels_df = (
        queries.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    reject_conditions = {"low_quality": col("quality") == 0, "toxic": col("toxic") == 1}
    model = quality.train(
        docs,
        labels_df.where("doc_id % 4 != 0"),
        reject_conditions,
        CoTrainingConfig(max_labelled=2500),
    )
    held_out = (
        quality.score(docs, model)
        .join(labels_df.where("doc_id % 4 = 0"), "doc_id")
        .toPandas()
    )
    is_clean = (held_out.quality == 1) & (held_out.toxic == 0)
    assert held_out.keep[is_clean].mean() > 0.98
    assert held_out.keep[held_out.quality == 0].mean() < 0.05
    assert held_out.keep[held_out.toxic == 1].mean() < 0.2
    assert np.mean((held_out.score - is_clean) ** 2) < 0.03


@pytest.mark.parametrize("share, exact", [(0.05, True), (1 / 3, True), (1 / 3, False)])
def test_toxicity_recall_is_robust_to_labelled_duplicates(
    spark, data_root, share, exact
):
    docs, labels_df = (
        queries.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    train_labels = labels_df.where("doc_id % 4 != 0")
    duplicate_ids = spark.range(
        round(train_labels.count() * share / (1 - share))
    ).select((col("id") + 10**6).alias("doc_id"))
    duplicate_docs, duplicate_labels = (
        duplicate_ids.crossJoin(df.where("doc_id = 8009").drop("doc_id"))
        for df in (docs, labels_df)
    )
    assert set(values(duplicate_labels, "toxic")) == {1}
    if not exact:
        duplicate_docs = duplicate_docs.withColumn(
            "text", concat_ws(" ", "text", "doc_id")
        )
    model = quality.train(
        docs.unionByName(duplicate_docs),
        train_labels.unionByName(duplicate_labels),
        {"toxic": col("toxic") == 1},
    )
    held_out = (
        quality.score(docs, model)
        .join(labels_df.where("doc_id % 4 = 0"), "doc_id")
        .toPandas()
    )
    is_detected = ~held_out.keep[held_out.toxic == 1]
    assert is_detected.mean() > 0.85, f"{is_detected.sum()} of {len(is_detected)}"
    assert held_out.keep[held_out.toxic == 0].mean() > 0.98


def test_learns_all_predictive_words_in_large_vocabulary(spark):
    """Each junk document contains one of 300 synthetic words, and each word appears in 12 labelled documents."""
    docs = documents(
        [
            f"plain text {doc_id // 4 % 300 if doc_id % 4 == 0 else 999:03d}x {doc_id:05d}"
            for doc_id in range(15_600)
        ]
    )
    model = quality.train(
        docs,
        labels([(doc_id, int(doc_id % 4 == 0)) for doc_id in range(14_400)]),
        make_junk_filter(),
    )
    assert len(model.regressions[0, 0].features) > 300
    filtered_df = quality.filter_by_quality(docs.where("doc_id >= 14400"), model)
    assert values(filtered_df, "doc_id") == [
        doc_id for doc_id in range(14_400, 15_600) if doc_id % 4
    ]
