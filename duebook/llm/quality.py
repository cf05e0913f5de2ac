"""A quality classifier co-trained on two views of each document: text content and page metadata.

Each view has a separate logistic regression for every labelled fault. In each step, both views score a new subset of
the unlabelled documents, and each view's most confident predictions become pseudo-labels for the other; across all
steps, every unlabelled document is considered once. One fifth of the labelled documents is held out from training and
used to calibrate each view, and then the weights that blend the two.

Examples stay in DataFrames, and Spark selects every feature that passes a G-test. Each regression is then fitted in
its own task on the bounded sample; only coefficients and the logits of the calibration sample are collected.
Feature selection is repeated after each step, so a view can learn a word that appears in no labelled document. A group
of duplicates counts as a single example.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_distinct,
    greatest,
    lit,
    log,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from duebook.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary,
    lengths_to_offsets,
    find_sorted_indices,
)
from duebook.llm.jaccard_join import jaccard_join
from duebook.llm.logistic import SparseBinaryMatrix, fit_logistic, sigmoid
from duebook.llm.quality_features import VIEWS, Features, distinct
from duebook.llm.tasks import (
    Columns,
    computed_column,
    map_groups,
    map_partitions,
    map_slices,
)
from duebook.operators.ranking import first_per_key
from duebook.sources.scratch import materialize, materialized

_CALIBRATION_INTERVAL = 5
# Minimum G statistic to select a feature for a fault; about one feature in 15,000 reaches it by chance.
_MIN_G_STATISTIC = 16.0

# The (fault index, view index) pair that identifies one regression.
LearnerKey = tuple[int, int]


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. At most ``max_labelled`` distinct labelled texts are used, sampled by id hash.

    In each of the ``steps``, a view emits up to ``growth`` times as many pseudo-labels as there are labelled documents,
    per fault and class. Each needs a calibrated probability of at least ``confidence`` and is weighted by
    ``pseudo_weight`` relative to a labelled example.
    """

    metadata: Sequence[str] = ("source", "lang")
    max_labelled: int = 20_000
    steps: int = 3
    growth: float = 0.02
    confidence: float = 0.97
    pseudo_weight: float = 0.3


def _extract_view_features(batch: pa.RecordBatch, view: int) -> Features:
    return distinct(*map(np.concatenate, zip(*list(VIEWS.values())[view](batch))))


@dataclass(frozen=True)
class Regression:
    """A logistic regression with one coefficient per entry of the sorted ``features`` array."""

    features: np.ndarray
    coefficients: np.ndarray
    intercept: float

    def logits(self, doc_features: Features, n_docs: int) -> np.ndarray:
        rows = doc_features[0]
        indices = find_sorted_indices(self.features, doc_features[1])
        return (
            np.bincount(
                rows[indices >= 0], self.coefficients[indices[indices >= 0]], n_docs
            )
            + self.intercept
        )

    def on(self, features: np.ndarray) -> "Regression":
        """Reindex this regression to ``features``, giving new features a zero coefficient."""
        return Regression(
            features,
            np.append(self.coefficients, 0)[
                find_sorted_indices(self.features, features)
            ],
            self.intercept,
        )


_UNTRAINED = Regression(np.empty(0, np.int64), np.empty(0), 0.0)


@dataclass(frozen=True)
class QualityModel:
    """Calibrated ``regressions[fault, view]``, with logits combined by the weights and intercept in ``blend[fault]``.

    ``taught`` counts the pseudo-labels that each view has received from the other.
    """

    faults: list[str]
    metadata: Sequence[str]
    regressions: Mapping[LearnerKey, Regression]
    blend: np.ndarray
    taught: Mapping[str, int]

    def view_logits(self, batch: pa.RecordBatch) -> np.ndarray:
        logits = np.zeros((len(batch), len(self.faults), len(VIEWS)))
        for view in range(len(VIEWS)):
            doc_features = _extract_view_features(batch, view)
            for fault in range(len(self.faults)):
                logits[:, fault, view] = self.regressions[fault, view].logits(
                    doc_features, len(batch)
                )
        return logits

    def judge(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Predict the probability of each fault, followed by the probability of no fault, per view and blended."""
        logits = self.view_logits(batch)
        fault_probs = sigmoid(
            (logits * self.blend[:, :-1]).sum(axis=2) + self.blend[:, -1]
        )
        has_text = (
            pc.match_substring_regex(batch["text"], r"[^\s\v]")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        clean_probs = (
            np.column_stack(
                [sigmoid(-logits).prod(axis=1), (1 - fault_probs).prod(axis=1)]
            )
            * has_text[:, None]
        )
        return list(np.hstack([fault_probs, clean_probs]).round(6).T)


def _input_columns(metadata_cols: Sequence[str]) -> dict[str, Column]:
    fields = [col(name).cast("string").alias(name) for name in metadata_cols] or [
        lit("").alias("none")
    ]
    return {"text": col("text").cast("string"), "metadata": struct(*fields)}


def _select_model_inputs(docs_df: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    return docs_df.select(
        col("doc_id").cast("long"),
        *(value.alias(name) for name, value in _input_columns(metadata_cols).items()),
    )


def _target_matrix(batch: pa.RecordBatch | pa.Table, n_faults: int) -> np.ndarray:
    return (
        pc.list_flatten(batch["targets"])
        .to_numpy(zero_copy_only=False)
        .reshape(len(batch), n_faults)
    )


def _g_statistic(
    positives: Column,
    negatives: Column,
    total_positives: Column,
    total_negatives: Column,
) -> Column:
    """Compute a feature's G statistic from its positive and negative document counts and the class totals."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * log(greatest(count, lit(1))) for count in counts)

    total = total_positives + total_negatives
    doc_freq = positives + negatives
    cell_terms = sum_xlogx(
        positives,
        negatives,
        total_positives - positives,
        total_negatives - negatives,
        total,
    )
    return F.round(
        2
        * (
            cell_terms
            - sum_xlogx(doc_freq, total - doc_freq, total_positives, total_negatives)
        ),
        6,
    )


def _count_features(examples_df: DataFrame, n_faults: int) -> DataFrame:
    """Count the positive and negative examples of each fault per ``view`` and ``feature``.

    An example applies to the view in ``pupil``, or to both if that is null. Rows with a null feature hold class totals.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for view in range(len(VIEWS)):
                view_batch = batch.filter(
                    pc.equal(batch["pupil"], view).fill_null(True)
                )
                rows, features = _extract_view_features(view_batch, view)
                features, indices = np.unique(features, return_inverse=True)
                class_masks = [
                    column == target
                    for column in _target_matrix(view_batch, n_faults).T
                    for target in (1, 0)
                ]
                yield np.full(len(features), view), features, *(
                    np.bincount(indices, mask[rows]) for mask in class_masks
                )
                yield [view], [None], *([mask.sum()] for mask in class_masks)

    count_cols = [
        f"{target}_{fault}"
        for fault in range(n_faults)
        for target in ("faulty", "sound")
    ]
    schema = ", ".join(
        ["view int", "feature long", *(f"{name} int" for name in count_cols)]
    )
    return _sum_feature_counts(map_partitions(examples_df, count_partition, schema))


def _sum_feature_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("view", "feature").agg(
        *(F.sum(name).alias(name) for name in counts_df.columns[2:])
    )


def _select_features(
    counts_df: DataFrame,
    learner: LearnerKey,
    total_positives: int,
    total_negatives: int,
) -> np.ndarray:
    fault, view = learner
    g_statistic = _g_statistic(
        col(f"faulty_{fault}"),
        col(f"sound_{fault}"),
        lit(total_positives),
        lit(total_negatives),
    )
    significant_df = counts_df.filter(
        (col("view") == view) & (g_statistic >= _MIN_G_STATISTIC)
    )
    return np.sort(significant_df.select("feature").toArrow()["feature"].to_numpy())


def _pack_examples(
    examples_df: DataFrame,
    selected_features: Mapping[LearnerKey, np.ndarray],
    n_faults: int,
) -> DataFrame:
    """Pack examples into arrays per ``fault`` and ``view``, with their selected feature indices in ``columns``."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            features_by_view = {
                view: _extract_view_features(batch, view)
                for view in {view for _, view in selected_features}
            }
            for (fault, view), features in selected_features.items():
                labels = _target_matrix(batch, n_faults)[:, fault]
                indices = find_sorted_indices(features, features_by_view[view][1])
                packed_coords = np.sort(
                    (features_by_view[view][0] << 32 | indices)[indices >= 0]
                )
                columns = to_binary_array(
                    packed_coords.astype("<i4"),
                    lengths_to_offsets(
                        np.bincount(packed_coords >> 32, minlength=len(batch))
                    ),
                )
                learner_rows = np.flatnonzero(
                    ~np.isnan(labels)
                    & (batch["pupil"].fill_null(view).to_numpy() == view)
                )
                arrays = (
                    batch["page"],
                    pa.array(labels),
                    batch["weight"],
                    columns.cast(pa.binary()),
                )
                yield [fault], [view], *(
                    to_list_array(values.take(learner_rows), [0, len(learner_rows)])
                    for values in arrays
                )

    schema = "fault int, view int, page array<long>, label array<double>, weight array<double>, columns array<binary>"
    return map_partitions(
        examples_df.withColumn("page", xxhash64(*examples_df.columns)),
        pack_partition,
        schema,
    )


def _fit_regressions(
    examples_df: DataFrame, warm_starts: Mapping[LearnerKey, Regression], n_faults: int
) -> dict[LearnerKey, Regression]:
    """Fit each regression in its own task, using the features and initial coefficients in ``warm_starts``."""

    def fit_group(group: pa.Table) -> Columns:
        fault = group["fault"][0].as_py()
        view = group["view"][0].as_py()
        rows = pa.table(
            {name: pc.list_flatten(group[name]) for name in group.column_names[2:]}
        ).sort_by("page")
        (columns, offsets), warm_start = (
            from_binary(rows["columns"], "<i4"),
            warm_starts[fault, view],
        )
        feature_matrix = SparseBinaryMatrix(
            columns, np.diff(offsets), len(warm_start.features)
        )
        labels = rows["label"].to_numpy()
        weights = rows["weight"].to_numpy()
        return (
            [fault],
            [view],
            [
                fit_logistic(
                    feature_matrix,
                    labels,
                    np.append(warm_start.coefficients, warm_start.intercept),
                    weights,
                )
            ],
        )

    packed_df = _pack_examples(
        examples_df,
        {learner: warm_start.features for learner, warm_start in warm_starts.items()},
        n_faults,
    )
    partitioned_df = packed_df.repartition(8 * len(warm_starts), "fault", "view")
    results = map_groups(
        partitioned_df,
        ["fault", "view"],
        fit_group,
        "fault int, view int, fitted array<double>",
    ).collect()
    return {
        (fault, view): Regression(
            warm_starts[fault, view].features, np.array(params[:-1]), params[-1]
        )
        for fault, view, params in results
    }


def calibrate(
    logits: np.ndarray, labels: np.ndarray, expected: Sequence[float]
) -> np.ndarray:
    """Fit a slope per logit column and an intercept, which stay close to ``expected`` when labels are scarce."""
    logit_matrix = logits.reshape(len(labels), len(expected) - 1)
    return fit_logistic(
        logit_matrix, labels, start=np.array(expected), expected=np.array(expected)
    )


def _calibrate_model(model: QualityModel, holdout_df: DataFrame) -> QualityModel:
    def predict_logits(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc_id"],
            batch["targets"],
            model.view_logits(batch).reshape(len(batch), -1).tolist(),
        )

    schema = "doc_id long, targets array<double>, logits array<double>"
    predictions = (
        map_slices(holdout_df, predict_logits, schema).toArrow().sort_by("doc_id")
    )
    logits = (
        pc.list_flatten(predictions["logits"])
        .to_numpy()
        .reshape(len(predictions), len(model.faults), len(VIEWS))
        .copy()
    )
    labels_by_fault = _target_matrix(predictions, len(model.faults)).T
    regressions = {}
    for (fault, view), uncalibrated in model.regressions.items():
        slope, shift = calibrate(
            logits[:, fault, view], labels_by_fault[fault], expected=[1.0, 0.0]
        )
        regressions[fault, view] = Regression(
            uncalibrated.features,
            slope * uncalibrated.coefficients,
            slope * uncalibrated.intercept + shift,
        )
        logits[:, fault, view] = slope * logits[:, fault, view] + shift
    blend = [
        calibrate(logits[:, fault], labels, expected=[0.8, 0.2, 0.0])
        for fault, labels in enumerate(labels_by_fault)
    ]
    return replace(model, regressions=regressions, blend=np.array(blend))


class _TrainingState:
    """Accumulated examples and the regressions fitted to them. ``exit_stack`` owns the materialized feature counts."""

    def __init__(
        self, labelled_df: DataFrame, n_faults: int, exit_stack: ExitStack
    ) -> None:
        self._faults, self._stored = n_faults, exit_stack
        self._examples = labelled_df.selectExpr(
            "text", "metadata", "targets", "int(NULL) AS pupil", "1D AS weight"
        )
        self._counts = exit_stack.enter_context(
            materialized(_count_features(self._examples, n_faults))
        )
        self._fitted_to: dict[LearnerKey, tuple[int, int]] = {}
        self._regressions: dict[LearnerKey, Regression] = {}

    def add(self, examples_df: DataFrame) -> None:
        self._examples = self._examples.unionByName(examples_df)
        with self._stored.pop_all():
            counts_df = _sum_feature_counts(
                self._counts.union(_count_features(examples_df, self._faults))
            )
            self._counts = self._stored.enter_context(materialized(counts_df))

    def learn(self) -> dict[LearnerKey, Regression]:
        """Reselect features and refit every learner that has received new examples."""
        class_counts = {
            (fault, row.view): (row[f"faulty_{fault}"], row[f"sound_{fault}"])
            for row in self._counts.filter("feature IS NULL").collect()
            for fault in range(self._faults)
        }
        warm_starts = {
            learner: self._regressions.get(learner, _UNTRAINED).on(
                _select_features(self._counts, learner, *counts)
            )
            for learner, counts in class_counts.items() - self._fitted_to.items()
        }
        if warm_starts:
            self._regressions = self._regressions | _fit_regressions(
                self._examples, warm_starts, self._faults
            )
        self._fitted_to = class_counts
        return self._regressions


def _generate_pseudo_labels(
    pool_df: DataFrame, model: QualityModel, config: CoTrainingConfig, quota: int
) -> DataFrame:
    """Use each view's most confident prediction per fault, class and hash bucket as a pseudo-label for the other view.

    There are ``quota`` buckets. Duplicate texts share a bucket, and ties go to the page with the highest hash.
    """

    def select_candidates(batch: pa.RecordBatch) -> Columns:
        logits = model.view_logits(batch)
        rows, faults, views = np.nonzero(sigmoid(np.abs(logits)) >= config.confidence)
        confident_logits = logits[rows, faults, views]
        return (
            faults,
            1 - views,
            confident_logits > 0,
            batch["lot"].take(rows),
            np.abs(confident_logits).round(3),
            batch["page"].take(rows),
        )

    pages_df = pool_df.select(
        "text", "metadata", xxhash64("text", "metadata").alias("page")
    )
    schema = "fault int, pupil int, faulty boolean, lot int, margin double, page long"
    candidates_df = map_slices(
        pages_df.withColumn("lot", pmod(F.hash("text"), lit(quota))),
        select_candidates,
        schema,
    )
    best_page = F.max(struct("margin", "page"))["page"].alias("page")
    selected_df = broadcast(
        materialize(
            candidates_df.groupBy("fault", "pupil", "faulty", "lot").agg(best_page)
        )
    )
    selected_pages_df = (
        pages_df.join(selected_df, "page", "left_semi")
        .dropDuplicates(["page"])
        .join(selected_df, "page")
    )
    targets_sql = f"transform(sequence(0, {len(model.faults) - 1}), each -> IF(each = fault, double(faulty), NULL))"
    return selected_pages_df.selectExpr(
        "text",
        "metadata",
        f"{targets_sql} AS targets",
        "pupil",
        f"{config.pseudo_weight}D weight",
    )


@contextmanager
def _sample_labelled_docs(
    pages: DataFrame, rated: DataFrame, size: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield one page per exact or near-duplicate group and ``targets``, and the pages with no sampled id or text."""
    digest = xxhash64("text")
    labelled_df = pages.select("doc_id", digest.alias("digest")).join(rated, "doc_id")
    per_id_df = labelled_df.groupBy("doc_id", "targets").agg(
        F.min("digest").alias("digest")
    )
    per_text_df = per_id_df.groupBy("digest", "targets").agg(
        F.min("doc_id").alias("doc_id")
    )
    with ExitStack() as exit_stack:
        sampled_keys_df = exit_stack.enter_context(
            materialized(per_text_df.orderBy(xxhash64("doc_id"), "doc_id").limit(size))
        )
        matched_df = (
            pages.join(broadcast(sampled_keys_df), "doc_id")
            .filter(digest == col("digest"))
            .drop("digest")
        )
        texts_df = exit_stack.enter_context(
            materialized(first_per_key(matched_df, ["doc_id"], ["metadata"]))
        )
        clustered_df = texts_df.select("doc_id", "targets").join(
            jaccard_join(texts_df).classes, "doc_id"
        )
        canonical_ids_df = (
            clustered_df.groupBy("component_id", "targets")
            .agg(F.min("doc_id").alias("doc_id"))
            .select("doc_id")
        )
        sample_df = texts_df.join(
            broadcast(exit_stack.enter_context(materialized(canonical_ids_df))),
            "doc_id",
            "left_semi",
        )
        remaining_df = pages.join(
            broadcast(sampled_keys_df.select("doc_id")), "doc_id", "left_anti"
        )
        yield sample_df, remaining_df.join(
            broadcast(sampled_keys_df.select("digest")),
            digest == col("digest"),
            "left_anti",
        )


def train(
    docs_df: DataFrame,
    labels_df: DataFrame,
    faults: Mapping[str, Column],
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Co-train on ``docs_df``. ``faults`` maps each name to a predicate on ``labels_df``, where null means unknown.

    Conflicting labels for a ``doc_id`` resolve to positive. Labels without a matching document are ignored. Duplicate
    rows count as one example, as do exact and near duplicates with the same labels. A fault without both positive and
    negative examples cannot be learned and is never predicted; with no labels, every non-blank document scores as clean.
    """
    pages_df = _select_model_inputs(docs_df, config.metadata).filter(
        col("text").rlike(r"\S")
    )
    targets = array(*(F.max(predicate.cast("double")) for predicate in faults.values()))
    targets_df = (
        labels_df.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(targets.alias("targets"))
    )
    with _sample_labelled_docs(pages_df, targets_df, config.max_labelled) as (
        sample_df,
        unlabelled_df,
    ), ExitStack() as exit_stack:
        sample_df = sample_df.withColumn(
            "calibrates", F.hash("doc_id") % _CALIBRATION_INTERVAL == 0
        )
        labels_by_fault = (
            sample_df.filter("NOT calibrates")
            .select(posexplode("targets"))
            .groupBy("pos")
        )
        trainable_faults_df = (
            labels_by_fault.agg(F.count("*"), count_distinct("col").alias("kinds"))
            .filter("kinds = 2")
            .drop("kinds")
        )
        example_counts = dict(sorted(trainable_faults_df.collect()))
        fault_names = [list(faults)[index] for index in example_counts]
        pseudo_label_counts = dict.fromkeys(VIEWS, 0)
        untrained_model = QualityModel(
            fault_names,
            config.metadata,
            {},
            np.empty((0, len(VIEWS) + 1)),
            pseudo_label_counts,
        )
        if not fault_names:
            return untrained_model
        sample_df = sample_df.withColumn(
            "targets", array(*(col("targets")[index] for index in example_counts))
        )
        state = _TrainingState(
            sample_df.filter("NOT calibrates"), len(fault_names), exit_stack
        )

        def fit_and_calibrate() -> QualityModel:
            return _calibrate_model(
                replace(untrained_model, regressions=state.learn()),
                sample_df.filter("calibrates"),
            )

        quota = max(round(config.growth * max(example_counts.values())), 1)
        for step in range(config.steps):
            pool_df = unlabelled_df.filter(
                pmod(xxhash64("doc_id"), lit(config.steps)) == step
            )
            pseudo_labels_df = materialize(
                _generate_pseudo_labels(pool_df, fit_and_calibrate(), config, quota)
            )
            state.add(pseudo_labels_df)
            for target_view, count in (
                pseudo_labels_df.groupBy("pupil").count().collect()
            ):
                pseudo_label_counts[list(VIEWS)[target_view]] += count
        return fit_and_calibrate()


def score(docs_df: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Return ``doc_id``, ``p_<fault>`` for each learned fault, the no-fault probability ``score``, and ``keep``.

    ``content_score`` and ``metadata_score`` are the no-fault probabilities per view. Texts are scored in full, without
    a shuffle; null or blank text scores 0, and ``threshold`` is inclusive. Null metadata is treated as a regular
    value. Null ids and duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    score_cols = [
        *(f"p_{fault}" for fault in model.faults),
        *(f"{view}_score" for view in VIEWS),
        "score",
    ]
    schema = ", ".join(["doc_id long", *(f"`{name}` double" for name in score_cols)])
    scored_df = map_slices(
        _select_model_inputs(docs_df, model.metadata),
        lambda batch: [batch["doc_id"], *model.judge(batch)],
        schema,
    )
    return scored_df.withColumn("keep", col("score") >= threshold)


def filter_by_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score`` flags as ``keep``, preserving all input columns."""

    def is_clean(batch: pa.RecordBatch) -> pa.Array:
        return pa.array(model.judge(batch)[-1] >= threshold)

    return docs_df.filter(
        computed_column(
            docs_df.sparkSession, is_clean, "boolean", **_input_columns(model.metadata)
        )
    )
