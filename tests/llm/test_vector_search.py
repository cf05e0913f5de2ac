import numpy as np
import pytest
from pyspark.sql.functions import col

from duebook.llm import vector_search
from duebook.llm.vector_search import (
    ApproximationFile,
    build_index,
    to_fixed_point,
    search,
)
from duebook.operators.ranking import top_per_key
from duebook.sources.scratch import materialize
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, values


def vectors(pairs):
    return with_conflicting_columns(make_df("vec_id long, vector array<long>", pairs))


def saturating_dot_product(left, right):
    return max(-(2**63), min(sum(a * b for a, b in zip(left, right)), 2**63 - 1))


def reference_top_k(pairs, queries, k):
    for query_id, query in sorted(queries):
        scored = sorted(
            (-saturating_dot_product(query, vector), vec_id)
            for vec_id, vector in pairs
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize(("spread", "bits"), [(2, 1), (200, 4), (2**28, 8), (2**31, 5)])
def test_search_is_exact_over_many_blocks(spark, spread, bits):
    matrix = np.random.default_rng(bits).integers(-spread, spread + 1, (600, 12))
    matrix[::3] = matrix[0]
    pairs = list(enumerate(matrix.tolist(), -50))
    neighbors_df = search(
        build_index(vectors(pairs), bits, block_values=1500),
        vectors(pairs[::20]),
        5,
        block_values=100,
    )
    assert values(neighbors_df) == list(reference_top_k(pairs, pairs[::20], 5))


def test_later_rounds_return_few_candidates_without_shuffling_blocks(
    spark, monkeypatch
):
    candidate_counts = []

    def spy_top_per_key(df, *args):
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
        candidate_counts.append(df.count())
        return top_per_key(df, *args)

    monkeypatch.setattr(vector_search, "top_per_key", spy_top_per_key)
    monkeypatch.setattr(vector_search, "_ROUND_GROWTH", 4)
    matrix = np.random.default_rng(0).integers(-50, 50, (1280, 8))
    matrix[::3] = matrix[0]
    pairs = list(enumerate(matrix.tolist()))
    neighbors_df = search(
        materialize(build_index(vectors(pairs), block_values=160)),
        vectors(pairs[::40]),
        5,
    )
    assert values(neighbors_df) == list(reference_top_k(pairs, pairs[::40], 5))
    assert (
        len(candidate_counts) == 3 and candidate_counts[-1] < 1.5 * candidate_counts[0]
    )


def test_search_reads_few_full_precision_vectors():
    class ReadCountingArray(np.ndarray):
        read = 0

        def __getitem__(self, indices):
            ReadCountingArray.read += len(indices)
            return np.asarray(self)[indices]

    matrix = np.random.default_rng(0).integers(-128, 128, (5000, 32), np.int32)
    index = ApproximationFile.build(np.arange(5000), matrix, 6)
    spy_index = ApproximationFile(
        index.vec_ids,
        index.cells,
        index.lows,
        index.highs,
        matrix.view(ReadCountingArray),
    )
    spy_index.search(np.arange(10), matrix[:10], 5)
    assert 0 < ReadCountingArray.read <= 10 * 50


def test_search_handles_edge_case_vectors(spark):
    valid_pairs = [
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, [0, -1, 7]),
        (7, [2**40, 1]),
        (8, [-(2**63), 5]),
    ]
    df = vectors([*valid_pairs, (5, None), (6, [1, None]), (None, [9, 9])])
    assert values(search(build_index(df), df, 9)) == list(
        reference_top_k(valid_pairs, dict(valid_pairs).items(), 9)
    )
    assert search(build_index(vectors([])), df, 3).count() == 0
    assert search(build_index(df), vectors([]), 3).count() == 0
    assert (
        search(
            build_index(vectors(valid_pairs[:1])), vectors(valid_pairs[:1]), 3
        ).count()
        == 0
    )


def test_fixed_point_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = make_df(
        "embedding array<float>",
        [([0.5, -0.001, float("nan"), float("-inf"), None, 3e38],)],
    )
    assert df.select(to_fixed_point(col("embedding"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        2**63 - 1,
    ]
