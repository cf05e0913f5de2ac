"""The built-in queries add their own columns, so they are also tested on edge-case and empty tables."""

import pytest

from duebook.llm.__main__ import QUERIES
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import checks_in_advance, make_df

QUERIES_BY_NAME = {query.__name__: query for query in QUERIES}


@pytest.fixture(scope="module")
def row_counts(request, spark, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    tables = {
        "documents": documents(EDGE_CASE_TEXTS),
        "labels": make_df(
            "doc_id long, quality int, toxic int",
            [(4, None, 1), (5, 0, None), (6, 1, 0), (7, 1, 0)],
        ),
        "benchmark": make_df(
            "item_id long, text string", [(0, None), (1, EDGE_CASE_TEXTS[7])]
        ),
        "embeddings": make_df(
            "vec_id long, embedding array<float>",
            [(0, [1.0]), (1, [2.0]), (2, [None]), (50, None)],
        ),
        "conversations": make_df(
            "conv_id long, turn long, role string, text string", [(0, None, None, None)]
        ),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(
            str(edge_case_dir / f"{name}.parquet")
        )
        df.limit(0).write.parquet(str(empty_dir / f"{name}.parquet"))

    def count_rows(name):
        return [
            len(QUERIES_BY_NAME[name](spark, str(input_dir)).collect())
            for input_dir in (edge_case_dir, empty_dir)
        ]

    with checks_in_advance(request, count_rows) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES_BY_NAME)
def test_query_handles_edge_cases_and_empty_input(row_counts, name):
    expected = {"benchmark_leaks": 1, "nearest_vectors": 1, "shared_prefixes": 2}.get(
        name, len(EDGE_CASE_TEXTS)
    )
    assert row_counts[name].result() == [expected, 0]
