"""Check the exact corpus queries against their DuckDB SQL equivalents."""

import duckdb
import pytest

from duebook.llm import queries, sql
from tests.support import values


@pytest.mark.parametrize(
    "name", ["nearest_vectors", "deduplicated_substrings", "near_duplicate_classes"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.execute(getattr(sql, name.upper()))
    result = getattr(queries, name)(spark, data_dir)
    assert result.columns == [column[0] for column in expected.description]
    assert values(result) == sorted(expected.fetchall())
