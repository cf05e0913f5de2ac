from duebook.llm import queries
from duebook.llm.__main__ import main
from tests.support import assert_same_rows


def test_writes_query_result_to_output_directory(spark, small_data_dir, tmp_path):
    main(
        [
            "token_counts",
            "--tables",
            small_data_dir,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "counts")),
        queries.token_counts(spark, small_data_dir),
    )
