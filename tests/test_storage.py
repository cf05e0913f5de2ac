from contextlib import ExitStack
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import expr, left, lit, spark_partition_id

from duebook import schemas
from duebook.catalog import discover_queries
from duebook.customers.extracts import ledger_customers, overlay_customers
from duebook.customers.overlay_file import load_overlay_file
from duebook.session import default_settings
from duebook.sources.delimited import (
    MALFORMED_RECORD,
    Dialect,
    breaks_layout,
    read_delimited,
    write_delimited,
)
from duebook.sources.files import Location, OwnedFolder
from duebook.sources.scratch import materialize, materialized, get_shared_folder
from duebook.sources.store import TableStore
from duebook.sources.tables import ParquetSources
from tests.support import assert_same_rows, make_df, values

pytestmark = pytest.mark.usefixtures("spark")

# Synthetic edge-case strings.
EDGE_CASE_VALUES = [
    '"',
    '""x',
    "a\\",
    '\\"',
    " pad ",
    "#hash",
    "007",
    "Ünï 𝔠ode",
    "\x00nul",
    "'",
    "TEXT",
]
VALUES_WITH_DELIMITERS = ["a|b", "a\nb", "a\r\nb", "a\rb", "a\r\n\r\nb", '"|"']


def test_table_can_be_overwritten_from_itself(spark, folder):
    store = TableStore(folder)
    store.write("t", spark.range(3))
    store.write("t", store.read("t").filter("id > 0"))
    store.append("t", spark.range(7, 8))
    assert values(store.read("t")) == [1, 2, 7]
    assert [version.name for version in store.obsolete()] == ["000001", "000002"]


def test_failed_write_leaves_table_unchanged(spark, folder):
    store = TableStore(folder)
    store.write("t", spark.range(2))
    with pytest.raises(Exception, match="lost midway"):
        store.write(
            "t",
            spark.range(100).withColumn(
                "id", expr("IF(id < 99, id, raise_error('lost midway'))")
            ),
        )
    assert values(store.read("t")) == [0, 1]
    assert values(store.write("t", spark.range(1))) == values(store.read("t")) == [0]


def test_labelled_store_writes_each_table_once(spark, folder):
    step_store = TableStore(folder, label="step_one")
    step_store.write("t", spark.range(1))
    assert (
        values(step_store.write("t", spark.range(5)))
        == values(TableStore(folder).read("t"))
        == [0]
    )


def test_seed_is_read_until_first_write_and_never_modified(spark, folder):
    seed_path = (folder / "seed").path
    spark.range(2).write.parquet(seed_path)
    store = TableStore(folder / "store", {"t": seed_path})
    assert values(store.read("t")) == [0, 1]
    store.write("t", spark.range(0))
    assert store.names() == ["t"]
    assert values(store.read("t")) == []
    assert values(spark.read.parquet(seed_path)) == [0, 1]
    with pytest.raises(FileNotFoundError):
        store.read("other")


def test_store_deletes_only_its_own_superseded_versions(spark, folder):
    TableStore(folder).write("t", spark.range(1))
    store = TableStore(folder)
    for row_count in (2, 3):
        store.write("t", spark.range(row_count))
    store.free_replaced()
    assert [version.name for version in store.versions("t").all()] == [
        "000001",
        "000003",
    ]


def test_note_columns_are_returned_by_write_but_not_by_read(spark, folder):
    store = TableStore(folder)
    assert values(
        store.write("t", spark.range(1).withColumn("why", lit("new")), notes=["why"])
    ) == [(0, "new")]
    assert store.read("t").columns == ["id"]


def test_quarantined_rows_are_retained_across_runs(spark, workspace):
    for run_index, rejected_df in enumerate([spark.range(2), spark.range(0)]):
        workspace.for_step(f"night{run_index}").quarantine.write("items", rejected_df)
    assert values(workspace.quarantine.read("items")) == [
        (0, "000001_night0"),
        (1, "000001_night0"),
    ]
    assert workspace.quarantine.obsolete() == []


@pytest.mark.parametrize(
    "name", ["report_customers", "apply_retention", "bi_extract", "clean_hierarchy"]
)
def test_missing_master_raises_outside_initial_load(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError, match="no table .*_master"):
        discover_queries()[name](spark, str(tmp_path))


def test_owned_folder_rejects_existing_path(folder):
    (folder / "theirs").make_folder()
    with pytest.raises(FileExistsError):
        OwnedFolder(folder, "theirs")


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(1)).inputFiles()
    )


def test_materialized_deletes_files_on_context_exit(spark):
    with materialized(spark.range(3)) as materialized_df:
        assert values(materialized_df) == [0, 1, 2]
    assert not any(
        Location(spark, path).exists() for path in materialized_df.inputFiles()
    )


def test_default_settings_apply_until_last_overlapping_context_exits(spark):
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(default_settings(spark, {"made.up.for.the.test": "on"}))
    first.close()
    assert spark.conf.get("made.up.for.the.test", None) == "on"
    second.close()
    assert spark.conf.get("made.up.for.the.test", None) is None


def test_shared_folder_must_be_configured_on_cluster():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def _read_part_files(path):
    return [file.read_bytes().decode() for file in sorted(Path(path).glob("part-*"))]


def test_write_delimited_produces_expected_bytes(tmp_path):
    schema = "name string, n bigint, amount decimal(20,2), day date, at timestamp_ntz"
    df = make_df(
        schema,
        [
            (' "é" ', 10**10, "1200.50", "2016-07-01", "2016-07-01 18:05:00.9"),
            (None,) * 5,
        ],
    )
    path = str(tmp_path / "out")
    write_delimited(
        df.coalesce(1), path, Dialect(cleaned=True, date_format="MM/dd/yyyy")
    )
    assert _read_part_files(path) == [
        'NAME|N|AMOUNT|DAY|AT\r\n"é"|10000000000|1200.5|07/01/2016|07/01/2016 18:05:00\r\n||||\r\n'
    ]


@pytest.mark.parametrize("kept", ["false", "id > 20", "true"])
def test_every_part_file_starts_with_header_even_without_rows(spark, tmp_path, kept):
    path = str(tmp_path / "out")
    write_delimited(spark.range(40, numPartitions=4).filter(kept), path, Dialect())
    contents = _read_part_files(path)
    assert contents
    assert all(text.startswith("ID\r\n") and text.count("ID") == 1 for text in contents)


@pytest.mark.parametrize(
    ("dialect", "texts"),
    [
        (Dialect(null="-"), EDGE_CASE_VALUES),
        (Dialect(quoted=True), EDGE_CASE_VALUES + VALUES_WITH_DELIMITERS),
    ],
)
def test_delimited_round_trip_preserves_text(spark, tmp_path, dialect, texts):
    df = make_df("text string, again string", [(text, text) for text in [*texts, None]])
    path = str(tmp_path / "out")
    write_delimited(df, path, dialect)
    assert_same_rows(read_delimited(spark, path, df.schema, dialect), df)


@pytest.mark.parametrize("line_end", [b"\n", b"\r\n"])
def test_quoted_file_supports_lf_and_crlf_line_endings(spark, tmp_path, line_end):
    (tmp_path / "in.txt").write_bytes(
        line_end.join([b"A|N", b'"x\r\ny\nz"|1', b"", b"w|2", b""])
    )
    df = read_delimited(
        spark,
        str(tmp_path),
        make_df("a string, n int", []).schema,
        Dialect(quoted=True),
    )
    assert values(df) == [("w", 2), ("x\r\ny\nz", 1)]


def test_quoted_file_with_multiline_values_is_split_across_partitions(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "512",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    df = make_df(
        "text string, n int",
        [
            (text, n)
            for text in [*EDGE_CASE_VALUES, *VALUES_WITH_DELIMITERS, None]
            for n in range(30)
        ],
    )
    write_delimited(df.coalesce(1), str(tmp_path / "out"), Dialect(quoted=True))
    result_df = read_delimited(
        spark, str(tmp_path / "out"), df.schema, Dialect(quoted=True)
    )
    assert result_df.select(spark_partition_id()).distinct().count() > 3
    assert_same_rows(result_df, df)


def test_malformed_overlay_number_is_quarantined_with_column_name(workspace, tmp_path):
    # Intentionally malformed test data.
    records = [
        {"custid": "A", "ttmrev": "1234,5"},
        {"custid": "B", "ttmrev": "-.500"},
        {"custid": "C", "terms": "x"},
    ]
    lines = [
        ";".join(record.get(name, "") for name in schemas.OVERLAY_EXTRACT.columns)
        for record in records
    ]
    (tmp_path / "in.txt").write_text("\n".join(["HEADER", *lines]))
    assert values(
        load_overlay_file(workspace, str(tmp_path / "in.txt")), "custid", "ttmrev"
    ) == [("B", -0.5)]
    violations = values(
        workspace.quarantine.read("overlay_file"),
        left(MALFORMED_RECORD, lit(1)),
        "violations.column_name",
    )
    assert violations == [("A", ["ttmrev"]), ("C", ["terms"])]


def test_breaks_layout_ignores_line_breaks_removed_by_cleaning():
    df = make_df(
        "text string",
        [(text,) for text in [*VALUES_WITH_DELIMITERS, "end\r\n", "plain", None]],
    )
    assert values(df.filter(~breaks_layout(df, Dialect(cleaned=True)))) == [
        None,
        "end\r\n",
        "plain",
    ]
    assert values(df.filter(~breaks_layout(df, Dialect()))) == [None, "plain"]


def test_malformed_records_raise_unless_kept_as_raw_text(spark, tmp_path):
    # Intentionally malformed test data.
    (tmp_path / "in.txt").write_bytes(b"A|N\r\nx|1\r\n\r\ny|one\r\nz\r\n")
    schema = make_df("a string, n int", []).schema
    permissive_df = read_delimited(
        spark, str(tmp_path), schema, Dialect(), keep_malformed=True
    )
    assert [row[MALFORMED_RECORD] for row in permissive_df.collect()] == [
        None,
        "y|one",
        "z",
    ]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_delimited(spark, str(tmp_path), schema, Dialect()).collect()


def test_sql_binds_parameters_as_values(spark, small_data_dir):
    sources = ParquetSources(spark, small_data_dir)
    query = "SELECT code FROM {ledger_companies} WHERE code = :code"
    assert values(sources.sql(query, {"code": "C165"})) == ["C165"]
    assert values(sources.sql(query, {"code": "' OR ''='"})) == []
