import re
from datetime import date

import pytest

from duebook.archive import dumps, history
from duebook.archive.snapshots import Snapshots
from duebook.plans.status import find_obsolete_folders
from duebook.schemas import ITEM_MASTER, SETTLEMENT_MASTER
from duebook.sources.files import Location
from tests.support import TODAY, assert_same_rows, make_df, make_item, items, values

HEADER = "CMPCODE|CUSTID|DOCTYPE|DOCCURR|PAYDATE|LASTMOD|PAYVAL_DOC|DOCNUM|MATCHREF"
LINE = "C165|012345|JOURNAL|-|2016-06-30 00:00:00|-|-0.5|9|7"


def write_dump_file(folder, name, *lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(
        "".join(f"{text}\r\n" for text in (HEADER, *lines)).encode()
    )
    return str(folder)


def test_item_dump_round_trips_except_for_unrepresentable_values(workspace, tmp_path):
    expected_item = make_item(
        1,
        "007",
        docdesc=' "é\\ ',
        openval_doc="-0.01",
        lastmod="2016-06-27 06:00:00.123",
    )
    items_df = items(
        {
            **expected_item,
            "lastmod": "2016-06-27 06:00:00.123999",
            "custref": "-",
            "extref5": "",
        },
        make_item(2, docdesc="a|b"),
        make_item(3, "-"),
    )
    path = str(tmp_path / "dump")
    rejected_df = dumps.write_dump(items_df, dumps.ITEM_DUMP, path)
    assert values(rejected_df, "docnum", "violations.column_name") == [
        (2, ["docdesc"]),
        (3, ["custid"]),
    ]
    dumps.restore_dump(workspace, dumps.ITEM_DUMP, path)
    assert_same_rows(workspace.master(ITEM_MASTER), items(expected_item))


# These dump lines are intentionally corrupted.
@pytest.mark.parametrize(
    ("bad_line", "message"),
    [
        (LINE, "occurs in 2 lines"),
        (LINE.replace("012345", "-"), "lacks a required value"),
        (LINE.replace("-0.5", "much"), "MALFORMED_RECORD"),
        (LINE.replace("06-30", "06-31"), "MALFORMED_RECORD"),
        (LINE + "0|extra", "MALFORMED_RECORD"),
    ],
)
def test_invalid_dump_leaves_master_unchanged(workspace, tmp_path, bad_line, message):
    path = write_dump_file(tmp_path / "dump", "one.txt", LINE)
    write_dump_file(tmp_path / "dump", "notes.log", "not a dump")
    dumps.restore_dump(workspace, dumps.SETTLEMENT_DUMP, path)

    write_dump_file(tmp_path / "dump", "two.txt", bad_line)
    with pytest.raises(Exception, match=message):
        dumps.restore_dump(workspace, dumps.SETTLEMENT_DUMP, path)
    assert values(
        workspace.master(SETTLEMENT_MASTER), "custid", "doccurr", "payval_doc"
    ) == [("012345", None, -0.5)]


# These dump files are intentionally corrupted.
@pytest.mark.parametrize("dump", dumps.DUMPS.values(), ids=list(dumps.DUMPS))
@pytest.mark.parametrize(
    ("spoil", "message"),
    [
        (lambda text: text.replace("12.5", "12,50"), "not an amount: 12,50"),
        (lambda text: text.replace("12.5", "1.005"), "not an amount: 1.005"),
        (lambda text: text.replace("12.5", "9" * 19), "not an amount"),
        (lambda text: text.partition("\n")[2], "header does not conform"),
        (
            lambda text: re.sub(r"^(\w+)\|(\w+)", r"\2|\1", text),
            "header does not conform",
        ),
    ],
)
def test_restore_rejects_invalid_amounts_and_headers(
    workspace, tmp_path, dump, spoil, message
):
    sample_item = make_item(1, matchref=7, payval_doc="12.50", creditlim="12.50")
    df = make_df(
        dump.master, [{name: sample_item.get(name) for name in dump.master.columns}]
    )
    workspace.replace_master(dump.master, df)
    dumps.write_dump(df, dump, str(tmp_path / "good"))
    (tmp_path / "bad.txt").write_text(
        spoil(max((file.read_text() for file in tmp_path.glob("good/part-*")), key=len))
    )
    with pytest.raises(Exception, match=message):
        dumps.restore_dump(workspace, dump, str(tmp_path / "bad.txt"))
    assert_same_rows(workspace.master(dump.master), df)


@pytest.mark.parametrize("name", ["missing", "empty"])
def test_restore_requires_dump_files(workspace, tmp_path, name):
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        dumps.restore_dump(workspace, dumps.CUSTOMER_DUMP, str(tmp_path / name))


def test_snapshot_rerun_replaces_only_its_day_and_restore_replaces_masters(
    spark, workspace
):
    snapshots = Snapshots.of(workspace)
    earlier_day = date(2016, 6, 24)
    snapshots.take(earlier_day, {"a": spark.range(1), "b": spark.range(0)})
    snapshots.take(TODAY, {"a": spark.range(2)})
    snapshots.take(TODAY, {"a": spark.range(3)})
    workspace.masters.write("b", spark.range(5))

    with pytest.raises(FileNotFoundError):
        snapshots.restore(date(2016, 6, 25), workspace.masters)
    assert workspace.masters.read("b").count() == 5

    snapshots.restore(earlier_day, workspace.masters)
    assert {name: values(df) for name, df in workspace.masters.read_all().items()} == {
        "a": [0],
        "b": [],
    }
    assert values(snapshots.read(TODAY)["a"]) == [0, 1, 2]


def test_prune_deletes_only_current_run_snapshots_and_lists_others_as_obsolete(
    spark, workspace
):
    prior_run_day = date(2016, 5, 1)
    current_run_day = date(2016, 5, 30)
    retained_day = date(2016, 5, 31)
    Snapshots.of(workspace).take(prior_run_day, {"a": spark.range(1)})
    snapshots = Snapshots.of(workspace)
    for day in (current_run_day, retained_day):
        snapshots.take(day, {"a": spark.range(1)})

    snapshots.prune(TODAY)
    snapshots.prune(TODAY)
    assert snapshots.days() == [retained_day]
    assert [folder.name for folder in snapshots.root.children()] == [
        str(prior_run_day),
        str(retained_day),
    ]
    assert [folder.name for folder in snapshots.obsolete()] == [str(prior_run_day)]


def test_restore_is_atomic_when_one_table_fails(spark, workspace, tmp_path):
    snapshots = Snapshots.of(workspace)
    snapshots.take(TODAY, {"a": spark.range(1), "b": spark.range(1)})
    workspace.masters.write_all({"a": spark.range(2), "b": spark.range(2)})
    # Intentionally corrupt one table in the snapshot.
    (tmp_path / f"workspace/snapshots/{TODAY}/000001/b/part-9.parquet").write_text(
        "not Parquet"
    )
    with pytest.raises(Exception, match="part-9.parquet"):
        snapshots.restore(TODAY, workspace.masters)
    assert [df.count() for df in workspace.masters.read_all().values()] == [2, 2]


@pytest.mark.parametrize("markers_before_crash", [0, 1, 2])
def test_restore_is_atomic_on_crash_between_marker_writes(
    spark, workspace, monkeypatch, markers_before_crash
):
    snapshots = Snapshots.of(workspace)
    snapshots.take(TODAY, {"a": spark.range(1), "b": spark.range(1)})
    workspace.masters.write_all({"a": spark.range(2), "b": spark.range(2)})
    write_marker = Location.write_marker
    completed_writes = []

    def write_marker_or_crash(folder, *args):
        if len(completed_writes) == markers_before_crash:
            raise OSError("crash")
        completed_writes.append(write_marker(folder, *args))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Location, "write_marker", write_marker_or_crash)
        snapshots.restore(TODAY, workspace.masters)
    assert [df.count() for df in workspace.masters.read_all().values()] == [2, 2]

    snapshots.restore(TODAY, workspace.masters)
    assert [df.count() for df in workspace.masters.read_all().values()] == [1, 1]
    assert [folder.name for folder in workspace.masters.obsolete()] == [
        "000001",
        "000002",
    ] * 2


def test_history_distinguishes_updates_from_deletes_without_earlier_snapshots(
    workspace,
):
    rows_by_day = {
        date(2016, 1, 1): [make_item(1), make_item(2, docdesc="a"), make_item(3)],
        date(2016, 3, 1): [
            make_item(1, lastmod="2016-03-01"),
            make_item(2, docdesc="a "),
        ],
        date(2016, 5, 1): [make_item(1), make_item(2), make_item(3), make_item(4)],
    }
    snapshots = Snapshots.of(workspace)
    for day, rows in rows_by_day.items():
        snapshots.take(day, {ITEM_MASTER.name: items(*rows)})
        snapshots.prune(day)
        history.add_snapshot(workspace, day)
    rerun_history_df = history.add_snapshot(workspace, date(2016, 5, 1))
    assert values(
        rerun_history_df,
        "docnum",
        "version_no",
        "docdesc",
        "valid_from",
        "valid_to",
        "end_reason",
    ) == [
        (1, 1, None, "2016-01-01", None, None),
        (2, 1, "a", "2016-01-01", "2016-03-01", "changed"),
        (2, 2, "a ", "2016-03-01", "2016-05-01", "changed"),
        (2, 3, None, "2016-05-01", None, None),
        (3, 1, None, "2016-01-01", "2016-03-01", "removed"),
        (3, 2, None, "2016-05-01", None, None),
        (4, 1, None, "2016-05-01", None, None),
    ]
    with pytest.raises(ValueError, match="already reaches 2016-05-01"):
        history.add_snapshot(workspace, date(2016, 3, 1))

    closed_versions_df = workspace.spark.read.parquet(
        f"{workspace.root}/history/*/*/part={{changed,removed}}"
    )
    assert values(closed_versions_df, "docnum", "version_no") == [
        (2, 1),
        (2, 2),
        (3, 1),
    ]
    obsolete_partitions = [
        folder.path.split("_")[-1]
        for folder in find_obsolete_folders(workspace)
        if "/history/" in folder.path
    ]
    assert sorted(obsolete_partitions) == [
        "2016-01-01/part=open",
        "2016-03-01/part=open",
    ]
