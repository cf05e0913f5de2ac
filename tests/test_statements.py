from datetime import date, datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, month, year

from duebook.functions.dates import DayWindow
from duebook.rules import OPEN
from duebook.schemas import STATEMENT_FILES, STATEMENT_MASTER
from duebook.sources.files import Location, _described
from duebook.statements import audits, jobs, selection
from duebook.statements.files import LandingFolder, StatementArchive
from duebook.statements.records import (
    extract_whole_file_details,
    deduplicate_transactions,
    read_details,
)
from tests.support import (
    RUN_TIME,
    TODAY,
    assert_same_rows,
    detail_line,
    make_df,
    make_head,
    header_line,
    write_landing_files,
    ledger,
    line,
    statement_file,
    values,
)

pytestmark = pytest.mark.usefixtures("spark")

HISTORY_START = datetime(2016, 1, 1, 6)

# Synthetic statement files, some intentionally malformed.
EDGE_CASE_FILES = [
    statement_file("a/empty.txt", RUN_TIME),
    statement_file("a/headless.txt", RUN_TIME, detail_line("1")),
    statement_file(
        "a/ok.txt",
        RUN_TIME,
        "AK00 NOTICE",
        "",
        "\t " + header_line(),
        "  " + detail_line("000000007"),
        "",
    ),
    statement_file(
        "b c/two+é%20.txt",
        RUN_TIME,
        header_line(secid="1"),
        detail_line("8"),
        header_line(secid="2"),
    ),
    statement_file(
        "b c/deep/unreadable.txt",
        RUN_TIME,
        header_line("20160231"),
        detail_line("9"),
        "ak20",
    ),
    statement_file(
        "cut.txt",
        RUN_TIME,
        header_line(),
        "AK20 CUT\rAK20",
        detail_line("5"),
        detail_line("5"),
    ),
]


def archive(*files):
    return StatementArchive(make_df(STATEMENT_FILES, files))


def test_read_details_uses_last_header_and_preserves_line_numbers():
    assert values(
        read_details(archive(*EDGE_CASE_FILES).lines()),
        "file_path",
        "line_no",
        "secid",
        "xactid",
        "acctdate",
    ) == [
        ("a/ok.txt", 4, 123, "000000007", "2016-06-30 00:00:00"),
        ("b c/deep/unreadable.txt", 2, 123, "9", None),
        ("b c/two+é%20.txt", 2, 2, "8", "2016-06-30 00:00:00"),
        ("cut.txt", 2, 123, None, "2016-06-30 00:00:00"),
        ("cut.txt", 3, 123, "5", "2016-06-30 00:00:00"),
        ("cut.txt", 4, 123, "5", "2016-06-30 00:00:00"),
    ]


def test_landing_files_match_archive_when_split_across_partitions(folder, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    details = [
        detail_line(f"{number:09d}") if number % 7 else "" for number in range(600)
    ]
    large_file = statement_file(
        "large.txt",
        "2016-03-13 02:30",
        header_line(),
        *details,
        header_line(secid="9"),
        *details,
    )
    lines_df = write_landing_files(
        folder / "in box", large_file, *EDGE_CASE_FILES
    ).lines()
    assert (
        lines_df.filter("file_path = 'large.txt'").select("block").distinct().count()
        > 5
    )
    assert_same_rows(
        read_details(lines_df),
        read_details(archive(large_file, *EDGE_CASE_FILES).lines()),
    )


def test_landing_folder_includes_hidden_and_partition_like_paths(folder):
    paths = [
        "_old/lik840302.txt",
        "_old/.deep[1]/a.txt",
        "a/_b.txt",
        ".c",
        "_old/_d",
        "_e=1/f",
        "g/_h=2",
        "x/x",
    ]
    files = [
        statement_file(path, "2016-03-02 05:00", header_line(), detail_line("1"))
        for path in paths
    ]
    landing = write_landing_files(
        folder / "in{box}",
        *files,
        statement_file("unfinished.txt._COPYING_", RUN_TIME, header_line()),
    )
    assert values(landing.listing(), "file_path") == sorted(paths)
    assert_same_rows(
        read_details(landing.lines()), read_details(archive(*files).lines())
    )


def test_filtered_read_does_not_open_excluded_files(folder):
    invalid_gzip_file = statement_file(
        "a/old.gz", "2015-01-01", "reading this as gzip would fail"
    )
    landing = write_landing_files(
        folder, invalid_gzip_file, statement_file("a/lik840701.txt", RUN_TIME, "AK00")
    )
    assert values(landing.lines(selection.is_new(None, RUN_TIME, 6)), "line") == [
        "AK00"
    ]


def test_filtered_read_passes_only_matching_files_to_spark(folder, monkeypatch):
    monkeypatch.setattr("duebook.statements.files._FILES_AT_ONCE", 3)
    paths = [
        f"{sender}/lik8407{day:02d}.txt"
        for sender in ("a", "b/2016", "c")
        for day in range(1, 5)
    ]
    landing = write_landing_files(
        folder, *(statement_file(path, RUN_TIME, path) for path in paths)
    )
    lines_df = landing.lines(selection.file_name() == "lik840702.txt")
    assert sorted(lines_df.inputFiles()) == [
        f"file://{folder}/{path}" for path in paths[1::4]
    ]
    assert values(lines_df, "line") == paths[1::4]
    assert read_details(landing.lines(lit(False))).isEmpty()


def test_filtered_read_handles_hidden_paths_and_special_characters(folder):
    paths = [
        "_old/a.txt",
        "_old/.deep[1]/a*.txt",
        "a/_b.txt",
        "_e=1/f",
        "g/_h=2",
        "b c/two+é%20,{x}.txt",
    ]
    new_files = [
        statement_file(path, RUN_TIME, header_line(), detail_line("1"))
        for path in paths
    ]
    old_files = [
        statement_file(f"{path}.txt", "2015-01-01", header_line(), detail_line("2"))
        for path in paths
    ]
    lines_df = write_landing_files(folder / "in{box}", *new_files, *old_files).lines(
        year("modified_at") == 2016
    )
    assert_same_rows(read_details(lines_df), read_details(archive(*new_files).lines()))


def test_filtered_loads_ignore_large_hidden_backup(folder, workspace, monkeypatch):
    landing = write_landing_files(
        folder / "in",
        statement_file("a/lik840701.txt", RUN_TIME, header_line(), detail_line("1")),
    )
    with open(f"{landing.root}/a/_old_backup.zip", "wb") as backup:
        backup.truncate(300 * 2**20)
    monkeypatch.setattr(
        Location, "copy_file", lambda *_: pytest.fail("a file was copied")
    )
    date_range = date(2016, 6, 1), TODAY
    assert values(jobs.refresh_statements(landing, workspace, RUN_TIME), "xactid") == [
        "1"
    ]
    assert values(
        jobs.backfill_statements(landing, workspace, *date_range), "xactid"
    ) == ["1"]
    assert values(
        jobs.load_backfill(landing, workspace, *date_range, RUN_TIME), "xactid"
    ) == ["1"]
    with pytest.raises(ValueError, match="such as a/_old_backup.zip"):
        landing.lines()


def test_copy_limit_counts_only_selected_hidden_files(folder):
    write_landing_files(
        folder,
        statement_file("_new", RUN_TIME, "AK00"),
        statement_file("_old", "2015-01-01", "AK99" * 100),
    )
    lines_df = LandingFolder(folder, max_copied_bytes=10).lines(
        year("modified_at") == 2016
    )
    assert values(lines_df, "file_path", "line") == [("_new", "AK00")]


def test_walk_only_calls_list_status_once_per_folder(folder):
    write_landing_files(
        folder,
        *(
            statement_file(path, "1970-01-02", "AK00")
            for path in ("a/b c/1%20", "a/_2", "3")
        ),
    )
    (folder / "empty").make_folder()
    folder._file_system = file_system_spy = Mock(wraps=folder._file_system)
    files = [entry for entry in folder.walk() if not entry.is_folder]
    assert sorted(files) == [
        (path, False, 4, 86_400_000) for path in ("3", "a/_2", "a/b c/1%20")
    ]
    assert [name for name, _, _ in file_system_spy.method_calls] == ["listStatus"] * 4


def test_refresh_avoids_listing_jobs_and_batches_metadata_transfers(
    folder, workspace, listing_jobs, monkeypatch
):
    # Synthetic statements from enough senders to exceed Spark's threshold for launching a listing job.
    senders = [f"{number:02d}" for number in range(40)]
    files = [
        statement_file(
            f"{sender}/lik840701.txt", RUN_TIME, header_line(), detail_line(sender)
        )
        for sender in senders
    ]
    monkeypatch.setattr(
        "duebook.sources.files._described", transfer_spy := Mock(wraps=_described)
    )
    assert (
        values(
            jobs.refresh_statements(
                write_landing_files(folder / "in", *files), workspace, RUN_TIME
            ),
            "xactid",
        )
        == senders
    )
    assert (listing_jobs(), transfer_spy.call_count) == (0, 2)


def test_batched_listing_returns_all_files(folder, monkeypatch):
    monkeypatch.setattr("duebook.sources.files._ENTRIES_AT_ONCE", 5)
    monkeypatch.setattr("duebook.statements.files._FILES_AT_ONCE", 25)
    (folder / "7/empty").make_folder()
    assert LandingFolder(folder).listing().isEmpty()
    paths = [
        f"{sender}/{'old/' * depth}{sender}.txt"
        for sender in range(40)
        for depth in range(sender % 4)
    ]
    landing = write_landing_files(
        folder, *(statement_file(path, RUN_TIME, "AK00") for path in paths)
    )
    assert values(landing.listing(), "file_path") == sorted(paths)


def test_whole_file_parsing_matches_line_based_parsing():
    statement_archive = archive(*EDGE_CASE_FILES)
    assert_same_rows(
        extract_whole_file_details(statement_archive.files),
        read_details(statement_archive.lines()),
    )


def test_audit_reports_most_severe_fault_per_file():
    assert values(audits.audit_files(archive(*EDGE_CASE_FILES).lines())) == [
        ("a/empty.txt", 0, 0, 0, 0, 0, "empty"),
        ("a/headless.txt", 0, 1, 0, 0, 0, "no_header"),
        ("a/ok.txt", 1, 1, 1, 0, 0, "ok"),
        ("b c/deep/unreadable.txt", 1, 1, 1, 0, 0, "bad_header"),
        ("b c/two+é%20.txt", 2, 1, 0, 0, 0, "many_headers"),
        ("cut.txt", 1, 3, 0, 1, 1, "bad_details"),
    ]


def test_accounting_date_is_validated_against_file_name_and_arrival_time():
    statement_archive = archive(
        statement_file(
            "right/lik840701.txt",
            RUN_TIME,
            header_line("20160101"),
            header_line("20160630"),
        ),
        statement_file("renamed/lik840701.txt", RUN_TIME, header_line("20160629")),
        statement_file("late/lik840630.txt", RUN_TIME, header_line("20160629")),
        statement_file("ahead/lik840701.txt", RUN_TIME, header_line("20170630")),
        statement_file("unreadable/lik840701.txt", RUN_TIME, header_line("NO DATE ")),
    )
    assert values(
        audits.find_misdated_files(statement_archive.lines()), "acctday", "fault"
    ) == [
        ("2016-06-29", "arrived_late"),
        ("2016-06-29", "not_in_name"),
        ("2017-06-30", "after_arrival"),
    ]


def test_billing_audits_count_only_posted_documents():
    statement_archive = archive(
        statement_file("a", RUN_TIME, header_line(), *map(detail_line, "123"))
    )
    line_refs = [
        (1, 1, "1231"),
        (1, 2, "1231"),
        (2, 1, " 1232 "),
        (3, 1, "1232"),
        (4, 1, "1233"),
        (4, 2, "1231"),
    ]
    lines = [
        line(docnum, line_number, OPEN, 1, ref1=ref)
        for docnum, line_number, ref in line_refs
    ]
    sources = ledger(
        lines, [make_head(1), make_head(2), make_head(3), make_head(4, status=0)]
    )
    tables = (
        deduplicate_transactions(read_details(statement_archive.lines())),
        sources.lines,
        sources.heads,
    )
    assert values(audits.unbilled(*tables, TODAY), "xactid", "age_days") == [("3", 1)]
    assert values(audits.find_double_billed(*tables), "xactid", "document_count") == [
        ("2", 2)
    ]


def test_deduplication_keeps_earliest_complete_record():
    statement_archive = archive(
        statement_file(
            "incomplete", "2016-06-01", header_line("NO DATE "), detail_line("7")
        ),
        statement_file(
            "b",
            "2016-06-02",
            header_line("20160520"),
            detail_line("7"),
            detail_line("07"),
        ),
        statement_file("a", "2016-06-02", header_line("20160530"), detail_line("7")),
        statement_file("0", "2016-06-03", header_line("20160101"), detail_line("7")),
    )
    assert values(
        deduplicate_transactions(read_details(statement_archive.lines())),
        "xactid",
        "file_path",
    ) == [("07", "b"), ("7", "a")]


@pytest.mark.parametrize(
    ("last_loaded", "first", "last"),
    [
        (None, date(2016, 1, 2), date(2016, 6, 30)),
        (date(2016, 1, 1), date(2016, 1, 2), date(2016, 6, 30)),
        (date(2016, 6, 28), date(2016, 6, 29), TODAY),
    ],
)
def test_get_pending_days(last_loaded, first, last):
    assert selection.get_pending_days(
        last_loaded, HISTORY_START, TODAY
    ) == DayWindow.through(first, last)


def test_classify_files_distinguishes_stale_from_missing():
    files = [
        statement_file("x/y/lik841231.txt", HISTORY_START),
        statement_file("lik840101.txt", "2015-01-01"),
    ]
    window = DayWindow.through(date(2015, 12, 30), date(2015, 12, 31))
    assert values(
        selection.classify_files(make_df(STATEMENT_FILES, files), window, HISTORY_START)
    ) == [
        ("", "2015-12-30", "lik841231.txt", "missing"),
        ("", "2015-12-31", "lik840101.txt", "stale"),
        ("x/y", "2015-12-30", "lik841231.txt", "selected"),
        ("x/y", "2015-12-31", "lik840101.txt", "missing"),
    ]


def test_no_files_are_selected_when_last_loaded_date_is_in_future():
    files_df = make_df(STATEMENT_FILES, [statement_file("lik840702.txt", RUN_TIME)])
    assert files_df.filter(selection.is_new(date(2016, 7, 5), RUN_TIME, 6)).isEmpty()


def test_late_arriving_file_is_loaded_only_by_backfill(folder, workspace):
    landing = write_landing_files(
        folder / "landing",
        statement_file(
            "a/lik840301.txt",
            "2015-03-01",
            header_line("20150228"),
            detail_line("stale"),
        ),
        statement_file(
            "a/lik840626.txt",
            "2016-06-26",
            header_line("20160625"),
            detail_line("first"),
            "AK20",
        ),
        statement_file(
            "b/lik840620.txt",
            "2016-06-29",
            header_line("20160619"),
            detail_line("late"),
        ),
        statement_file(
            "b/lik840701.txt",
            "2016-07-01",
            header_line(),
            detail_line("first"),
            detail_line("next"),
        ),
    )
    jobs.refresh_statements(landing, workspace, datetime(2016, 6, 27, 6))
    quarantined_df = workspace.quarantine.read(jobs.TRANSACTIONS_TABLE)
    assert values(quarantined_df, "file_path", "line_no", "violations.column_name") == [
        ("a/lik840626.txt", 3, ["xactid"])
    ]

    master_df = jobs.refresh_statements(landing, workspace, RUN_TIME)
    assert values(master_df, "xactid", F.day("acctdate"), F.day("lastmod")) == [
        ("first", 25, 27),
        ("next", 30, 1),
    ]

    staged_df = jobs.backfill_statements(
        landing, workspace, date(2016, 2, 1), date(2016, 6, 20)
    )
    assert values(staged_df, "xactid") == ["late", "stale"]
    assert values(jobs.load_staged_statements(workspace, RUN_TIME), "xactid") == [
        "first",
        "late",
        "next",
    ]


def test_backfill_inserts_only_new_keys_then_applies_retention(workspace):
    existing_rows = [
        ("kept", "2016-02-02"),
        ("undated", None),
        ("expired", "2016-01-01 05:59"),
        ("7", HISTORY_START),
    ]
    master_rows = [
        {"secid": 123, "xactid": xactid, "acctdate": acctdate}
        for xactid, acctdate in existing_rows
    ]
    workspace.replace_master(STATEMENT_MASTER, make_df(STATEMENT_MASTER, master_rows))
    details = map(detail_line, ["kept", "undated", "expired", "07"])
    late_archive = archive(
        statement_file("a/lik840302.txt", RUN_TIME, header_line("20160301"), *details)
    )
    loaded_df = jobs.load_backfill(
        late_archive, workspace, date(2016, 3, 1), date(2016, 3, 1), RUN_TIME
    )
    assert values(loaded_df, "xactid", month("acctdate"), month("lastmod")) == [
        ("07", 3, 7),
        ("7", 1, None),
        ("kept", 2, None),
        ("undated", None, None),
    ]
