"""Test reading quoted delimited files. All records are synthetic, and many are intentionally malformed."""

import random

import pytest
from pyspark.sql.functions import lit, right

from duebook.customers.overlay_file import load_overlay_file
from duebook.schemas import OVERLAY_EXTRACT
from duebook.sources.delimited import (
    Dialect,
    read_delimited,
    read_quoted,
    write_delimited,
)
from tests.support import assert_same_rows, make_df, values

QUOTED_DIALECT = Dialect(";", quoted=True)
SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "1",
}


def overlay_text(customer_ids, names, line_ending="\r\n"):
    empty_fields = [""] * (len(OVERLAY_EXTRACT.columns) - 2)
    records = (
        ";".join(
            [
                f"{customer_id:06d}",
                names.get(customer_id, '"Plain; Inc"'),
                *empty_fields,
            ]
        )
        for customer_id in customer_ids
    )
    return line_ending.join(["HEADER", *records, ""]).encode()


@pytest.fixture
def read(spark, tmp_path):
    """Return a parser for three string columns that pairs each line number with its values or first violation."""

    def parse_records(text):
        (tmp_path / "in.txt").write_bytes(f"A;B;C\n{text}".encode())
        parsed_df = read_quoted(
            spark,
            str(tmp_path),
            make_df("a string, b string, c string", []).schema,
            QUOTED_DIALECT,
        )
        rows = values(parsed_df, "line_no", "row", "violations.violation")
        return [
            (line_no, violations[0] if violations else tuple(row))
            for line_no, row, violations in rows
        ]

    return parse_records


def test_unclosed_quote_quarantines_only_affected_record(workspace, tmp_path):
    (tmp_path / "in.txt").write_bytes(
        overlay_text(range(100), {3: '"Never closed', 50: '"Two\r\nlines"'})
    )
    names_by_custid = dict(
        values(load_overlay_file(workspace, str(tmp_path / "in.txt")), "custid", "name")
    )
    assert (
        len(names_by_custid),
        names_by_custid["000050"],
        names_by_custid["000099"],
    ) == (99, "Two\r\nlines", "Plain; Inc")
    quarantined_df = workspace.quarantine.read("overlay_file")
    assert values(
        quarantined_df, right("file_path", lit(6)), "line_no", "violations.violation"
    ) == [("in.txt", 5, ["bad_quote"])]


def test_line_endings_can_differ_between_files(workspace, tmp_path):
    (tmp_path / "in").mkdir()
    for part, line_ending in enumerate(["\r\n", "\n", "\r"]):
        customer_ids = range(50 * part, 50 * part + 50)
        (tmp_path / "in" / f"{part}.txt").write_bytes(
            overlay_text(customer_ids, {customer_ids[7]: '"a\nb\r\nc\rd"'}, line_ending)
        )
    names = values(load_overlay_file(workspace, str(tmp_path / "in")), "name")
    assert names == ["Plain; Inc"] * 147 + ["a\nb\r\nc\rd"] * 3


def test_malformed_records_report_violation_and_line_number(read):
    text = 'a;12" pipe;c\n\n"x"y;b;c\na;b\n"two\nlines";b\n;"";" "\na;b;"cut off'
    assert read(text) == [
        (2, ("a", '12" pipe', "c")),
        (4, "bad_quote"),
        (5, "field_count"),
        (6, "bad_quote"),
        (7, "field_count"),
        (8, (None, None, " ")),
        (9, "bad_quote"),
    ]


def test_ambiguous_quote_is_assigned_to_shorter_record(read):
    assert read('a;b;"unclosed\n1;2;3\n4;5;6\nx;y;"\nz"\n') == [
        (2, "bad_quote"),
        (3, ("1", "2", "3")),
        (4, ("4", "5", "6")),
        (5, ("x", "y", "\nz")),
    ]


def test_long_multiline_field_can_contain_embedded_records(read):
    embedded_records = "\n1;2;3" * 10_000
    assert read(f'a;"{embedded_records}\n";c\nx;y;z') == [
        (2, ("a", f"{embedded_records}\n", "c")),
        (10_004, ("x", "y", "z")),
    ]


def test_preserves_valid_records_among_malformed_ones_across_file_splits(
    read, configure
):
    configure(SMALL_PARTITION_SETTINGS)
    rng, text, expected = random.Random(0), "", []
    for index in range(2000):
        line_no = text.count("\n") + 2
        if rng.random() < 0.1:
            fields, outcome = ["k", "l", "m"], "bad_quote"
            fields[rng.randrange(3)] = '"open'
        else:
            outcome = tuple(
                str(index) + "".join(rng.choices('é;"\n', k=3)) for _ in range(3)
            )
            fields = ['"' + value.replace('"', '""') + '"' for value in outcome]
        text += ";".join(fields) + rng.choice(["\n", "\r\n", "\n\n"])
        expected.append((line_no, outcome))
    assert read(text) == expected


def test_round_trip_preserves_all_types(spark, tmp_path):
    schema = "name string, n bigint, amount decimal(20,2), day date, at timestamp_ntz"
    df = make_df(
        schema,
        [
            ('a;"b', -(10**10), "1200.50", "2016-07-01", "2016-03-13 02:30:00"),
            (None,) * 5,
        ],
    )
    write_delimited(df, str(tmp_path / "out"), QUOTED_DIALECT)
    assert_same_rows(
        read_delimited(
            spark, str(tmp_path / "out"), df.schema, QUOTED_DIALECT, check_headers=True
        ),
        df,
    )


@pytest.mark.parametrize(
    ("text", "fault"),
    [("\nA;N\n1;x\n", "malformed in line 3"), ("N;A\n1;2\n", "wrong_header")],
)
def test_strict_read_raises_with_error_location(spark, tmp_path, text, fault):
    (tmp_path / "in.txt").write_text(text)
    with pytest.raises(Exception, match=fault):
        read_delimited(
            spark,
            str(tmp_path),
            make_df("a string, n int", []).schema,
            QUOTED_DIALECT,
            check_headers=True,
        ).count()
