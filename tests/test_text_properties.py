"""Property tests for text handling, using synthetic random strings with many edge-case characters."""

import random
import re

import pytest

from duebook.functions.text import parse_integer, clean
from duebook.sources.delimited import (
    Dialect,
    breaks_layout,
    read_delimited,
    write_delimited,
)
from tests.support import assert_same_rows, make_df, values

pytestmark = pytest.mark.usefixtures("spark")

EDGE_CASE_CHARS = '"";|,#-+019aé𝔞  \t\r\n' + "".join(
    map(chr, [0x00, 0x1A, 0x5C, 0x85, 0xA0, 0x2028, 0xFEFF, 0xFFFF])
)
PADDING_CHARS = "".join(map(chr, range(33)))


def texts(seed, count=3000):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randint(1, 6))) for _ in range(count)
    ]


def test_clean_and_parse_integer_match_python_reference():
    def build_expected_row(text):
        cleaned = text.strip(PADDING_CHARS)
        return (
            text,
            cleaned or None,
            int(cleaned) if re.fullmatch("-?[0-9]+", cleaned) else None,
        )

    samples = texts(0)
    df = make_df("a string", [(text,) for text in samples])
    assert values(df, "a", clean("a"), parse_integer("a")) == [
        build_expected_row(text) for text in sorted(samples)
    ]


@pytest.mark.parametrize(
    "dialect", [Dialect(), Dialect(quoted=True), Dialect(";", quoted=True)], ids=str
)
def test_round_trip_preserves_values_supported_by_dialect(spark, tmp_path, dialect):
    df = make_df("a string, b string, c string", zip(texts(1), texts(2), texts(3)))
    valid_df = df if dialect.quoted else df.filter(~breaks_layout(df, dialect))
    path = str(tmp_path / "out")
    write_delimited(valid_df, path, dialect)
    assert_same_rows(read_delimited(spark, path, df.schema, dialect), valid_df)
