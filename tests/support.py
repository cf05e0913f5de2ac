"""Helpers for building small test tables and comparing results. All names, numbers and amounts are synthetic."""

import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook import schemas
from duebook.sources.tables import Sources
from duebook.statements.files import LandingFolder

RUN_TIME = datetime(2016, 7, 1, 6)
TODAY = RUN_TIME.date()
ELEMENT_CODE = "CLO123456000"

_VALUE_PARSERS = {
    schemas.MONEY: lambda value: Decimal(str(value)),
    schemas.DATE: lambda value: date.fromisoformat(str(value)),
    schemas.TIMESTAMP: lambda value: datetime.fromisoformat(str(value)),
}


def make_df(layout, rows):
    """Build a DataFrame from tuples or partial dicts, using the schema of a table or a DDL string.

    Amounts, dates and timestamps may be given as numbers or strings.
    """
    schema = StructType.fromDDL(layout) if isinstance(layout, str) else layout.schema

    def cast_row(row):
        record = (
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        )
        non_null = {name: value for name, value in record.items() if value is not None}
        return {
            name: _VALUE_PARSERS.get(schema[name].dataType, lambda x: x)(value)
            for name, value in non_null.items()
        }

    table = pyarrow.Table.from_pylist(
        [cast_row(row) for row in rows], to_arrow_schema(schema)
    )
    return SparkSession.active().createDataFrame(table, schema)


def values(rows, *columns):
    """Collect sorted rows as tuples, or as scalars for a single column. Dates and timestamps become strings."""
    collected = (rows.select(*columns) if columns else rows).collect()
    tuples = [
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in collected
    ]
    sorted_rows = sorted(
        tuples, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] if len(row) == 1 else row for row in sorted_rows]


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def _normalize_value(value):
    return float(f"{value:.12g}") if isinstance(value, float) else value


def _to_multiset(rows):
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(actual, expected):
    assert actual.dtypes == expected.dtypes
    assert _to_multiset(actual.collect()) == _to_multiset(expected.collect())


@contextmanager
def checks_in_advance(request, check):
    """Submit ``check(name)`` to a thread pool for each selected test case and yield the futures by name.

    Queries on small tables mostly wait on sequential tasks, so several can run concurrently.
    """
    cases = (
        case
        for case in request.session.items
        if request.fixturename in case.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {
            name: pool.submit(check, name)
            for name in (case.callspec.params["name"] for case in cases)
        }
    finally:
        pool.shutdown(cancel_futures=True)


def assert_matches_sql(rows, sql, data_dir):
    result = connect_duckdb(data_dir).execute(sql)
    assert rows.columns == [column[0] for column in result.description]
    assert _to_multiset(rows.collect()) == _to_multiset(result.fetchall())


class MemorySources(Sources):
    """In-memory sources built from lists of rows. Omitted tables are empty, except for two default companies."""

    def __init__(self, **tables):
        self.spark = SparkSession.active()
        self.tables = {
            "ledger_companies": [("C165", "CAD", "USD"), ("U125", "USD", "CAD")],
            **tables,
        }

    def read(self, table):
        return make_df(table, self.tables.get(table.name, []))


def _make_document_key(docnum, doccode="SALE-INV-CDN", cmpcode="C165"):
    return {"cmpcode": cmpcode, "doccode": doccode, "docnum": f"{docnum:>12}"}


def line(docnum, doclinenum, statpay, amount, **more):
    """Build a receivable line with twice ``amount`` in home currency and three times in dual currency."""
    amounts = (
        {}
        if amount is None
        else {"valuedoc": amount, "valuehome": 2 * amount, "valuedual": 3 * amount}
    )
    defaults = {
        "el1": "112111",
        "el5": ELEMENT_CODE,
        "matchlevel": 5,
        "moddate": "2016-06-28 10:00",
    }
    return {
        **_make_document_key(docnum),
        "doclinenum": doclinenum,
        "statpay": statpay,
        **defaults,
        **amounts,
        **more,
    }


def make_head(docnum, **more):
    defaults = {
        "docdate": "2016-06-01",
        "inpdate": "2016-06-02 09:00",
        "curdoc": "CAD",
        "status": 78,
    }
    return {**_make_document_key(docnum), **defaults, **more}


def make_payline(docnum, doclinenum, matchref, moddate, **more):
    return {
        **_make_document_key(docnum),
        "doclinenum": doclinenum,
        "matchref": matchref,
        "moddate": moddate,
        **more,
    }


def element(code=ELEMENT_CODE, **more):
    return {"cmpcode": "C165", "code": code, "elmlevel": 5, "grpcodes": ["USE"], **more}


def ledger(lines, heads=None, elements=None, paylines=()):
    """Build ledger sources, generating a posted header for each document in ``lines`` unless ``heads`` is given."""
    document_keys = {(row["docnum"], row["doccode"], row["cmpcode"]) for row in lines}
    default_heads = [
        make_head(docnum, doccode=doccode, cmpcode=cmpcode)
        for docnum, doccode, cmpcode in document_keys
    ]
    return MemorySources(
        ledger_lines=lines,
        ledger_heads=default_heads if heads is None else heads,
        ledger_elements=elements or [element()],
        ledger_paylines=paylines,
    )


def make_item(docnum, custid="123456", **more):
    defaults = {
        "cmpcode": "C165",
        "doctype": "SALE-INV-CDN",
        "docdate": "2016-06-01",
        "postdate": "2016-06-02",
    }
    return {**defaults, "docnum": docnum, "custid": custid, **more}


def items(*rows):
    return make_df(schemas.ITEM_MASTER, rows)


def customers(*rows):
    return make_df(schemas.CUSTOMER_MASTER, rows)


def make_customer_hierarchy(parents):
    """Build a customer DataFrame from a mapping of customer IDs to parent IDs."""
    return customers(
        *({"custid": custid, "parent": parent} for custid, parent in parents.items())
    )


def header_line(accounting_day="20160630", secid="00123", statement_day="20160701"):
    return "AK10" + " " * 64 + statement_day + accounting_day + secid


def detail_line(xactid):
    return "AK20" + "SOCIÉTÉ FICTIVE".ljust(39) + xactid


def statement_file(path, modified_at, *lines):
    return {
        "file_path": path,
        "modified_at": modified_at,
        "file_text": "\r\n".join(lines),
    }


def write_landing_files(root, *files):
    """Write ``statement_file`` rows into a landing folder."""
    for file in files:
        path = Path(root.path, file["file_path"])
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_text"].encode())
        mtime = (
            datetime.fromisoformat(str(file["modified_at"]))
            .replace(tzinfo=UTC)
            .timestamp()
        )
        os.utime(path, (mtime, mtime))
    return LandingFolder(root)
