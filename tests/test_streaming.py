import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import isnotnull

from duebook.ledger.items import extract_items
from duebook.rules import OPEN, PAID
from duebook.schemas import ITEM_MASTER, LEDGER_LINES, LEDGER_PAYLINES, STATEMENT_FILES
from duebook.sources.store import TableStore
from duebook.streaming.batches import BatchTable
from duebook.streaming.ledger import (
    LOOKUPS,
    CustomerBalances,
    ItemStates,
    SettlementTotals,
)
from tests.support import (
    assert_same_rows,
    element,
    make_df,
    ledger,
    line,
    make_payline,
    values,
)


@pytest.fixture
def arrive(spark, folder):
    """Provide a helper that appends rows to a table's input folder and returns a stream reading that folder."""

    def append_and_read_stream(table, *rows):
        input_path = (folder / table.name).path
        make_df(table, rows).write.mode("append").parquet(input_path)
        return spark.readStream.schema(table.schema).parquet(input_path)

    return append_and_read_stream


@pytest.fixture
def crash_after_next_batch(monkeypatch):
    """Provide a helper that fails a stream between the micro-batch write and checkpoint commit, forcing a replay."""

    def run_until_failure(job, start_query):
        original_add_batch = type(job).add_batch

        def write_and_fail(*args):
            original_add_batch(*args)
            raise RuntimeError("power cut")

        with monkeypatch.context() as patch:
            patch.setattr(type(job), "add_batch", write_and_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                start_query().awaitTermination()

    return run_until_failure


def test_batch_table_upserts_by_key_and_ignores_replayed_batches(folder):
    table = BatchTable(folder, ["k"])
    for batch_id, rows in [
        (0, [("a", 1), (None, 1)]),
        (1, [("a", 2), ("b", 1)]),
        (1, [("b", 9)]),
        (2, [(None, 3)]),
    ]:
        table.write(batch_id, make_df("k string, n bigint", rows))
    assert values(table.read()) == [(None, 3), ("a", 2), ("b", 1)]


@pytest.mark.parametrize("summary", [ItemStates, SettlementTotals, CustomerBalances])
def test_batch_updates_only_affected_keys_without_shuffling_ledger(
    folder, arrive, configure, capsys, summary
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    codes = [f"CLO{100000 + number}000" for number in range(200)]
    lines = [line(docnum, 1, PAID, 10, el5=code) for docnum, code in enumerate(codes)]
    paylines = [make_payline(docnum, 1, 7, "2016-06-28") for docnum in range(200)]
    table, rows = (
        (LEDGER_PAYLINES, paylines)
        if summary is SettlementTotals
        else (LEDGER_LINES, lines)
    )
    job = summary(ledger(lines, elements=list(map(element, codes))), folder / "job")
    job.start(arrive(table, *rows)).awaitTermination()
    second_query = job.start(arrive(table, *rows[:3]))
    second_query.awaitTermination()

    (state_operator,) = second_query.lastProgress.stateOperators
    assert (state_operator.numRowsTotal, state_operator.numRowsUpdated) == (200, 3)
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert folder.spark.read.parquet(f"{job.table.root}/batch=1").count() == 3
    second_query.explain()
    plan = capsys.readouterr().out
    assert ("Bucketed: true" in plan, plan.count("Exchange hashpartitioning")) == (
        True,
        2,
    )


def test_later_lines_reopen_reassign_and_remove_items(folder, arrive):
    other_code = "CLO654321000"
    initial_lines = [
        line(1, 1, PAID, 10),
        line(2, 2, OPEN, 10),
        line(3, 2, OPEN, 10),
        line(4, 1, PAID, 10),
    ]
    later_lines = [
        line(1, 2, OPEN, 3),
        line(2, 1, OPEN, 5, el5=other_code),
        line(3, 1, OPEN, 0),
    ]
    job = ItemStates(
        ledger(initial_lines, elements=[element(), element(other_code)]), folder / "job"
    )
    columns = ("docnum", "custid", "openval_doc", isnotnull("cleardate"))

    job.start(arrive(LEDGER_LINES, *initial_lines)).awaitTermination()
    assert values(job.read(), *columns) == [
        (1, "123456", None, True),
        (2, "123456", 10, False),
        (3, "123456", 10, False),
        (4, "123456", None, True),
    ]
    job.start(arrive(LEDGER_LINES, *later_lines)).awaitTermination()
    assert values(job.read(), *columns) == [
        (1, "123456", 3, False),
        (2, "654321", 15, False),
        (4, "123456", None, True),
    ]


def test_item_lookup_has_fewer_rows_than_elements_table(folder, arrive):
    codes = [f"CLO{100000 + number}000" for number in range(300)]
    lines = [
        line(docnum, 1, OPEN, 10, el5=code)
        for docnum, code in enumerate([*codes, "CLO999999000", None])
    ]
    elements = [
        {**element(code), "grpcodes": [("USE", "CAD", "KEY")[n % 3]]}
        for n, code in enumerate([*codes, None])
    ]
    other_company_elements = [{**element(code), "cmpcode": "M220"} for code in codes]
    job = ItemStates(
        ledger(lines, elements=elements + other_company_elements), folder / "job"
    )
    job.start(arrive(LEDGER_LINES, *lines)).awaitTermination()
    assert job.read().count() == 200
    assert_same_rows(job.read(), extract_items(job.sources))
    (lookup_df,) = TableStore(job.folder / LOOKUPS).read_all().values()
    assert lookup_df.count() < job.sources.elements.count()


def test_settlements_count_duplicate_paylines_but_not_replayed_batches(
    folder, arrive, crash_after_next_batch
):
    job = SettlementTotals(ledger([line(1, 1, PAID, 10, el5=None)]), folder / "job")
    payline = make_payline(1, 1, 7, "2015-01-01 10:00")
    job.start(arrive(LEDGER_PAYLINES, payline)).awaitTermination()
    stream_df = arrive(LEDGER_PAYLINES, payline, make_payline(1, 1, 7, None))
    crash_after_next_batch(job, lambda: job.start(stream_df))
    job.start(stream_df).awaitTermination()
    assert values(job.read(), "custid", "doccurr", "payval_doc") == [(None, "CAD", 20)]


def test_balances_include_late_arriving_lines(folder, arrive):
    lines = [
        line(1, 1, OPEN, 10),
        line(1, 2, OPEN, None, moddate="2001-01-01"),
        line(1, 3, 1, 99, moddate=None),
    ]
    job = CustomerBalances(ledger(lines), folder / "job")
    for batch_lines in (lines[:1], lines[1:]):
        job.start(arrive(LEDGER_LINES, *batch_lines)).awaitTermination()
    assert values(job.read()) == [("123456", 2, 30, 0, "2016-06-28 10:00:00")]


def test_stream_with_trigger_interval_keeps_running(folder, arrive):
    lines = [line(1, 1, OPEN, 10), line(1, 2, PAID, 1)]
    job = CustomerBalances(ledger(lines), folder / "job")
    query = job.start(arrive(LEDGER_LINES, lines[0]), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert values(job.read(), "open_usd", "paid_usd") == [(30, 0)]
        arrive(LEDGER_LINES, lines[1])
        # Call twice: the first call may return based on a file listing taken before the new file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert values(job.read(), "open_usd", "paid_usd") == [(30, 3)]
    finally:
        query.stop()
