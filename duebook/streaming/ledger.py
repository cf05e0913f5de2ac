"""Streaming aggregations over the ledger. Rows may arrive out of order; the tables in ``sources`` are static."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count_if,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    struct,
    try_element_at,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from duebook.functions import money
from duebook.functions.codes import customer_id
from duebook.functions.dates import midnight
from duebook.functions.documents import (
    is_in_scope,
    is_open_line,
    is_paid_line,
    is_posted,
    is_receivable_line,
)
from duebook.ledger import items
from duebook.ledger.balances import get_lines_with_usd_amounts
from duebook.ledger.settlements import SETTLEMENT_KEY, to_settlement_schema, is_matched
from duebook.operators.joins import lookup, bloom_prefilter
from duebook.schemas import DOCUMENT_KEY, LINE_KEY
from duebook.sources.files import Location
from duebook.sources.layouts import StorageLayout
from duebook.sources.store import TableStore
from duebook.sources.tables import Sources
from duebook.streaming.batches import BatchTable, start_update_query

LOOKUPS = "lookups"

# Adaptive execution does not split skewed keys in a stream, so each customer's lines are salted across this many tasks.
_NUM_SALT_BUCKETS = 32
# Currency groups are replicated per salt. Pack about this many elements per row, or each batch would sort them all.
_ELEMENTS_PER_CHUNK = 64


def _fingerprint_input_files(df: DataFrame) -> str:
    """Return a fingerprint that changes whenever an input file of ``df`` does, or a random one if it has no files."""
    spark = df.sparkSession
    if not (
        files := [Location(spark, unquote(path)).literal() for path in df.inputFiles()]
    ):
        return uuid.uuid4().hex
    files_df = spark.read.load(files, "binaryFile")
    return files_df.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


class LedgerAggregation(ABC):
    """Base class for a streaming aggregation and its output table, with one row per ``key``."""

    key: ClassVar[Sequence[str]]

    def __init__(self, sources: Sources, folder: Location) -> None:
        self.sources = sources
        self.folder = folder
        self.table = BatchTable(folder / "table", self.key)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_update_query(
            self._summarize(stream.filter(is_in_scope())),
            self.folder,
            self.add_batch,
            every,
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_id, batch_df)

    def read(self) -> DataFrame:
        """Return the current rows of the output table."""
        return self.table.read()

    @abstractmethod
    def _summarize(self, stream: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def _join_standing(
        self,
        stream: DataFrame,
        name: str,
        static_df: DataFrame,
        on: Sequence[str],
        how: str,
    ) -> DataFrame:
        """Join the stream to a bucketed copy of ``static_df``, which each micro-batch scans without shuffling it.

        The copy is rebuilt only when the source files have changed.
        """
        lookup_store = TableStore(
            self.folder / LOOKUPS, label=_fingerprint_input_files(static_df)
        )
        layout = StorageLayout.bucketed(self.folder.spark, on)
        lookup_store.write(name, layout.arrange(static_df), layout=layout)
        return stream.join(lookup_store.read_for_join(name), list(on), how)


class ItemStates(LedgerAggregation):
    """The current state of each item, aggregated from the ledger lines received so far.

    A later line can change, clear or reopen an item, or become its first line and thereby reassign or remove it.
    """

    key = items.ITEM_KEY

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Join document headers to the changed items only, rather than to their lines, and write the batch."""
        headers = bloom_prefilter(self.sources.heads, batch_df, DOCUMENT_KEY)
        super().add_batch(
            items.join_documents(batch_df, headers, self.sources.companies), batch_id
        )

    def read(self) -> DataFrame:
        return items.project_item_columns(super().read().filter(items.has_amount()))

    def _summarize(self, stream: DataFrame) -> DataFrame:
        # Composite string key of company and element; null if either part is null.
        element_key = expr("concat(string(length(cmpcode)), ':', cmpcode, el5)")
        num_chunks = self.sources.elements.count() // _ELEMENTS_PER_CHUNK + 1
        base_slot = pmod(xxhash64(element_key), lit(num_chunks)) * _NUM_SALT_BUCKETS
        group_chunks = (
            items.get_currency_groups(self.sources.elements)
            .filter(element_key.isNotNull())
            .groupBy(base_slot.alias("slot"))
            .agg(
                map_from_entries(collect_list(struct(element_key, "grpcode"))).alias(
                    "pack"
                )
            )
            .withColumn(
                "slot", expr(f"explode(sequence(slot, slot + {_NUM_SALT_BUCKETS - 1}))")
            )
        )
        lines = items.item_lines(stream).withColumn(
            "slot", base_slot + pmod(F.hash(*LINE_KEY), lit(_NUM_SALT_BUCKETS))
        )
        joined = self._join_standing(
            lines, "group_packs", group_chunks, ["slot"], "left"
        )
        return items.aggregate_grouped_lines(
            joined.withColumn("grpcode", try_element_at("pack", element_key))
        )


class SettlementTotals(LedgerAggregation):
    """Settlement totals over all pay lines received so far, with no cutoff for late-arriving data."""

    key = SETTLEMENT_KEY

    def read(self) -> DataFrame:
        return to_settlement_schema(super().read())

    def _summarize(self, stream: DataFrame) -> DataFrame:
        receivable_lines = self.sources.lines.filter(
            is_receivable_line() & is_in_scope()
        )
        amounts = receivable_lines.select(
            *LINE_KEY, customer_id("el5").alias("custid"), "valuedoc"
        )
        lines = lookup(
            amounts,
            self.sources.heads.select(*DOCUMENT_KEY, "curdoc"),
            DOCUMENT_KEY,
            "inner",
        )
        matched_lines = stream.filter(is_matched() & isnotnull("moddate")).withColumn(
            "paydate", midnight("moddate")
        )
        paid_lines = self._join_standing(
            matched_lines, "lines", lines, LINE_KEY, "inner"
        )
        return paid_lines.groupBy(*self.key, "curdoc").agg(
            money.sum_money("valuedoc").alias("payval_doc")
        )


class CustomerBalances(LedgerAggregation):
    """Open and paid USD amounts and last activity per customer, over the lines received so far."""

    key = ("custid",)

    def _summarize(self, stream: DataFrame) -> DataFrame:
        posted_keys = self.sources.heads.filter(is_posted() & is_in_scope()).select(
            *DOCUMENT_KEY
        )
        usd_lines = get_lines_with_usd_amounts(stream, self.sources.companies)
        lines = self._join_standing(
            usd_lines, "posted", posted_keys, DOCUMENT_KEY, "inner"
        )
        return lines.groupBy(*self.key).agg(
            count_if(is_open_line()).alias("open_lines"),
            money.or_zero(money.sum_money("amount_usd", is_open_line())).alias(
                "open_usd"
            ),
            money.or_zero(money.sum_money("amount_usd", is_paid_line())).alias(
                "paid_usd"
            ),
            F.max("moddate").alias("last_activity"),
        )
