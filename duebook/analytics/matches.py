"""Reports on ledger matches: groups of payments and charges that have been offset against each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    struct,
)

from duebook.functions import money
from duebook.ledger.items import ITEM_KEY, item_lines
from duebook.ledger.settlements import is_matched
from duebook.operators.graph import connected_components
from duebook.operators.joins import lookup
from duebook.operators.ranking import with_running_totals
from duebook.schemas import DOCUMENT_KEY, LINE_KEY
from duebook.sources.scratch import materialize

_MATCH_KEY = ("cmpcode", "matchref")
_DOCUMENT_COLUMNS = ("doccode", "docnum", "docdate")


def _get_match_lines(paylines: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the receivable lines of each match, deduplicated within the match."""
    match_lines = (
        paylines.filter(is_matched())
        .groupBy(*LINE_KEY, "matchref")
        .agg(F.max("moddate").alias("matched_at"))
    )
    return lookup(
        match_lines, item_lines(lines).select(*LINE_KEY, "valuehome"), LINE_KEY, "inner"
    )


def find_unbalanced_matches(paylines: DataFrame, lines: DataFrame) -> DataFrame:
    """Return matches whose distinct receivable lines do not net to zero in home currency."""
    return (
        _get_match_lines(paylines, lines)
        .groupBy(*_MATCH_KEY)
        .agg(
            count("*").alias("line_count"),
            count_distinct("doccode", "docnum").alias("document_count"),
            count_if(isnull("valuehome")).alias("null_values"),
            money.sum_money("valuehome").alias("net_home"),
            F.max("matched_at").alias("last_matched"),
        )
        .filter("net_home != 0")
    )


def find_settlement_chains(paylines: DataFrame, lines: DataFrame) -> DataFrame:
    """Assign each match to a settlement chain: the connected component of matches linked by shared items.

    An item's matches are all linked to its minimum ``matchref``, which needs one edge per match instead of one per
    pair. The item is attributed to that match, so it is counted once per chain.
    """
    match_lines = lookup(
        paylines.filter(is_matched()),
        item_lines(lines).select(*LINE_KEY, "item_el5"),
        LINE_KEY,
        "inner",
    )
    item_matches = materialize(match_lines.select(*ITEM_KEY, "matchref").distinct())
    min_matchrefs = item_matches.groupBy(*ITEM_KEY).agg(
        F.min("matchref").alias("lowest")
    )
    links = materialize(
        lookup(item_matches, min_matchrefs, ITEM_KEY, nulls_match=True)
        .groupBy(*_MATCH_KEY, "lowest")
        .count()
    )

    matches = links.groupBy(*_MATCH_KEY).agg(
        expr("sum(IF(matchref = lowest, count, 0)) AS items")
    )
    edges = links.filter("matchref != lowest").selectExpr(
        "struct(cmpcode, matchref) AS a", "struct(cmpcode, lowest AS matchref) AS b"
    )
    components = connected_components(
        matches.withColumn("node", struct(*_MATCH_KEY)), edges
    )
    match_chains = materialize(
        components.selectExpr(*_MATCH_KEY, "component.matchref AS chain_id", "items")
    )
    chain_sizes = match_chains.groupBy("cmpcode", "chain_id").agg(
        count("*").alias("chain_matches"), F.sum("items").alias("chain_items")
    )
    return lookup(
        match_chains.drop("items"), chain_sizes, ["cmpcode", "chain_id"], "inner"
    )


def _build_fifo_queues(
    paylines: DataFrame, lines: DataFrame, headers: DataFrame
) -> DataFrame:
    """Compute each document's FIFO position (``place``) and cumulative ``start`` and ``end`` per match and ``side``."""
    net_amounts = (
        _get_match_lines(paylines, lines)
        .groupBy(*DOCUMENT_KEY, "matchref")
        .agg(money.sum_money("valuehome").alias("net"))
    )
    with_dates = lookup(
        net_amounts.filter("net != 0"),
        headers.select(*DOCUMENT_KEY, "docdate"),
        DOCUMENT_KEY,
    )
    with_sides = with_dates.withColumn("side", expr("IF(net > 0, 'charge', 'credit')"))
    fifo_order = [asc_nulls_last("docdate"), "doccode", "docnum"]
    with_totals = with_running_totals(
        with_sides,
        [*_MATCH_KEY, "side"],
        fifo_order,
        {"place": lit(1), "end": F.abs("net")},
    )
    return materialize(with_totals.withColumn("start", col("end") - F.abs("net")))


def allocate_payments(
    paylines: DataFrame, lines: DataFrame, headers: DataFrame
) -> DataFrame:
    """Allocate credits to charges within each match, consuming both sides in FIFO order.

    Unallocated remainders have nulls for the other side. The cumulative amount range is split into intervals at every
    document's ``end`` on either side. Each interval maps to at most one credit and one charge, avoiding a cross join.
    """
    documents = _build_fifo_queues(paylines, lines, headers)
    sides = ("credit", "charge")
    boundaries = documents.groupBy(*_MATCH_KEY, "end").agg(
        *(count_if(col("side") == side).alias(side) for side in sides)
    )
    intervals = with_running_totals(
        boundaries, _MATCH_KEY, ["end"], {f"{side}s_ended": side for side in sides}
    )

    # Append a sentinel row to each queue for the other side's unallocated remainder to join to.
    sentinels = documents.groupBy(*_MATCH_KEY, "side").agg(
        expr("count(*) + 1 AS place"), F.max("end").alias("start")
    )
    queues = documents.unionByName(sentinels, allowMissingColumns=True)
    for side in sides:
        prefixed_columns = (
            f"{name} AS {side}_{name}"
            for name in ("place", "start", *_DOCUMENT_COLUMNS)
        )
        queue = queues.filter(col("side") == side).selectExpr(
            *_MATCH_KEY, *prefixed_columns
        )
        with_positions = intervals.withColumn(
            f"{side}_place", expr(f"{side}s_ended - {side} + 1")
        )
        intervals = lookup(with_positions, queue, [*_MATCH_KEY, f"{side}_place"])
    amount = money.as_money(
        col("end") - greatest("credit_start", "charge_start")
    ).alias("amount_home")
    return intervals.select(
        *_MATCH_KEY,
        *(f"{side}_{name}" for side in sides for name in _DOCUMENT_COLUMNS),
        amount,
    )
