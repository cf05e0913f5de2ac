"""Build a trie of conversation prefixes to estimate the savings from prefix caching or packed training.

Each distinct prefix of turns is a node, whose members are the conversations that share that prefix. A node is
identified by a 128-bit fingerprint: a running sum of the hashes of each turn and its depth. Texts are therefore read
but not shuffled, and the sum over an arbitrarily long conversation is distributed across tasks.

Subtree totals are rolled up in depth bands of a fixed height. A node's value is exploded only to its ancestors within
the same band. The band roots form a smaller trie, which is aggregated recursively; each root's total is then
propagated to its parent in the band above. The fan-out per row is thus bounded by the band height, and the number of
rounds is the logarithm of the maximum depth, with the band height as its base.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    octet_length,
    xxhash64,
)

from duebook.operators.joins import lookup, salted_lookup, bloom_split
from duebook.operators.ranking import with_running_totals
from duebook.sources.scratch import materialize, materialize_with_metrics

_POSITION_KEY = ["conv_id", "depth"]
_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")
_HASH_HALVES = ("low", "high")


@dataclass(frozen=True)
class PrefixTrie:
    """The ``nodes`` of a trie, plus ``endings``, which maps each ``conv_id`` to its terminal ``node``.

    ``nodes`` has one row per ``node``: its minimum member ``conv_id``, its ``depth``, its ``parent`` and
    ``parent_conv_id`` (null at the root), its member count ``n_convs``, its child count ``n_children``, and two
    totals over the subtree rooted at it. ``n_leaves`` counts the subtree's leaf nodes, and ``saved_tokens`` sums
    the token count of each node's last turn multiplied by ``n_convs - 1``.
    """

    nodes: DataFrame
    endings: DataFrame


def number_turns(turns_df: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Return ``conv_id``, a 1-based ``depth``, a ``digest`` of role and text, and ``tokens`` for each turn.

    Turns are ordered by ``turn`` (nulls first), with ties broken by ``role`` and ``text``. A null role or text is
    treated as empty, duplicate rows are separate turns, and rows with a null ``conv_id`` are dropped. Texts are never
    truncated. The token count is the UTF-8 byte length unless a ``tokens`` expression is given; no other column is read.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    token_count = (
        octet_length(text) if tokens is None else coalesce(tokens, lit(0))
    ).cast("long")
    normalized_df = turns_df.filter("conv_id IS NOT NULL").select(
        col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        token_count.alias("tokens"),
    )
    hashed_df = normalized_df.withColumn(
        "digest", expr("unhex(sha2(concat(length(role), ':', role, text), 256))")
    )

    # Keep the text only for rows that may need it as a tiebreaker.
    tied_keys_df = materialize(
        normalized_df.groupBy("conv_id", "turn").count().filter("count > 1")
    )
    maybe_tied_df, untied_df = bloom_split(hashed_df, tied_keys_df, ["conv_id", "turn"])
    sortable_df = materialize(
        maybe_tied_df.union(untied_df.withColumn("text", lit("")))
    )
    numbered_df = with_running_totals(
        sortable_df, ["conv_id"], ["turn", "role", "text"], {"depth": lit(1)}
    )
    return materialize(numbered_df.select(*_POSITION_KEY, "digest", "tokens"))


def _node_id_sql(depth: str, low: str, high: str) -> str:
    return f"unhex(md5(concat_ws(',', {depth}, {low}, {high})))"


def _build_prefixes(numbered_df: DataFrame, conv_ids_df: DataFrame) -> DataFrame:
    """Return the ``node``, ``parent`` and last-turn ``tokens`` of every conversation prefix, starting at depth 0."""
    hashes = {
        f"{half}_step": xxhash64(lit(half), "depth", "digest").cast("decimal(19, 0)")
        for half in _HASH_HALVES
    }
    turn_hashes_df = numbered_df.select(
        *_POSITION_KEY, "tokens", *(value.alias(name) for name, value in hashes.items())
    )
    running_sums_df = with_running_totals(
        turn_hashes_df,
        ["conv_id"],
        ["depth"],
        {half: f"{half}_step" for half in _HASH_HALVES},
    )
    non_root_df = running_sums_df.selectExpr(
        *_POSITION_KEY,
        f"{_node_id_sql('depth', 'low', 'high')} AS node",
        f"{_node_id_sql('depth - 1', 'low - low_step', 'high - high_step')} AS parent",
        "tokens",
    )
    return non_root_df.union(
        conv_ids_df.selectExpr(
            "conv_id", "0L", _node_id_sql("0", "0", "0"), "binary(NULL)", "0L"
        )
    )


@dataclass(frozen=True)
class _SubtreeRollup:
    """Sums ``_TOTAL_COLUMNS`` over subtrees. Input rows identify a node by ``depth`` and any member's ``conv_id``."""

    prefixes: DataFrame
    deepest: int
    band_height: int

    def subtree_totals(self, values_df: DataFrame, stride: int = 1) -> DataFrame:
        """Compute subtree totals for the nodes at every ``stride``-th depth. Each must have a row in ``values_df``."""
        band_span = stride * self.band_height
        band_root_sql = f"depth - depth % {band_span}L"
        if self.deepest >= band_span:
            root_totals_df = self.subtree_totals(
                self._added_at(values_df, f"array({band_root_sql})"), band_span
            )
            propagated_df = root_totals_df.filter("depth > 0").selectExpr(
                "conv_id", f"depth - {stride}L AS depth", *_TOTAL_COLUMNS
            )
            values_df = values_df.select(*_POSITION_KEY, *_TOTAL_COLUMNS).union(
                propagated_df
            )
        return self._added_at(values_df, f"sequence({band_root_sql}, depth, {stride}L)")

    def _added_at(self, values_df: DataFrame, depths_sql: str) -> DataFrame:
        """Sum each row into its ancestors at the given depths. Partial aggregation before each shuffle avoids skew."""
        sums = [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
        exploded_df = (
            values_df.selectExpr(
                "conv_id", f"explode({depths_sql}) AS depth", *_TOTAL_COLUMNS
            )
            .groupBy(*_POSITION_KEY)
            .agg(*sums)
        )
        with_nodes_df = exploded_df.join(
            self.prefixes.select(*_POSITION_KEY, "node"), _POSITION_KEY
        )
        return with_nodes_df.groupBy("node", "depth").agg(
            F.min("conv_id").alias("conv_id"), *sums
        )


def _aggregate_nodes(prefixes_df: DataFrame) -> DataFrame:
    """Aggregate prefixes into one row per node, with every column except the subtree totals."""
    nodes_df = materialize(
        prefixes_df.groupBy("node", "parent", "depth").agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            F.max("tokens").alias("tokens"),
        )
    )
    child_counts_df = nodes_df.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    parents_df = nodes_df.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    with_parents_df = salted_lookup(
        nodes_df, parents_df, ["parent"], by="node", how="left"
    )
    return materialize(
        lookup(with_parents_df, child_counts_df, ["node"]).fillna({"n_children": 0})
    )


def build_trie(
    numbered_df: DataFrame,
    conversations_df: DataFrame | None = None,
    band_height: int = 32,
) -> PrefixTrie:
    """Build the trie from the materialized output of ``number_turns``.

    ``conversations_df`` may supply additional ``conv_id`` values; conversations without turns belong to the root and
    terminate there. With no conversations, the trie has no nodes, not even a root.
    """
    if band_height < 2:
        raise ValueError("a band must be at least two levels high")
    conv_ids_df = numbered_df.select("conv_id")
    if conversations_df is not None:
        conv_ids_df = conv_ids_df.union(
            conversations_df.select(col("conv_id").cast("long")).dropna()
        )
    prefixes_df, metrics = materialize_with_metrics(
        _build_prefixes(numbered_df, conv_ids_df.distinct()), deepest=F.max("depth")
    )

    nodes_df = _aggregate_nodes(prefixes_df)
    node_values_df = nodes_df.selectExpr(
        *_POSITION_KEY,
        "IF(n_children = 0, 1L, 0L) AS n_leaves",
        "(n_convs - 1) * tokens AS saved_tokens",
    )
    totals_df = _SubtreeRollup(
        prefixes_df, metrics["deepest"] or 0, band_height
    ).subtree_totals(node_values_df)
    with_totals_df = nodes_df.join(
        totals_df.select("node", *_TOTAL_COLUMNS), "node"
    ).select(
        "node",
        *_POSITION_KEY,
        "parent",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *_TOTAL_COLUMNS,
    )
    return PrefixTrie(
        with_totals_df,
        prefixes_df.groupBy("conv_id").agg(max_by("node", "depth").alias("node")),
    )


def prefix_trie(
    turns_df: DataFrame, tokens: Column | None = None, band_height: int = 32
) -> PrefixTrie:
    """Build the trie from ``conv_id``, ``turn``, ``role`` and ``text`` rows. See ``number_turns`` for edge cases."""
    return build_trie(number_turns(turns_df, tokens), band_height=band_height)
