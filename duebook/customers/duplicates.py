"""Detect likely duplicate clients in the customer master.

Two clients are linked if they have the same street and postcode, or the same city and a fuzzy name match. Clients with
the same address, or the same city and name, form an equivalence class. Classes are counted and linked through their
minimum ids, so an address shared by thousands of clients needs only a linear number of rows, and no link is missed.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    expr,
    length,
    levenshtein,
    lit,
    nullif,
    regexp_replace,
    translate,
)

from duebook import rules
from duebook.operators.graph import connected_components
from duebook.operators.joins import lookup
from duebook.operators.ranking import first_per_key
from duebook.sources.scratch import materialize

_MAX_EDIT_DISTANCE = 2
_ASCII_NON_ALNUM_PATTERN = r"[\p{ASCII}&&[^a-z0-9]]"
# Prefix length for candidate generation, which bounds the variants per name. Matches are verified on the full name.
_INDEXED_CHARACTERS = 40


def _normalize_text(name: str) -> Column:
    """Lowercase ASCII letters and strip non-alphanumeric ASCII characters. Return null if the result is empty."""
    lowercased = translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return nullif(
        regexp_replace(lowercased, _ASCII_NON_ALNUM_PATTERN, ""), lit("")
    ).alias(name)


def _with_equivalence_class(
    clients: DataFrame, class_col: str, columns: list[str]
) -> DataFrame:
    """Add the minimum id (``class_col``) and size (``<class_col>_size``) per ``columns`` group, skipping null keys."""
    grouped = clients.dropna(subset=columns).groupBy(*columns)
    class_stats = grouped.agg(
        F.min("custid").alias(class_col), count("*").alias(f"{class_col}_size")
    )
    return lookup(clients, class_stats, columns, spread_nulls_by=["custid"])


def _find_similar_names(names: DataFrame) -> DataFrame:
    """Return similar name classes within a city as (``namesakes``, ``near``, ``near_size``), in both directions.

    Uses symmetric-delete blocking: two strings within edit distance two can be made equal by deleting at most two
    characters from each, as can their prefixes. Only very similar names are compared, regardless of city size.
    """
    variants = names.selectExpr(
        "namesakes", "city", f"left(name, {_INDEXED_CHARACTERS}) AS variant", "0 AS cut"
    )
    for _ in range(_MAX_EDIT_DISTANCE):
        # Deletions are applied left to right; a deletion at the end of the string is a no-op.
        variants = variants.withColumn(
            "cut", expr("explode(sequence(cut, length(variant)))")
        )
        variants = variants.withColumn(
            "variant", expr("concat(left(variant, cut), substring(variant, cut + 2))")
        )
    keys = (
        variants.selectExpr("xxhash64(city, variant) AS key", "namesakes")
        .repartition("key")
        .distinct()
    )
    candidates = (
        keys.join(keys.toDF("key", "near"), "key")
        .filter("namesakes != near")
        .drop("key")
        .distinct()
    )
    near_exprs = (
        "namesakes AS near",
        "city AS near_city",
        "name AS near_name",
        "namesakes_size AS near_size",
    )
    near_names = names.selectExpr(*near_exprs)
    pairs = lookup(
        lookup(candidates, names, ["namesakes"], "inner"), near_names, ["near"], "inner"
    )
    matches = pairs.filter(
        (col("city") == col("near_city"))
        & (levenshtein("name", "near_name") <= _MAX_EDIT_DISTANCE)
    )
    return matches.select("namesakes", "near", "near_size")


def _with_link_counts(clients: DataFrame, similar_names: DataFrame) -> DataFrame:
    """Add ``link_count``: address matches plus name matches, minus the clients that match on both."""
    keys = ["address", "namesakes"]
    near_counts = similar_names.groupBy("namesakes").agg(
        F.sum("near_size").alias("near_count")
    )
    groups = (
        clients.filter("address_size > 1 AND namesakes IS NOT NULL")
        .groupBy(*keys)
        .agg(count("*").alias("size"))
    )
    neighbours = lookup(groups.drop("size"), similar_names, ["namesakes"], "inner")
    near_groups = lookup(
        neighbours,
        groups.withColumnRenamed("namesakes", "near"),
        ["address", "near"],
        "inner",
    )
    overlaps = groups.selectExpr(*keys, "size - 1 AS size").union(
        near_groups.select(*keys, "size")
    )
    overlap_counts = overlaps.groupBy(*keys).agg(F.sum("size").alias("both"))

    joined = lookup(clients, near_counts, ["namesakes"], spread_nulls_by=["custid"])
    count_expr = "nvl(address_size - 1, 0) + nvl(namesakes_size - 1, 0) + nvl(near_count, 0) - nvl(`both`, 0)"
    return lookup(joined, overlap_counts, keys, spread_nulls_by=["custid"]).withColumn(
        "link_count", expr(count_expr)
    )


def find_duplicate_clients(customers: DataFrame) -> DataFrame:
    """Return each linked client's ``custid``, its group's ``survivor_id`` and ``group_size``, and its ``link_count``.

    Matching ignores ASCII case and punctuation, skips empty values, and allows an edit distance of two on names. Each
    group is a connected component. Its survivor is the most recently active member, with ties broken by lowest id.
    """
    is_client = (length("custid") == rules.CLIENT_ID_LENGTH) | col("custid").startswith(
        rules.WHOLE_CODE_PREFIX
    )
    match_columns = map(_normalize_text, ["name", "add1", "city", "postcode"])
    normalized = customers.filter(is_client).select(
        "custid", "lastaract", *match_columns
    )
    with_address_class = materialize(
        _with_equivalence_class(normalized, "address", ["add1", "postcode"])
    )
    clients = materialize(
        _with_equivalence_class(with_address_class, "namesakes", ["city", "name"])
    )
    similar_names = materialize(
        _find_similar_names(clients.filter("custid = namesakes"))
    )

    linked = _with_link_counts(clients, similar_names).filter("link_count > 0")
    class_edges = clients.selectExpr(
        "custid AS a", "explode(array(address, namesakes)) AS b"
    )
    edges = class_edges.union(similar_names.select("namesakes", "near"))
    members = materialize(
        connected_components(
            linked.selectExpr("custid AS node", "lastaract", "link_count"), edges
        )
    )
    survivors = first_per_key(
        members, ["component"], [desc_nulls_last("lastaract"), "node"]
    )
    group_sizes = members.groupBy("component").agg(count("*").alias("group_size"))
    groups = survivors.selectExpr("component", "node AS survivor_id").join(
        group_sizes, "component"
    )
    enriched = lookup(members, groups, ["component"], "inner")
    return enriched.selectExpr(
        "node AS custid", "survivor_id", "group_size", "link_count"
    )
