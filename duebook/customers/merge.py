"""Merge the overlay into the ledger customers. Both inputs must have one row per id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    map_from_arrays,
    when,
    zip_with,
)

from duebook.rules import UNKNOWN_TERMS
from duebook.schemas import CUSTOMER_ATTRIBUTES

_COMPARISONS = ("agree", "conflict", "ledger_only", "overlay_only", "both_null")


def _join_overlay(base: DataFrame, overlay: DataFrame, how: str) -> DataFrame:
    """Join each base row to its overlay row, nested in an ``overlay`` struct. Missing overlay attributes are null."""
    aligned_overlay = base.limit(0).unionByName(overlay, allowMissingColumns=True)
    nested_overlay = aligned_overlay.selectExpr(
        "custid", f"struct({', '.join(CUSTOMER_ATTRIBUTES)}) AS overlay"
    )
    return base.join(nested_overlay, "custid", how)


def merge_customers(
    base: DataFrame, overlay: DataFrame, by_field: bool = False
) -> DataFrame:
    """Return one row per base customer, using the overlay's attributes where the id matches.

    By default the overlay replaces the entire row, so its nulls overwrite ledger values. With ``by_field``,
    null overlay values fall back to the ledger.
    """
    if by_field:
        attributes = [
            f"coalesce(overlay.{name}, {name}) AS {name}"
            for name in CUSTOMER_ATTRIBUTES
        ]
    else:
        attributes = [
            f"IF(overlay IS NULL, {name}, overlay.{name}) AS {name}"
            for name in CUSTOMER_ATTRIBUTES
        ]
    merged = _join_overlay(base, overlay, "left").selectExpr("custid", *attributes)
    return merged.fillna({"terms": UNKNOWN_TERMS})


def _compare(ledger: Column, overlay: Column) -> Column:
    return (
        when(ledger == overlay, "agree")
        .when(ledger != overlay, "conflict")
        .when(ledger.isNotNull(), "ledger_only")
        .when(overlay.isNotNull(), "overlay_only")
        .otherwise("both_null")
    )


def count_source_conflicts(base: DataFrame, overlay: DataFrame) -> DataFrame:
    """Count the comparison outcomes per attribute for customers present in both sources."""

    def build_array(template: str) -> Column:
        return expr(f"array({', '.join(map(template.format, CUSTOMER_ATTRIBUTES))})")

    outcomes = zip_with(
        build_array("string({})"), build_array("string(overlay.{})"), _compare
    )
    # An all-null row affects no counts, but ensures every attribute appears even if the sources share no customers.
    placeholder_row = base.sparkSession.range(1, numPartitions=1).select(
        build_array("string(NULL)")
    )
    compared = (
        _join_overlay(base, overlay, "inner")
        .select(outcomes.alias("outcomes"))
        .union(placeholder_row)
    )
    return (
        compared.select(
            explode(map_from_arrays(build_array("'{}'"), "outcomes")).alias(
                "attribute", "outcome"
            )
        )
        .groupBy("attribute")
        .agg(
            *(
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in _COMPARISONS
            )
        )
    )
