"""Validation of unique key, not-null and maximum length constraints, which Parquet does not enforce."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, first

from duebook.operators.joins import lookup
from duebook.schemas import Table


class Rule(NamedTuple):
    """A validation rule. ``test`` (true on violation) and ``found`` (the observed value) are SQL expressions."""

    violation: str
    column: str | None
    test: str
    found: str = "NULL"

    def report(self) -> str:
        column = f"'{self.column}'" if self.column else "NULL"
        fields = f"'{self.violation}' AS violation, string({column}) AS column_name, bigint({self.found}) AS found"
        return f"IF({self.test}, struct({fields}), NULL)"


def _build_rules(table: Table) -> list[Rule]:
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in table.key)
    rules = (
        [Rule("repeated_key", None, f"_variants > 1 AND {key_not_null}", "_variants")]
        if table.key
        else []
    )
    for field in table.fields:
        if field.required:
            rules.append(Rule("missing", field.name, f"{field.name} IS NULL"))
        if field.width:
            length = f"length({field.name})"
            rules.append(
                Rule("too_wide", field.name, f"{length} > {field.width}", length)
            )
    return rules


def _passes_rules(rules: Sequence[Rule]) -> Column:
    has_violation = " OR ".join(f"({rule.test})" for rule in rules) or "false"
    return expr(f"({has_violation}) IS NOT TRUE")


def _add_key_variants(df: DataFrame, key: Sequence[str]) -> DataFrame:
    distinct_df = df.distinct()
    duplicate_keys_df = (
        distinct_df.groupBy(*key)
        .agg(count("*").alias("_variants"))
        .filter("_variants > 1")
    )
    # A null-safe join keeps null filters out of the second branch, so both branches reuse the same shuffle.
    return lookup(distinct_df, duplicate_keys_df, key, nulls_match=True)


def check_constraints(df: DataFrame, table: Table) -> DataFrame:
    """Flag each row as valid or invalid for ``table``, for use by ``get_valid_rows`` and ``get_rejected_rows``.

    A row is valid if its required columns are non-null, no text is too long and no different row shares its key.
    Exact duplicates count once. A table without a key is validated row by row, with no shuffle.
    """
    counted_df = _add_key_variants(df, table.key) if table.key else df
    return counted_df.withColumn("_fits", _passes_rules(_build_rules(table)))


def select_valid_columns(
    df: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Return the key and ``columns`` of the valid rows, for callers that do not need the rejected rows.

    The other columns are shuffled only as a 64-bit hash, which detects conflicting rows with the same key.
    """
    row_hash = expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in df.columns)})"
    )
    flagged_df = df.withColumns(
        {
            "_fingerprint": row_hash,
            "_fits": _passes_rules(_build_rules(table.without_key())),
        }
    )
    return get_valid_rows(
        flagged_df.groupBy(*table.key).agg(
            *(first(name).alias(name) for name in columns),
            expr("every(_fits) AND min(_fingerprint) = max(_fingerprint) AS _fits"),
        )
    )


def get_valid_rows(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter("_fits").drop("_fits", "_variants")


def with_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``violations`` array with a (violation, column_name, found) struct for each rule the row violates."""
    return df.withColumn(
        "violations",
        expr(f"array_compact(array({', '.join(map(Rule.report, rules))}))"),
    )


def get_rejected_rows(checked_df: DataFrame, table: Table) -> DataFrame:
    """Return the invalid rows with all their original columns and their ``violations``."""
    return with_violations(checked_df.filter("NOT _fits"), _build_rules(table)).drop(
        "_fits", "_variants"
    )
