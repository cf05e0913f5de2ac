"""Merge and table maintenance operators. Each takes the current table and returns the updated table.

Sources must have one row per key, which ``constraints.check_constraints`` establishes. A null in a source row
is treated like any other value and overwrites the existing one.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from duebook.functions.dates import timestamp
from duebook.operators.joins import lookup, filter_new_keys, exclude_keys


def stamp_lastmod(df: DataFrame, as_of: datetime) -> DataFrame:
    """Set ``lastmod`` to this run's timestamp so that the delta feeds pick up the rows."""
    return df.withColumn("lastmod", timestamp(as_of))


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Insert source rows with new keys, and replace target rows that have a matching source row.

    Columns missing from the source become null. If ``columns`` is given, only those are updated in existing rows.
    Otherwise, target rows that cannot match a source row are not shuffled, regardless of the source's size.
    """
    if columns is not None:
        return insert_missing(update_from(target, source, key, columns), source, key)
    return exclude_keys(target, source, key).unionByName(
        source, allowMissingColumns=True
    )


def insert_missing(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    known: DataFrame | None = None,
) -> DataFrame:
    """Insert source rows with new keys, leaving existing rows unchanged (first write wins).

    If ``target`` is only the retained part of a table, pass the full table as ``known``; only its keys are read.
    """
    inserts_df = filter_new_keys(source, target if known is None else known, key)
    return target.unionByName(inserts_df, allowMissingColumns=True)


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply a SQL-style ``UPDATE``. The condition and all assignments are evaluated against the original row."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    columns: Sequence[str],
    where: Column | None = None,
    spread_nulls_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite ``columns`` in the target rows that match a source row and satisfy ``where``. Never inserts rows."""
    updates_df = source.select(*on, struct(*columns).alias("_update"))
    is_matched = isnotnull("_update")
    return update_where(
        lookup(target, updates_df, on, spread_nulls_by=spread_nulls_by),
        is_matched if where is None else is_matched & where,
        {name: col(f"_update.{name}") for name in columns},
    ).drop("_update")


def diff_tables(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compare two tables on ``columns`` using null-safe equality.

    The result has one row per key, with the columns of ``old_df``. The compared columns hold the new values, or
    the old ones if the row was deleted; any others keep their old values. ``flag`` is ``new``, ``changed``,
    ``deleted`` or ``identical``, and ``changed_columns`` lists the columns that differ in a changed row.
    """
    struct_sql = f"struct({', '.join(columns)})"
    before_df = old_df.selectExpr(
        *(name for name in old_df.columns if name not in columns),
        f"{struct_sql} AS _old",
    )
    joined_df = before_df.join(
        new_df.selectExpr(*key, f"{struct_sql} AS _new"), list(key), "full_outer"
    ).selectExpr(
        "*",
        "coalesce(_new, _old) AS _latest",
        """CASE WHEN _old IS NULL THEN 'new'
                WHEN _new IS NULL THEN 'deleted'
                WHEN _old = _new THEN 'identical'
                ELSE 'changed' END AS flag""",
    )
    changed_cols_sql = ", ".join(
        f"IF(_old.{name} <=> _new.{name}, NULL, '{name}')" for name in columns
    )
    return joined_df.selectExpr(
        *(f"_latest.{name}" if name in columns else name for name in old_df.columns),
        "flag",
        f"IF(flag = 'changed', array_join(array_compact(array({changed_cols_sql})), ','), NULL) AS changed_columns",
    )


def apply_changes(diff_df: DataFrame, audit_cols: Mapping[str, Column]) -> DataFrame:
    """Build the updated table from a ``diff_tables`` result, setting ``audit_cols`` on new and changed rows.

    Deleted rows are retained because historical records still reference them.
    """
    return update_where(diff_df, col("flag").isin("new", "changed"), audit_cols).drop(
        "flag", "changed_columns"
    )


def apply_retention(df: DataFrame, column: str, cutoff: datetime) -> DataFrame:
    """Drop rows dated strictly before ``cutoff``. Rows with a null date are retained."""
    return df.filter(isnull(column) | (col(column) >= timestamp(cutoff)))
