"""Derive due dates from customer terms, accounting dates and the fiscal calendar.

====================  ============================================  =====================================
rule                  applies to                                    due date
====================  ============================================  =====================================
unknown_customer      customer not in the customer master           null
no_terms              unknown terms                                 null
month_end             month-end terms                               close of the document date's period
statement             statement terms, with an accounting date      close of the accounting date's period
old_document          statement terms, older than all statements    28th of the document's month
awaiting_statement    statement terms otherwise                     null until a statement arrives
net_days              any other terms                               document date plus ``terms`` days
====================  ============================================  =====================================
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, isnotnull, isnull, lit, when

from duebook import rules
from duebook.functions.dates import month_start, timestamp
from duebook.operators.joins import lookup
from duebook.operators.merge import update_where
from duebook.operators.periods import period_lookup


def derive_due_dates(
    items: DataFrame,
    customers: DataFrame,
    calendar: DataFrame,
    oldest_statement_day: date | None,
) -> DataFrame:
    """Add ``due_rule`` and the resulting ``derived_duedate`` to each item, using current customer terms."""
    terms = col("terms")
    docdate = col("docdate")
    rule = col("due_rule")
    rule_expr = (
        when(terms.isNull(), "unknown_customer")
        .when(terms == rules.UNKNOWN_TERMS, "no_terms")
        .when(terms.isin(*rules.MONTH_END_TERMS), "month_end")
        .when(~terms.isin(*rules.STATEMENT_TERMS), "net_days")
        .when(isnotnull("k84acctdate"), "statement")
        .when(docdate < lit(oldest_statement_day), "old_document")
        .otherwise("awaiting_statement")
    )
    lookup_date = when(rule == "month_end", docdate).when(
        rule == "statement", col("k84acctdate")
    )
    due_date_expr = (
        when(rule == "net_days", date_add(docdate, terms))
        .when(
            rule == "old_document",
            date_add(month_start(docdate), rules.OLD_DOCUMENT_DUE_DAY - 1),
        )
        .otherwise(col("closedate"))
    )
    customer_terms = customers.select("custid", "terms").fillna(
        {"terms": rules.UNKNOWN_TERMS}
    )
    with_rules = lookup(items, customer_terms, ["custid"]).withColumn(
        "due_rule", rule_expr
    )
    with_due_dates = period_lookup(with_rules, lookup_date, calendar).withColumn(
        "derived_duedate", due_date_expr
    )
    return with_due_dates.selectExpr(*items.columns, "due_rule", "derived_duedate")


def set_due_dates(
    items: DataFrame,
    customers: DataFrame,
    calendar: DataFrame,
    oldest_statement_day: date | None,
    as_of: datetime,
    rebuild: bool = False,
) -> DataFrame:
    """Fill missing due dates, also overwriting existing ones if ``rebuild``, and set ``lastmod`` on updated items.

    Items with no derived due date keep their current values. Adds ``due_rule`` and ``old_duedate``.
    """
    derived = derive_due_dates(items, customers, calendar, oldest_statement_day)
    can_update = lit(True) if rebuild else isnull("duedate")
    return update_where(
        derived.withColumn("old_duedate", col("duedate")),
        can_update & isnotnull("derived_duedate"),
        {"duedate": col("derived_duedate"), "lastmod": timestamp(as_of)},
    ).drop("derived_duedate")
