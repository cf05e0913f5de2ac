"""DuckDB SQL reference implementations of the warehouse queries, used by the tests."""

from duebook.customers.sql import flatten_hierarchy_sql
from duebook.schemas import DATE, ITEM_MASTER, MONEY
from duebook.sqltext import listed

_EXACT_COPY_TEMPLATE = """
    SELECT '{0}' AS table_name, count(*) AS source_rows, count(*) AS warehouse_rows,
        (SELECT count(*) FROM (DESCRIBE {0}))::INT AS column_count, 0::BIGINT AS differing_rows
    FROM {0}"""

REPLICATE_TABLES = listed(
    ("item_master", "customer_master", "fiscal_calendar"),
    _EXACT_COPY_TEMPLATE,
    " UNION ALL ",
)

UPDATE_WAREHOUSE = flatten_hierarchy_sql(5)

_AMOUNT_COLUMNS = [field.name for field in ITEM_MASTER.fields if field.type == MONEY]
_DATE_COLUMNS = [field.name for field in ITEM_MASTER.fields if field.type == DATE]

BI_EXTRACT = f"""
    SELECT * REPLACE ({listed(_AMOUNT_COLUMNS, "{0}::VARCHAR::DOUBLE AS {0}")}, {listed(_DATE_COLUMNS, "{0}::TIMESTAMP AS {0}")})
    FROM item_master"""
