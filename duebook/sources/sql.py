"""DuckDB SQL equivalent of the source query, used as a reference in tests."""

SCAN_TABLE = (
    "SELECT * FROM ledger_heads WHERE inpdate >= TIMESTAMP '2016-06-27 06:00:00'"
)
