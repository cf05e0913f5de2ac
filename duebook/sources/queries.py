"""Predefined queries over the raw source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from duebook.defaults import PREVIOUS_RUN
from duebook.sources.tables import ParquetSources

_ENTERED_SINCE_SQL = (
    "SELECT * FROM {ledger_heads} WHERE inpdate >= CAST(:since AS TIMESTAMP_NTZ)"
)


def scan_table(
    spark: SparkSession,
    data_dir: str,
    statement: str = _ENTERED_SINCE_SQL,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run SQL against the source tables. By default, return the documents entered since the previous run."""
    return ParquetSources(spark, data_dir).sql(
        statement, parameters or {"since": PREVIOUS_RUN.isoformat()}
    )
