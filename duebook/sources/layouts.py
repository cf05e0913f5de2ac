"""Table partitioning and bucketing, so downstream jobs can prune partitions or join without a shuffle."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date, trunc
from pyspark.sql.types import StructField, StructType

from duebook.schemas import DATE
from duebook.sources.files import Location, OwnedFolder

_PERIOD_COLUMN = "period_start"


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through the catalog. The table is external, so dropping it keeps the data files.
    """
    table_name = f"duebook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class StorageLayout:
    """A table's file layout: unpartitioned, bucketed by ``key``, or partitioned by day or month of ``dated_by``."""

    key: Sequence[str] = ()
    buckets: int = 0
    dated_by: str | None = None
    monthly: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "key", tuple(self.key))

    @classmethod
    def bucketed(cls, spark: SparkSession, key: Sequence[str]) -> Self:
        """Create a layout with one bucket per shuffle partition of the session."""
        return cls(key, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition so each bucket is written by one task. Otherwise, every task writes a file per bucket."""
        return df.repartition(self.buckets, *self.key) if self.buckets else df

    def write(self, df: DataFrame, folder: Location) -> None:
        """Write to ``folder``, which must either not exist or be an empty folder created by the current run."""
        mode = "append" if isinstance(folder, OwnedFolder) else "error"
        if self.buckets:
            with _temporary_catalog_table(df.sparkSession) as table_name:
                df.write.bucketBy(self.buckets, *self.key).saveAsTable(
                    table_name, "parquet", path=folder.uri()
                )
        elif self.dated_by:
            day = to_date(self.dated_by)
            with_period_df = df.withColumn(
                _PERIOD_COLUMN, trunc(day, "month") if self.monthly else day
            )
            with_period_df.write.parquet(folder.path, mode, partitionBy=_PERIOD_COLUMN)
        else:
            df.write.parquet(folder.path, mode)

    def read(
        self, folder: Location, schema: StructType, since: datetime | None = None
    ) -> DataFrame:
        """Read the table. If ``since`` is given, prune the date partitions that lie entirely before it."""
        spark = folder.spark
        if not self.dated_by:
            return spark.read.schema(schema).parquet(folder.path)
        df = spark.read.schema(
            StructType([*schema, StructField(_PERIOD_COLUMN, DATE)])
        ).parquet(folder.path)
        if since:
            first_period = since.date().replace(day=1) if self.monthly else since.date()
            df = df.filter(
                f"{_PERIOD_COLUMN} IS NULL OR {_PERIOD_COLUMN} >= DATE '{first_period}'"
            )
        return df.drop(_PERIOD_COLUMN)

    def read_for_join(self, folder: Location, schema: StructType) -> DataFrame:
        """Like ``read``, but expose any bucketing to the planner, at the cost of a temporary catalog table."""
        if not self.buckets:
            return self.read(folder, schema)
        path = folder.uri().replace("\\", "\\\\").replace("'", "\\'")
        storage_ddl = f"USING parquet CLUSTERED BY ({', '.join(self.key)}) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        with _temporary_catalog_table(folder.spark) as table_name:
            folder.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) {storage_ddl}"
            )
            return folder.spark.table(table_name)
