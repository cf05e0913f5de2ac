"""Streaming query helpers and table sinks that write each micro-batch exactly once."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from duebook.operators.ranking import first_per_key
from duebook.session import default_settings
from duebook.sources.files import Location
from duebook.sources.scratch import PLAIN_PARQUET_OPTIONS, materialized

CHECKPOINT_FOLDER = "checkpoint"

# RocksDB keeps state on executor disks instead of the heap, and changelog checkpointing uploads only changed keys.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_query(
    writer: DataStreamWriter, output_dir: Location, trigger_interval: str | None = None
) -> StreamingQuery:
    """Process the available data and stop, or keep running at a ``trigger_interval`` such as ``"5 minutes"``.

    The checkpoint is stored in ``output_dir`` alongside the tables, and a restart resumes from it.
    """
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(output_dir.spark, _STATE_STORE_SETTINGS):
        return configured_writer.start(
            checkpointLocation=(output_dir / CHECKPOINT_FOLDER).path
        )


def start_update_query(
    aggregation: DataFrame,
    output_dir: Location,
    on_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run an aggregation in update mode via ``start_query``. ``on_batch`` receives the changed rows and batch ID."""

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        # Each action on the batch would update the state again, while running no action would leave it stale. A
        # materialized copy can be read repeatedly, and outside the stream's session its joins are planned with AQE.
        with materialized(
            changes, output_dir.spark, **PLAIN_PARQUET_OPTIONS
        ) as materialized_changes:
            on_batch(materialized_changes, batch_id)

    return start_query(
        aggregation.writeStream.outputMode("update").foreachBatch(process_batch),
        output_dir,
        trigger_interval,
    )


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by ``batch``. If ``key`` is set, reads return the latest row per key."""

    root: Location
    key: Sequence[str] = ()

    def exists(self) -> bool:
        return (self.root / "batch=0").exists()

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch atomically and idempotently. Replaying a batch is a no-op."""
        partition_dir = self.root / f"batch={batch_id}"
        if not partition_dir.exists():
            temp_dir = self.root / f"_{uuid.uuid4().hex}"
            df.write.parquet(temp_dir.path)
            temp_dir.rename(partition_dir)

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"no batch has been written to {self.root}")
        df = self.root.spark.read.parquet(self.root.literal())
        if self.key:
            # Repartition first: keys are unique within a batch, so a pre-shuffle sort would eliminate almost no rows.
            df = first_per_key(df.repartition(*self.key), self.key, [desc("batch")])
        return df.drop("batch")
