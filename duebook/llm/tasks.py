"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

import gc
import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.sources.scratch import new_scratch_location

Columns = Sequence[np.ndarray | pa.Array | pa.ChunkedArray | list]
Built = TypeVar("Built")

# Small enough that a slice's per-word arrays fit in the CPU cache.
SLICE_BYTES = 2**20

# The JVM and the worker each hold several copies of a batch, so lower Spark's 64 MB default unless explicitly set.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "7680k"

_shipped_app_ids: set[str] = set()


def _iter_module_sources(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def _ship_library(spark: SparkSession) -> None:
    """Ship this package as a zip so executors can import it without having it installed."""
    if spark.sparkContext.applicationId in _shipped_app_ids:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, source in _iter_module_sources(files("duebook"), "duebook"):
            archive.writestr(path, source)
    scratch_dir = new_scratch_location(spark)
    name = f"duebook-{scratch_dir.name}.zip"
    scratch_dir.write_file(name, buffer.getvalue())
    spark.sparkContext.addPyFile((scratch_dir / name).uri())
    _shipped_app_ids.add(spark.sparkContext.applicationId)


@lru_cache(maxsize=1)
def kept_in_worker(build: Callable[[bytes], Built], content: bytes) -> Built:
    """Build an expensive object, such as a tokenizer, and cache it in the worker across tasks of one operation."""
    return build(content)


@lru_cache(maxsize=1)
def _release_memory_on_switch(operation: uuid.UUID) -> None:
    """Release the previous operation's memory when a reused worker switches to a different operation."""
    kept_in_worker.cache_clear()
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _new_operation(spark: SparkSession) -> uuid.UUID:
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return uuid.uuid4()


def _make_table_builder(schema: str | StructType) -> Callable[[Columns], pa.Table]:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: pa.Table.from_arrays(list(columns), schema=arrow_schema)


def iter_batch_slices(
    batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    end_offsets = np.cumsum(
        pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(batch):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets,
                    size + (end_offsets[start - 1] if start else 0),
                    "right",
                )
            ),
        )
        yield batch.slice(start, stop - start)
        start = stop


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str | StructType,
    column: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to each partition, in slices of at most ``size`` bytes of ``column`` or one oversized row."""
    operation = _new_operation(df.sparkSession)
    to_table = _make_table_builder(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory_on_switch(operation)
        for columns in function(
            batch_slice
            for batch in batches
            for batch_slice in iter_batch_slices(batch, column, size)
        ):
            yield from to_table(columns).to_batches()

    return df.mapInArrow(run, schema)


def map_slices(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    column: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``map_partitions``, but call ``function`` once per slice."""
    return map_partitions(df, partial(map, function), schema, column, size)


def map_groups(
    df: DataFrame,
    key_columns: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each group. The caller must choose ``key_columns`` that keep group sizes bounded."""
    operation = _new_operation(df.sparkSession)
    to_table = _make_table_builder(schema)

    def run(group: pa.Table) -> pa.Table:
        _release_memory_on_switch(operation)
        return to_table(function(group))

    return df.groupBy(*key_columns).applyInArrow(run, schema)


def computed_column(
    spark: SparkSession,
    function: Callable[[pa.RecordBatch], pa.Array],
    data_type: str,
    **inputs: Column,
) -> Column:
    """Apply ``function`` as an Arrow UDF over slices of the named ``inputs``, which must include ``text``."""
    operation = _new_operation(spark)
    names = list(inputs)

    def run(*columns: pa.Array) -> pa.Array:
        _release_memory_on_switch(operation)
        batch = pa.RecordBatch.from_arrays(list(columns), names)
        return pa.concat_arrays(
            [function(batch_slice) for batch_slice in iter_batch_slices(batch)]
        )

    # Mark the UDF nondeterministic so a downstream filter on its result does not re-evaluate it in a second worker.
    return arrow_udf(run, data_type).asNondeterministic()(*inputs.values())


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other columns are pruned and cannot collide with intermediate ones."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )
