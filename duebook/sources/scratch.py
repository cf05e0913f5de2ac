"""Materialize intermediate DataFrames in the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from duebook.session import default_settings
from duebook.sources.files import Location, OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Shuffle files are not needed once the result is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Dictionary encoding and statistics take half of the Parquet write time and do not pay off for full scans.
PLAIN_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}

_application_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def _get_application_folder(spark: SparkSession) -> Location:
    app_id = spark.sparkContext.applicationId
    parent = get_shared_folder(spark)
    if (app_id, parent) not in _application_folders:
        folder = OwnedFolder(
            Location(spark, parent), f"duebook-{app_id}-{uuid.uuid4().hex[:8]}"
        )
        folder.remove_on_exit()
        _application_folders[app_id, parent] = folder.path
    return Location(spark, _application_folders[app_id, parent])


def new_scratch_location(spark: SparkSession) -> Location:
    """Return a unique path in the shared folder. Its contents are deleted when the application exits."""
    return _get_application_folder(spark) / uuid.uuid4().hex


def _write_and_reload(rows: DataFrame, location: Location, **options: str) -> DataFrame:
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**options).parquet(location.path)
    return location.spark.read.schema(rows.schema).parquet(location.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they are computed only once.

    This truncates the lineage and gives the planner the actual size of the result.
    """
    return _write_and_reload(rows, new_scratch_location(rows.sparkSession))


@contextmanager
def materialized(
    rows: DataFrame, reader: SparkSession | None = None, **options: str
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the context exits. Intended for long-running applications.

    The result is bound to the ``reader`` session, or by default to the session of ``rows``. ``options`` are passed
    to the Parquet writer.
    """
    folder = OwnedFolder(
        _get_application_folder(reader or rows.sparkSession), uuid.uuid4().hex
    )
    try:
        yield _write_and_reload(rows, folder / "rows", **options)
    finally:
        folder.remove()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get
