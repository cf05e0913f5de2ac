"""Statement file sources: landing folders, or a table with one row per file.

Both sources return lines with the same schema: ``file_path``, ``modified_at``, ``block``, ``position`` and ``line``.
Blocks are consecutive file splits of bounded size, and positions increase by one within a block, so a file
of any size can be parsed in parallel and its lines can still be numbered. Block boundaries may differ between
scans, so materialize the result before using positions more than once.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    split,
    substr,
    url_decode,
)

from duebook.session import TUNING_SETTINGS, default_settings, open_stream_with_settings
from duebook.sources.files import FileEntry, Location
from duebook.sources.scratch import new_scratch_location

_LINES_PER_BLOCK = 1_000_000
_FILES_AT_ONCE = 200_000
# By default, a file stream ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "3650000d"

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_MOUNTED_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1),
    "spark.sql.sources.ignoreDataLocality": "true",
}


class StatementSource(Protocol):
    def lines(self, file_filter: Column | None = None) -> DataFrame:
        """Return the lines of all files, optionally filtered on ``file_path`` and ``modified_at``."""


@dataclass(frozen=True)
class StatementArchive:
    """A table with the ``file_path``, ``modified_at`` and ``file_text`` of each file."""

    files: DataFrame

    def lines(self, file_filter: Column | None = None) -> DataFrame:
        files = self.files if file_filter is None else self.files.filter(file_filter)
        lines = files.select(
            "file_path", "modified_at", posexplode(split("file_text", "\n"))
        )
        return lines.selectExpr(
            "file_path",
            "modified_at",
            f"pos DIV {_LINES_PER_BLOCK} AS block",
            "pos AS position",
            "col AS line",
        )


@dataclass(frozen=True)
class LandingFolder:
    """Text files read recursively from ``root``. Paths are relative to it, and modification times are in UTC.

    Spark skips names that start with a dot or an underscore, so a single directory walk finds them. Hidden folders
    are passed to Spark explicitly, and selected hidden files are read from copies; the read fails if their total
    size exceeds ``max_copied_bytes``. Senders mark in-progress files with the ``._COPYING_`` suffix, following
    the Hadoop convention.
    """

    root: Location
    max_copied_bytes: int = 2**28

    def lines(self, file_filter: Column | None = None) -> DataFrame:
        """Read the lines of matching files. Other files are pruned from the listing and never opened or copied.

        With a filter, Spark receives explicit file paths, so it does not relist folders or index other files.
        """
        lines = self._read(
            ["_metadata.file_block_start AS block", "value AS line"], file_filter
        )
        return _coalesce_partitions(lines).withColumn(
            "position", monotonically_increasing_id()
        )

    def listing(self) -> DataFrame:
        """List the ``file_path`` and ``modified_at`` of fully written, non-empty files without opening them."""
        return reduce(
            DataFrame.union,
            [*map(self._as_table, self._walk_in_parts())] or [self._as_table([])],
        )

    def arrivals(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream ``file_path``, ``modified_at`` and ``file_text``, oldest first, with no limit on file age.

        Each path is emitted once, and ``hidden_files`` are excluded. Each file is one row, so one task reads it.
        """
        rate_limit_options = (
            {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
        )

        def read_stream(spark: SparkSession) -> DataFrame:
            reader = spark.readStream.options(
                recursiveFileLookup=True,
                maxFileAge=_UNLIMITED_FILE_AGE,
                **rate_limit_options,
            )
            files = reader.text(self.root.literal(), wholetext=True)
            return files.select(*_file_columns(self.root, ["value AS file_text"]))

        return _coalesce_partitions(
            open_stream_with_settings(
                self.root.spark, self._listing_settings(), read_stream
            )
        )

    def hidden_files(self) -> list[str]:
        """Return the paths of fully written, non-empty files that are hidden or inside a hidden folder."""
        paths = (entry.path for entry in self.root.walk() if _has_content(entry))
        return [path for path in paths if any(map(_is_hidden, path.split("/")))]

    def changed_since(self, seen_files: DataFrame) -> DataFrame:
        """Return each ``file_path`` modified since recorded in ``seen_files`` (URI ``path``, epoch ``timestamp``)."""
        seen_times = seen_files.select(
            _relative_path("path", self.root),
            _utc_time("timestamp * 1000").alias("seen_at"),
        )
        return (
            self.listing()
            .join(seen_times, "file_path")
            .filter("modified_at != seen_at")
            .select("file_path")
        )

    def _listing_settings(self) -> dict[str, str]:
        """Return the Spark file listing settings for the root's file system.

        Spark keeps its file index on the driver and by default collects every entry from the executors. Mounted
        folders are listed on the driver instead. Remote stores need a request per lookup, so executors list those.
        """
        return (
            _MOUNTED_LISTING_SETTINGS
            if self.root.uri().startswith("file:")
            else {
                _LISTING_PARALLELISM_SETTING: TUNING_SETTINGS[
                    _LISTING_PARALLELISM_SETTING
                ]
            }
        )

    def _read(self, columns: Sequence[str], file_filter: Column | None) -> DataFrame:
        reader = self.root.spark.read.format("text").options(
            lineSep="\n", recursiveFileLookup=True
        )
        paths, hidden_files = (
            self._find_all() if file_filter is None else self._find(file_filter)
        )
        with default_settings(self.root.spark, self._listing_settings()):
            visible_lines = reader.load([path.literal() for path in paths]).select(
                *_file_columns(self.root, columns)
            )
        if not hidden_files:
            return visible_lines
        scratch_dir = self._visible_copies(hidden_files)
        hidden_lines = reader.load(scratch_dir.literal()).select(
            *_file_columns(scratch_dir, columns)
        )
        return visible_lines.union(
            hidden_lines.withColumn(
                "file_path", regexp_replace("file_path", "(^|/)x", "$1")
            )
        )

    def _find_all(self) -> tuple[list[Location], list[FileEntry]]:
        """Return the folders to pass to Spark, and the hidden files in them that it would skip."""
        hidden_entries = [entry for entry in self.root.walk() if _is_hidden(entry.name)]
        folders = [
            self.root / entry.path
            for entry in hidden_entries
            if _is_skipped_folder(entry)
        ]
        return [self.root, *folders], list(filter(_has_content, hidden_entries))

    def _find(self, file_filter: Column) -> tuple[list[Location], list[FileEntry]]:
        """Split the matching files into paths that Spark can read and hidden files that it would skip."""
        files = list(self._passing(file_filter))
        visible_paths = [
            self.root / file.path for file in files if not _is_hidden(file.name)
        ]
        return visible_paths, [file for file in files if _is_hidden(file.name)]

    def _as_table(self, files: Iterable[FileEntry]) -> DataFrame:
        rows = [(file.path, file.modified_millis) for file in files]
        listing = self.root.spark.createDataFrame(
            rows, "file_path string, millis bigint"
        )
        return listing.select(
            "file_path", _utc_time("millis * 1000").alias("modified_at")
        )

    def _walk_in_parts(self) -> Iterator[list[FileEntry]]:
        files = filter(_has_content, self.root.walk())
        while chunk := list(islice(files, _FILES_AT_ONCE)):
            yield chunk

    def _passing(self, file_filter: Column) -> Iterator[FileEntry]:
        """Yield matching files, filtering in chunks to avoid holding years of file entries in memory."""
        for chunk in self._walk_in_parts():
            paths = {
                row.file_path
                for row in self._as_table(chunk)
                .filter(file_filter)
                .select("file_path")
                .collect()
            }
            yield from (file for file in chunk if file.path in paths)

    def _visible_copies(self, files: list[FileEntry]) -> Location:
        """Copy the files to a new scratch folder, prefixing each path segment with ``x`` to unhide it."""
        if sum(file.size for file in files) > self.max_copied_bytes:
            raise ValueError(
                f"too much lies in hidden files, such as {files[0].path}; give them plain names"
            )
        scratch_dir = new_scratch_location(self.root.spark)
        for file in files:
            (self.root / file.path).copy_file(
                scratch_dir / f"x{file.path.replace('/', '/x')}"
            )
        return scratch_dir


def _coalesce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to the session's parallelism, as Spark packs only a few dozen files per task, however small."""
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.coalesce(num_partitions)


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _is_skipped_folder(hidden_entry: FileEntry) -> bool:
    """Check whether Spark skips this hidden folder. It still reads those named like Parquet summary files."""
    return hidden_entry.is_folder and not hidden_entry.name.startswith(
        ("_metadata", "_common_metadata")
    )


def _has_content(entry: FileEntry) -> bool:
    return (
        not entry.is_folder and entry.size > 0 and not entry.path.endswith("._COPYING_")
    )


def _relative_path(uri: str, root: Location) -> Column:
    # A plus sign in a URI is literal, so escape it to stop url_decode from turning it into a space.
    encoded_path = regexp_replace(uri, "^[^:/]+:(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(path, lit(len(root.absolute_path()) + 2)).alias("file_path")


def _utc_time(epoch_micros: str) -> Column:
    return expr(
        f"timestampadd(MICROSECOND, {epoch_micros}, TIMESTAMP_NTZ '1970-01-01')"
    )


def _file_columns(root: Location, extra_columns: Sequence[str]) -> list[Column]:
    modified_at = _utc_time("unix_micros(_metadata.file_modification_time)").alias(
        "modified_at"
    )
    return [
        _relative_path("_metadata.file_path", root),
        modified_at,
        *map(expr, extra_columns),
    ]
