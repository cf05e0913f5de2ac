"""Folder and marker file operations on any file system accessible to the Spark session."""

from __future__ import annotations

import re
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache, cached_property
from os import PathLike
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_MAX_CONCURRENT_LISTINGS = 16
# A Py4J response larger than a few kilobytes can stall for 40 ms, so batch many small folders into one response.
_ENTRIES_AT_ONCE = 20_000


class FileEntry(NamedTuple):
    """Metadata for a file or folder. ``path`` is relative to the root of the walk."""

    path: str
    is_folder: bool
    size: int
    modified_millis: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


@cache
def _make_status_property_reader(
    spark: SparkSession, getter: str
) -> Callable[[JavaObject], list[str]]:
    """Build a function that maps ``getter`` over file statuses in the JVM, avoiding a slow Py4J call per file."""
    java_lang = spark._jvm.java.lang
    commons = spark._jvm.org.apache.commons
    method = java_lang.Class.forName("org.apache.hadoop.fs.FileStatus").getMethod(
        getter, None
    )
    transformer = java_lang.invoke.MethodHandleProxies.asInterfaceInstance(
        java_lang.Class.forName("org.apache.commons.collections4.Transformer"),
        java_lang.invoke.MethodHandles.publicLookup().unreflect(method),
    )
    collect = commons.collections4.CollectionUtils.collect
    join = commons.lang3.StringUtils.join
    return lambda statuses: join(collect(statuses, transformer), "\0").split("\0")


def _described(spark: SparkSession, listing: JavaObject) -> Iterator[tuple[str, ...]]:
    if len(listing):
        getters = "getPath", "isDirectory", "getLen", "getModificationTime"
        yield from zip(
            *(
                _make_status_property_reader(spark, getter)(listing)
                for getter in getters
            )
        )


class Location:
    """A path on one of the session's Hadoop file systems. Used for file management; data I/O goes through Spark."""

    def __init__(
        self, spark: SparkSession, path: str | PathLike, parent: Location | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}", parent=self)

    def __repr__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list[Location]:
        """List non-hidden entries sorted by name, or return an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return [
            self / name for name in sorted(names) if not name.startswith(("_", "."))
        ]

    def literal(self) -> str:
        """Return the path with glob metacharacters escaped."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)

    def walk(self) -> Iterator[FileEntry]:
        """Yield files and folders recursively, parents first, using one listing per folder and no per-file access."""
        queue = deque([""])
        with ThreadPoolExecutor(_MAX_CONCURRENT_LISTINGS) as pool:
            while queue:
                for prefix, (uri, is_folder, size, modified) in self._list_some(
                    queue, pool
                ):
                    entry = FileEntry(
                        prefix + uri.rpartition("/")[2],
                        is_folder == "true",
                        int(size),
                        int(modified),
                    )
                    if entry.is_folder:
                        queue.append(f"{entry.path}/")
                    yield entry

    def set_modified(self, epoch_millis: int) -> None:
        self._file_system.setTimes(self._hadoop_path, epoch_millis, -1)

    def copy_file(self, target: Location) -> None:
        """Copy this file to ``target``, preserving its modification time. The target must not exist."""
        source_fs = self._file_system
        copy = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy_args = (
            source_fs,
            self._hadoop_path,
            target._file_system,
            target._hadoop_path,
        )
        copy(*copy_args, False, False, source_fs.getConf())
        target.set_modified(
            source_fs.getFileStatus(self._hadoop_path).getModificationTime()
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def read_marker(self, name: str) -> str | None:
        """Return the contents of a marker file in this folder, or ``None`` if it does not exist."""
        marker = self / name
        if not marker.exists():
            return None
        stream = self._file_system.open(marker._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_marker(self, name: str, text: str = "") -> None:
        self.write_file(name, text.encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file in this folder."""
        temp_file = self / f".{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.rename(self / name)

    def rename(self, target: Location) -> None:
        """Rename this file or folder to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self} to {target}")

    def _list_some(
        self, queue: deque[str], pool: ThreadPoolExecutor
    ) -> Iterator[tuple[str, tuple[str, ...]]]:
        """Dequeue a batch of folders and list them concurrently, pairing each entry with its parent folder."""
        jvm = self.spark._jvm
        list_status = self._file_system.listStatus
        path = getattr(jvm, "org.apache.hadoop.fs.Path")
        collections = jvm.org.apache.commons.collections4
        add_all = collections.CollectionUtils.addAll
        array_iterator = collections.iterators.ArrayIterator
        prefixes, statuses = [], jvm.java.util.ArrayList()
        while queue and len(prefixes) < _ENTRIES_AT_ONCE:
            batch = [
                queue.popleft()
                for _ in range(min(len(queue), _MAX_CONCURRENT_LISTINGS))
            ]
            for prefix, listing in zip(
                batch,
                pool.map(lambda name: list_status(path((self / name).path)), batch),
            ):
                add_all(statuses, array_iterator(listing))
                prefixes += [prefix] * len(listing)
        return zip(prefixes, _described(self.spark, statuses), strict=True)

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        if self._parent is not None:
            return self._parent._file_system
        return self._hadoop_path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )


class OwnedFolder(Location):
    """A folder created by the current run. This is the only type of location that supports deletion."""

    def __init__(self, parent: Location, name: str) -> None:
        super().__init__(parent.spark, (parent / name).path, parent)
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)
