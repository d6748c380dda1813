"""File I/O outside Spark's own writers, on local disks, HDFS or object stores."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Run ID in the name of everything this process writes to a table. Cleanup deletes only those paths.
RUN = uuid.uuid4().hex[:16]


def is_own(name: str) -> bool:
    """Return whether the current run created the given table file or directory."""
    return RUN in posixpath.basename(name)


class Folder:
    """A directory on the session's Hadoop file system, for listings and small text files."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class, self._file_util, self._arrays = (
            getattr(spark._jvm, f"org.apache.{name}")
            for name in (
                "hadoop.fs.Path",
                "hadoop.fs.FileUtil",
                "commons.lang3.ArrayUtils",
            )
        )
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(hadoop_path).toString()

    def create(self, name: str = "") -> None:
        """Create the directory, or its subdirectory ``name``, if it doesn't exist."""
        self._files.mkdirs(self._path(name))

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` exists in the directory."""
        return self._files.exists(self._path(name))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names in ``name``, or an empty list if it isn't a directory."""
        directory = self._path(name)
        is_dir = self._files.isDirectory(directory)
        paths = (
            self._file_util.stat2Paths(self._files.listStatus(directory))
            if is_dir
            else []
        )
        if not paths:
            return []
        # Fetch the paths as one string, which takes a single JVM call instead of several per path.
        listing = self._arrays.toString(paths)
        parent = paths[0].getParent().toString().rstrip("/")
        return sorted(f",{listing[1:-1]}".split(f",{parent}/")[1:])

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of a file or directory, or 0 if it doesn't exist."""
        path = self._path(name)
        return (
            self._files.getContentSummary(path).getLength()
            if self._files.exists(path)
            else 0
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file in full."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        stream = self._files.create(self._path(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_path = f"{posixpath.dirname(name)}/.{uuid.uuid4().hex}.tmp"
        self.write_text(temp_path, text)
        return not self.exists(name) and self._files.rename(
            self._path(temp_path), self._path(name)
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file. The target's parent directory must exist."""
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target} in {self.uri}")

    def free(self, name: str) -> int:
        """Delete a subdirectory's entries that match :func:`is_own`, and return the bytes freed.

        The subdirectory itself is deleted only if the current run created it and all its entries.
        """
        children = self.children(name)
        size_before = self.size(name)
        owned_paths = [f"{name}/{child}" for child in children if is_own(child)]
        for path in (
            [name]
            if is_own(name) and len(owned_paths) == len(children)
            else owned_paths
        ):
            self._files.delete(self._path(path), True)
        return size_before - self.size(name)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a unique subdirectory, yield its URI, and delete only that directory on exit."""
        name = f"temporary-{uuid.uuid4().hex}"
        self._files.mkdirs(self._path(name))
        try:
            yield f"{self.uri}/{name}"
        finally:
            self._files.delete(self._path(name), True)

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")


def open_task_input(uri: str) -> pa.NativeFile:
    """Open the file at a :class:`Folder` URI for random-access reads inside a task."""
    filesystem, path = _resolve_task_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def task_output(uri: str) -> Iterator[pa.NativeFile]:
    """Write the file at a :class:`Folder` URI from inside a task.

    Output goes to a hidden temporary file unique to this attempt and is renamed on success, so
    readers never see a partial file, even if the task is killed or runs twice.
    """
    filesystem, path = _resolve_task_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
    filesystem.create_dir(parent_dir)
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def split_uri(uri: str) -> tuple[str, str | None, str]:
    """Split a :class:`Folder` URI, which is unescaped, into scheme, authority and path."""
    return re.fullmatch(r"([\w+.-]+):(?://([^/]*))?(.*)", uri, re.S).groups()


def _resolve_task_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    scheme, authority, path = split_uri(uri)
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    filesystem, root = arrow_fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path
