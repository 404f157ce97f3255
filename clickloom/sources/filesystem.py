"""Path operations on any Spark-supported file system, using the Hadoop FileSystem API."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, wait
from typing import Self
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

_THREAD_POOL = ThreadPoolExecutor(16, "clickloom-files")


def parallel_map(func: Callable, items: Iterable) -> list:
    """Apply `func` to each item in a thread pool, since file system calls are I/O-bound.

    All calls complete before this function returns or raises.
    """
    items = list(items)
    if len(items) < 2:
        return list(map(func, items))
    futures = [_THREAD_POOL.submit(func, item) for item in items]
    wait(futures)
    return [future.result() for future in futures]


class HadoopPath:
    """A file or directory path. `str()` returns the fully qualified path for Spark readers."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = hadoop.Path
        unqualified = self._new_path(str(path))
        self._fs = unqualified.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._text = self._fs.makeQualified(unqualified).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Self:
        child = object.__new__(type(self))
        child._new_path, child._fs = self._new_path, self._fs
        child._text = f"{self._text}/{name}" if name else self._text
        return child

    @property
    def _path(self):
        return self._new_path(self._text)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def size_in_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def modified_ms(self) -> int | None:
        """Return the modification time: for a directory, when an entry was last added or removed."""
        return (
            self._fs.getFileStatus(self._path).getModificationTime()
            if self.exists()
            else None
        )

    def children(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def files(self) -> list[str]:
        """Recursively list all files, including hidden ones, relative to this directory."""

        def list_entries(directory: str) -> list[str]:
            statuses = self._fs.listStatus((self / directory)._path)
            return [
                directory + s.getPath().getName() + "/" * s.isDirectory()
                for s in statuses
            ]

        files, directories = [], [""] if self.exists() else []
        while directories:
            paths = [
                path
                for entries in parallel_map(list_entries, directories)
                for path in entries
            ]
            files += [path for path in paths if not path.endswith("/")]
            directories = [path for path in paths if path.endswith("/")]
        return files

    def relative(self, uris: list[str]) -> list[str]:
        """Convert file URIs, such as those from `inputFiles`, to paths relative to this directory."""
        prefix = self._path.toUri().getPath().rstrip("/") + "/"
        paths = [unquote(urlsplit(uri).path) for uri in uris]
        outside_paths = [path for path in paths if not path.startswith(prefix)]
        if outside_paths:
            raise ValueError(f"{outside_paths[0]} is not inside {self}")
        return [path.removeprefix(prefix) for path in paths]

    def make_folder(self) -> Self:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"could not create {self}")
        return self

    def move_to(self, target: Self) -> None:
        """Rename to `target`, which must not exist yet. Its parent directory must exist."""
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def delete(self) -> None:
        self._fs.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create this file; it must not exist yet."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
