"""Lightweight metadata operations on any Hadoop-compatible file system (HDFS, S3, local, ...)."""

import copy
import hashlib
from collections.abc import Callable

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def is_mounted(self) -> bool:
        """Return whether this path is locally mounted, rather than on HDFS or an object store."""
        return self._fs.getUri().getScheme() == "file"

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def folders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def version(self) -> str:
        """Return a folder fingerprint that changes when a file is added, removed or rewritten."""
        files = sorted(
            (status.getPath().getName(), status.getLen(), status.getModificationTime())
            for status in self._fs.listStatus(self._path)
        )
        return hashlib.sha256(repr(files).encode()).hexdigest()[:16]

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this folder and its parents, if they are missing."""
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self) -> Callable[[], None]:
        """Create a new folder that is deleted on exit, and return a callback to delete it early."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.make_folder()
        self._fs.deleteOnExit(self._path)

        def cleanup() -> None:
            if self._fs.cancelDeleteOnExit(self._path):
                self._fs.delete(self._path, True)

        return cleanup

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist, creating its parent folders if needed."""
        self._fs.mkdirs(self._fs.makeQualified(target._path).getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(
                f"cannot move {self._path.toString()} to {target._path.toString()}"
            )

    def move_files_to(self, target: "Location") -> None:
        """Move this folder's files into the ``target`` folder, creating it if needed."""
        if not target.exists():
            self.move_to(target)
            return
        for name in self.children():
            (self / name).move_to(target / name)

    def write_text(self, text: str) -> None:
        """Write ``text`` to a small file, overwriting any existing content."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()
