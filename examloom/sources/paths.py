"""File operations for the storage layer, on any Hadoop-compatible file system."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text}/{child}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> "SharedPath":
        """The parent directory."""
        return SharedPath(self._spark, self._path.getParent().toString())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def fingerprint(self) -> tuple[str, int, int] | None:
        """Return (path, size, modification time) for change detection, or None if the path doesn't exist."""
        if not self.exists():
            return None
        return (
            self._text,
            self.size(),
            self._files.getFileStatus(self._path).getModificationTime(),
        )

    def glob(self, pattern: str) -> list["SharedPath"]:
        """Return the paths under this directory that match a glob pattern, sorted by name."""
        return [
            SharedPath(self._spark, status.getPath().toString())
            for status in self._matches(pattern)
        ]

    def last(self, pattern: str) -> "SharedPath | None":
        """Return the last path by name under this directory that matches a glob pattern, or None."""
        statuses = self._matches(pattern)
        return (
            SharedPath(self._spark, statuses[-1].getPath().toString())
            if statuses
            else None
        )

    def make_folder(self) -> None:
        """Create this directory and its parents if they don't exist."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_file = self.parent / f"_{self.name}.{uuid4().hex}"
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        target.parent.make_folder()
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus((self / pattern)._path) or ()


class ScratchFolder(SharedPath):
    """A uniquely named temporary directory. It holds only its creator's files, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._path, True)
