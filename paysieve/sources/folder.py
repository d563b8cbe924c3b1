"""File system operations missing from the DataFrame API, for any storage Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop file system and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._entry().getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    @property
    def address(self) -> str:
        """The directory's fully qualified URI, in the format Spark uses for input files."""
        return self._files.makeQualified(self._entry()).toUri().toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the entry ``name`` in it, exists."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._entry())
        ]

    def highest_number(self) -> int:
        """Return the largest numeric entry name, or -1 if there is none."""
        return max((int(name) for name in self.names() if name.isdigit()), default=-1)

    def files(self, prefix: str = "") -> Iterator[str]:
        """Recursively yield the relative paths of all files, including hidden ones."""
        for status in (
            self._files.listStatus(self._entry(prefix)) if self.exists(prefix) else []
        ):
            relative_path = prefix + status.getPath().getName()
            yield from (
                self.files(f"{relative_path}/")
                if status.isDirectory()
                else [relative_path]
            )

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, so readers never see a partial write."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")
        self._made.add(name)

    def new_name(self, prefix: str) -> str:
        """Generate a unique subdirectory name and register it so ``discard`` can delete it."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def make_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        name = self.new_name(prefix)
        self._files.mkdirs(self._entry(name))
        self._files.deleteOnExit(self._entry(name))
        return f"{self.path}/{name}"

    def discard(self, name: str) -> None:
        """Delete an entry created by this instance, or a path inside one. Any other path
        is ignored, regardless of who wrote it.
        """
        if name.partition("/")[0] in self._made:
            self._files.delete(self._entry(name), True)
            self._made.discard(name)

    def _entry(self, name: str = ""):
        return self._path_type(f"{self.path}/{name}")
