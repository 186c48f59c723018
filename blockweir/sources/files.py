"""Read and write small metadata files on any file system accessible to the Spark session."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self.path = path
        self._as_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._as_path(path)
        self._fs = self._root.getFileSystem(sc._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, so that it resolves the same way on every machine."""
        return self._fs.makeQualified(self._root).toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._root)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._fs.isFile(self._root)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._fs.getContentSummary(self._root).getLength()

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in the folder."""
        return self._fs.exists(self._as_path(self._root, name))

    def modified_at(self, name: str) -> int:
        """Return an entry's modification time in epoch milliseconds."""
        if not self.has(name):
            raise FileNotFoundError(f"{self.path}/{name}")
        return self._fs.getFileStatus(
            self._as_path(self._root, name)
        ).getModificationTime()

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._fs.open(self._as_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a new UTF-8 text file."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a new file. Never overwrites an existing file."""
        temp_path = self._as_path(self._root, f".{uuid4().hex}.draft")
        target_path = self._as_path(self._root, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    def hand_over(self, name: str, target: "Folder") -> None:
        """Atomically move a staged entry into ``target``. Never overwrites an existing entry."""
        self._fs.mkdirs(target._root)
        if target.has(name) or not self._fs.rename(
            self._as_path(self._root, name), self._as_path(target._root, name)
        ):
            raise FileExistsError(f"{target.path}/{name}")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path and delete it on exit."""
        name = f"{prefix}-{uuid4().hex}"
        temp_path = self._as_path(self._root, name)
        self._fs.mkdirs(temp_path)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(temp_path, True)
