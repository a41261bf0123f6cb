"""List directories and read or write small control files on any Hadoop-compatible file system."""

import uuid
from hashlib import sha256

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._resolve("")).toUri().toASCIIString()

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        path = self._resolve(subdir)
        if not self._fs.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(path)
        )

    def total_bytes(self, name: str = "") -> int:
        """Return the size in bytes of a file or an entire directory tree."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._resolve(name))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._resolve(""))

    def signature(self, name: str) -> str:
        """Hash the path, size and modification time of a file or of all files under a directory."""
        file_stats, pending = [], [name]
        while pending:
            parent = pending.pop()
            for status in self._fs.listStatus(self._resolve(parent)):
                child_path = f"{parent}/{status.getPath().getName()}"
                if status.isFile():
                    file_stats.append(
                        (child_path, status.getLen(), status.getModificationTime())
                    )
                else:
                    pending.append(child_path)
        return sha256(repr(sorted(file_stats)).encode()).hexdigest()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        if not self._fs.rename(self._resolve(temp_name), self._resolve(name)):
            raise OSError(f"Could not create {name} in {self.path}")
