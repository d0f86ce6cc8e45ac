"""Lightweight file operations on any file system Spark can read: local, HDFS or an object store."""

import uuid
from urllib.parse import urlparse

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system. Intended for markers, headers and directory listings, not bulk data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it for input files."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """What the folder holds, sorted; nothing if it does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def data_files(self) -> list[str]:
        """List the qualified path of this file, or of all non-hidden files in this directory, recursively."""
        if self.is_file():
            return [self.qualified()]
        children = (
            Location(self._spark, f"{self.qualified()}/{name}")
            for name in self.names()
            if name[0] not in "._"
        )
        return [file for child in children for file in child.data_files()]

    def modified(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def size(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def rename(self, name: str) -> None:
        """Rename the file or directory within its parent directory."""
        if not self._fs.rename(self._path, self._path.getParent().suffix(f"/{name}")):
            raise OSError(f"cannot rename {self.qualified()} to {name}")

    def move_to(self, path: str) -> None:
        """Move the file or directory to ``path``, which must be on the same file system and not yet exist."""
        target = Location(self._spark, path)._path
        if not (
            self._fs.mkdirs(target.getParent()) and self._fs.rename(self._path, target)
        ):
            raise OSError(f"cannot move {self.qualified()} to {path}")

    def first_line(self) -> str | None:
        """Return the text before the first line feed, or ``None`` if the file is empty or missing.

        Compressed files are supported. Only the start of the file is read, regardless of its size.
        """
        if not self.is_file():
            return None
        codecs = self._java("org.apache.spark.sql.execution.datasources.CodecStreams")
        line = self._java("org.apache.hadoop.io.Text")()
        stream = codecs.createInputStream(
            self._spark._jsc.hadoopConfiguration(), self._path
        )
        try:
            n_bytes = self._java("org.apache.hadoop.util.LineReader")(
                stream, b"\n"
            ).readLine(line)
        finally:
            stream.close()
        return line.toString().removeprefix("\ufeff") if n_bytes else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _java(self, class_name: str) -> JavaClass:
        return JavaClass(class_name, self._spark._jvm._gateway_client)


class ManagedFolder(Location):
    """A uniquely named directory that is owned by this run and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def under(root: str | None, path: str) -> str:
    """Resolve ``path`` against ``root``, unless it is absolute or has a scheme."""
    return (
        f"{root}/{path}"
        if root and not path.startswith("/") and not urlparse(path).scheme
        else path
    )


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would expand as a glob."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)
