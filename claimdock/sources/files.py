"""File utilities for the file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_arrow_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow file system and path so that a task can open it."""
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(path)
        self._fs = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(jvm_path).toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def move(self, name: str, target: Folder, new_name: str) -> None:
        """Move an entry into `target` without overwriting an existing one."""
        target.create()
        if target.has(new_name) or not self._fs.rename(
            self._entry(name), target._entry(new_name)
        ):
            raise FileExistsError(f"{target.path}/{new_name}")

    def create(self) -> None:
        self._fs.mkdirs(self._hadoop_path(self.path))

    def create_until_exit(self) -> None:
        """Create this folder, which must not exist yet, and mark it for deletion on JVM exit."""
        if self._fs.exists(self._hadoop_path(self.path)):
            raise FileExistsError(self.path)
        self.create()
        self._fs.deleteOnExit(self._hadoop_path(self.path))

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
