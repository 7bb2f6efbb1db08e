"""Lightweight metadata operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the Spark session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._new_path(path)
        self._file_system = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._file_system.makeQualified(location)

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI of the directory."""
        return self._location.toUri().toASCIIString()

    def contains(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def count(self, pattern: str) -> int:
        return len(self._file_system.globStatus(self._child(pattern)) or [])

    def read(self, name: str) -> bytes:
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Create a new file. Fails if the file already exists."""
        stream = self._file_system.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, overwriting the target file if it exists."""
        source_path = self._child(source)
        target_path = self._child(target)
        self._file_system.mkdirs(target_path.getParent())
        if not self._file_system.rename(source_path, target_path):
            hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
            options = self._spark.sparkContext._gateway.new_array(
                hadoop_fs.Options.Rename, 1
            )
            options[0] = hadoop_fs.Options.Rename.OVERWRITE
            hadoop_fs.FileContext.getFileContext(
                target_path.toUri(), self._file_system.getConf()
            ).rename(source_path, target_path, options)

    def _child(self, name: str):
        return self._new_path(self._location, name)


class ScratchFolder(Folder):
    """A uniquely named temporary directory created by this run. The only `Folder` type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = uuid.uuid4().hex
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
