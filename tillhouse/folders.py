"""Helpers for small files and directories on any file system configured in Spark."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name} already exists")
        if not self._files.rename(self._child(temp_name), self._child(name)):
            raise OSError(f"could not create {self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class TemporaryHadoopDirectory(HadoopDirectory):
    """A uniquely named temporary directory, deleted by `discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        self._files.mkdirs(self._made)
        self._files.deleteOnExit(self._made)

    def discard(self) -> None:
        self._files.delete(self._made, True)
        self._files.cancelDeleteOnExit(self._made)
