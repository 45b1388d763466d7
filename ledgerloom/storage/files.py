"""File operations missing from the DataFrame API, for any file system that Spark can write to."""

import json
import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        location = self._locate(name)
        if not self._files.exists(location):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(location)
        )

    def read_json(self, name: str) -> dict:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Atomically create a small JSON file. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        target = self._locate(name)
        if self._files.exists(target) or not self._files.rename(
            self._locate(temp_name), target
        ):
            self.remove(temp_name)
            raise FileExistsError(f"{self.path_of(name)} was created by another writer")

    def extent_of(self, name: str) -> list[int] | None:
        """Return the file count and total size in bytes under an entry, or None if it does not exist."""
        if not self._files.exists(self._locate(name)):
            return None
        summary = self._files.getContentSummary(self._locate(name))
        return [summary.getFileCount(), summary.getLength()]

    def qualified(self, name: str) -> str:
        """Return the fully qualified path of an entry, including its file system scheme."""
        return self._files.makeQualified(self._locate(name)).toString()

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Only use this on entries that the caller created."""
        self._files.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(self.path_of(name))
