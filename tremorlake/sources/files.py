"""A minimal Hadoop FileSystem wrapper for any location that Spark can read."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or directory on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self, pattern: str) -> Iterator[str]:
        """List the names matching a glob pattern in descending order; empty if the directory is missing."""
        statuses = self._system.globStatus(self._path.suffix(f"/{pattern}")) or []
        return (status.getPath().getName() for status in reversed(statuses))

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def row_groups(self) -> int:
        """Return the number of row groups in a Parquet file, which limits its read parallelism."""
        parquet = self._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._path, self._system.getConf()
        )
        reader = parquet.ParquetFileReader.open(input_file)
        try:
            return reader.getRowGroups().size()
        finally:
            reader.close()

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits. Use only for directories created by this run."""
        self._system.deleteOnExit(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Write a new file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self._take_over(temp_path)

    def create_folder(self) -> None:
        self._system.mkdirs(self._path)

    def create_from(self, staging_dir: "Location") -> None:
        """Atomically move a staging directory just written by this run to this location."""
        self._take_over(staging_dir._path)

    def _take_over(self, source_path) -> None:
        if self.exists() or not self._system.rename(source_path, self._path):
            raise FileExistsError(
                f"{self._path.toString()} was written by someone else"
            )
