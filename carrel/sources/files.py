"""Hadoop file system helpers for operations that Spark's readers and writers don't provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted paths of a folder's immediate subfolders."""
    fs, hadoop_path = _locate(spark, path)
    entries = fs.listStatus(hadoop_path)
    return sorted(
        entry.getPath().toString() for entry in entries if entry.isDirectory()
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.tmp")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has created {path}")


class ManagedFolder:
    """A new, empty folder with a random name. This module can delete no other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid4().hex}"
        self._system, self._location = _locate(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the folder and its contents when the process exits."""
        self._system.deleteOnExit(self._location)
