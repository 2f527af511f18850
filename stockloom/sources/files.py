"""Hadoop FileSystem helpers for file operations that Spark has no API for."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and without a trailing slash."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a qualified, percent-encoded URI, matching ``_metadata.file_path``."""
    return _resolve_hadoop_path(spark, qualify_path(spark, path))[1].toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if the path already exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs, temp_hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(temp_hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


class TemporaryFolder:
    """A uniquely named directory that is deleted on release or application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        self._file_system, self._made = _resolve_hadoop_path(
            spark, f"{parent_dir}/stockloom-{uuid4().hex}"
        )
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)
        self.path = self._file_system.makeQualified(self._made).toString()

    def release(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)
