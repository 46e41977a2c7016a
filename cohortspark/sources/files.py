"""Hadoop FileSystem helpers for listing paths and reading and writing small files."""

from pyspark.sql import SparkSession


def find_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a file."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified, percent-encoded URI."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def rename(spark: SparkSession, location: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    if exists(spark, target) or not fs.rename(
        path, _get_filesystem_and_path(spark, target)[1]
    ):
        raise OSError(f"Could not rename {location} to {target}")


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
    fs, path = _get_filesystem_and_path(spark, location)
    temp_path = path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, path):
        raise OSError(f"Could not create {location}")


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
