"""Hadoop file system helpers for operations that DataFrame readers and writers do not provide."""

from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at a location."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.exists(path)


def require_paths_absent(spark: SparkSession, *locations: str) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    for location in locations:
        if exists(spark, location):
            raise FileExistsError(f"Output folder exists already: {location}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    filesystem, path = hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(path)]


def input_files(df: DataFrame) -> list[str]:
    """Return ``DataFrame.inputFiles`` using one JVM call instead of two per file."""
    joined_paths = df.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", df._jdf.inputFiles()
    )
    return joined_paths.split("\n") if joined_paths else []


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    filesystem, path = hadoop_path(spark, location)
    filesystem.create(path, False).close()


def write_lines(spark: SparkSession, location: str, lines: Iterable[str]) -> None:
    """Create a small text file with the given lines."""
    filesystem, path = hadoop_path(spark, location)
    with closing(filesystem.create(path, False)) as stream:
        stream.write("".join(f"{line}\n" for line in lines).encode())


def read_lines(spark: SparkSession, location: str) -> list[str]:
    """Read all lines of a small text file."""
    filesystem, path = hadoop_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return stream.readAllBytes().decode().splitlines()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, with its scheme and absolute path."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()
