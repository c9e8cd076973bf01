"""File operations missing from the DataFrame API, for any Hadoop file system that Spark is configured to use."""

import uuid
from bisect import bisect_left
from collections.abc import Callable
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a location as an absolute path with a scheme, so that every process resolves it the same way."""
    return resolve_hadoop_path(spark, location)[1].toString()


def make_folder(spark: SparkSession, location: str) -> str:
    """Create a folder if it does not exist, and return its fully qualified path."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    return path.toString()


def uri_to_path(uri: str) -> str:
    """Convert a file's URI to the format returned by ``qualify_path``."""
    return unquote(uri).replace(":///", ":/", 1)


def get_input_paths(df: DataFrame) -> list[str]:
    """Return a DataFrame's input files in the format returned by ``qualify_path``."""
    return [uri_to_path(uri) for uri in df.inputFiles()]


def read_last_numbered_file(
    spark: SparkSession, folder: str, format_name: Callable[[int], str]
) -> bytes | None:
    """Read the last in a sequence of small files numbered consecutively from 1, or return ``None`` if there are none.

    Uses exponential search, since the cost of listing the folder would grow with every file.
    """
    file_system, path = resolve_hadoop_path(spark, folder)

    def is_missing(number: int) -> bool:
        return not file_system.exists(path.suffix(f"/{format_name(number)}"))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    if upper_bound == 1:
        return None
    last_number = (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing) - 1
    )
    stream = file_system.open(path.suffix(f"/{format_name(last_number)}"))
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file atomically via a temporary file and rename. Fails rather than overwrite an existing file."""
    file_system, target = resolve_hadoop_path(spark, location)
    temp_path = target.suffix(f".draft-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(target) or not file_system.rename(temp_path, target):
        raise FileExistsError(f"another job has written {location} meanwhile")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at a location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. Fails rather than overwrite an existing ``target``."""
    file_system, path = resolve_hadoop_path(spark, target)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        resolve_hadoop_path(spark, source)[1], path
    ):
        raise OSError(f"cannot move {source} to {target}")
