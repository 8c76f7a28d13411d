"""File operations missing from the DataFrame API, for any file system Spark can write to."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def create_marker(spark: SparkSession, file_path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, path = resolve_hadoop_path(spark, file_path)
    file_system.create(path, False).close()


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, path = resolve_hadoop_path(spark, file_path)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, file_path: str) -> str:
    file_system, path = resolve_hadoop_path(spark, file_path)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
