"""Folders, in whatever store Spark reads them from."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def is_folder(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists and is a folder."""
    files, location = _located(spark, path)
    return files.exists(location) and files.getFileStatus(location).isDirectory()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the file or of everything in the folder at ``path``."""
    files, location = _located(spark, path)
    return files.getContentSummary(location).getLength()


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below ``path`` whose write has ended (they hold ``_SUCCESS``)."""
    files, location = _located(spark, path)
    if not files.exists(location):
        return []
    names = [entry.getPath().getName() for entry in files.listStatus(location) if entry.isDirectory()]
    return [name for name in names if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS"))]


def partition_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders ``<column>=<number>`` right below ``path``, by number."""
    files, location = _located(spark, path)
    names = [entry.getPath().getName() for entry in files.listStatus(location) if entry.isDirectory() and "=" in entry.getPath().getName()]
    return sorted(names, key=lambda name: int(name.partition("=")[2]))


def move_folder(spark: SparkSession, path: str, parent: str) -> None:
    """Move the folder at ``path`` into ``parent``, at once. Only for folders that the caller made."""
    files, location = _located(spark, path)
    files.mkdirs(spark._jvm.org.apache.hadoop.fs.Path(parent))
    if not files.rename(location, spark._jvm.org.apache.hadoop.fs.Path(f"{parent}/{location.getName()}")):
        raise OSError(f"cannot move {path} to {parent}")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete the folder at ``path`` with all it holds. Only for folders that the caller made."""
    files, location = _located(spark, path)
    files.delete(location, True)
