"""Result tables stored as versioned parquet folders.

A table ``name`` under a warehouse folder is a set of version folders
``<warehouse>/<name>/version=<v>``. Replacing a table writes a new version;
readers see the newest finished version only. A version is finished once Spark's
job commit has moved all its files into place and left a ``_SUCCESS`` mark, so a
run that stops midway, even during the commit, leaves the previous content in
place, and a rerun replaces rather than appends.

In a table that grows, all versions count together. Rewriting one puts a folder
``base=<v>`` in place of everything before it.

Old versions stay until :func:`remove_superseded` is called, which deletes only
what the same process wrote and names the rest.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinelake.schemas import conform_to_schema
from cinelake.sources.paths import delete_folder, finished_folders

_VERSION = "version="
_BASE = "base="
_written: set[str] = set()


def _table_dir(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def new_version() -> str:
    """Sortable by write time, unique across concurrent writers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def replace_table(df: DataFrame, warehouse: str, name: str, schema: StructType | None = None) -> str:
    """Write ``df`` as the new content of table ``name``; returns the version written."""
    if schema is not None:
        df = conform_to_schema(df, schema)
    return _write(df, warehouse, name, _VERSION)


def _write(df: DataFrame, warehouse: str, name: str, kind: str) -> str:
    version = new_version()
    path = f"{_table_dir(warehouse, name)}/{kind}{version}"
    _written.add(path)
    df.write.mode("errorifexists").parquet(path)
    return version


def _versions(spark: SparkSession, warehouse: str, name: str, kind: str = _VERSION) -> list[str]:
    folders = finished_folders(spark, _table_dir(warehouse, name))
    return [f.removeprefix(kind) for f in folders if f.startswith(kind)]


def latest_version(spark: SparkSession, warehouse: str, name: str) -> str:
    """The newest committed version of table ``name`` (raises if the table does not exist)."""
    versions = _versions(spark, warehouse, name)
    if not versions:
        raise FileNotFoundError(f"table {name!r} has no committed version under {warehouse}")
    return max(versions)


def read_table(spark: SparkSession, warehouse: str, name: str, schema: StructType | None = None) -> DataFrame:
    """The current content of table ``name``."""
    path = f"{_table_dir(warehouse, name)}/version={latest_version(spark, warehouse, name)}"
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def append_rows(df: DataFrame, warehouse: str, name: str) -> str:
    """Add ``df`` to table ``name``, one that only grows: each write is one version and all count together."""
    return replace_table(df, warehouse, name)


def read_all_rows(spark: SparkSession, warehouse: str, name: str, schema: StructType) -> DataFrame:
    """Everything that finished writes added to table ``name`` since it was last rewritten; no rows before the first."""
    base = max(_versions(spark, warehouse, name, _BASE), default="")
    folders = [f"{_BASE}{base}"] * bool(base) + [f"{_VERSION}{v}" for v in _versions(spark, warehouse, name) if v > base]
    paths = [f"{_table_dir(warehouse, name)}/{folder}" for folder in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def rewrite_rows(df: DataFrame, warehouse: str, name: str) -> str:
    """Put ``df`` in place of everything in table ``name``, which grows; nothing may be added to it meanwhile."""
    return _write(df, warehouse, name, _BASE)


def remove_superseded(spark: SparkSession, warehouse: str, name: str, grows: bool = False) -> list[str]:
    """Delete the folders of table ``name`` that no reader uses any more, where this process wrote them.

    ``grows`` tells a table of :func:`append_rows`, of which only what lies before its last rewrite is out of use.

    Returns the paths of the others, which earlier runs left: those are for
    whoever runs the jobs to delete, since this library removes only its own files.
    """
    folder = _table_dir(warehouse, name)
    bases, versions = (_versions(spark, warehouse, name, kind) for kind in (_BASE, _VERSION))
    newest = max(bases if grows else versions, default="")
    old = [f"{folder}/{_BASE}{v}" for v in bases if v < newest] + [f"{folder}/{_VERSION}{v}" for v in versions if v < newest]
    for path in [path for path in old if path in _written]:
        delete_folder(spark, path)
        _written.discard(path)
        old.remove(path)
    return old
