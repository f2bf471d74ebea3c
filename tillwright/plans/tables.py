"""Versioned Parquet tables.

A table is a folder of versions ``v=000001``, ``v=000002``, ...; a version
is complete once Spark's ``_SUCCESS`` marker is in it.  Writers compute the
next version from the data they read and write it to a fresh folder, so no
plan ever overwrites the files it is reading, a failed run leaves the last
complete version readable, and a retried write simply replaces an unfinished
folder.  One writer per table is assumed; concurrent writers need a table
format with transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, table_path: str) -> list[int]:
    fs, root = _fs(spark, table_path)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                try:
                    found.append(int(name[len(VERSION_PREFIX):]))
                except ValueError:
                    continue
    return sorted(found)


def version_path(table_path: str, version: int) -> str:
    return f"{table_path.rstrip('/')}/{VERSION_PREFIX}{version:06d}"


def current_version(spark: SparkSession, table_path: str) -> int | None:
    versions = _versions(spark, table_path)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The newest complete version, or an empty table of ``schema``."""
    v = current_version(spark, table_path)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table_path, v)).select(*schema.names)


def read_stored(spark: SparkSession, table_path: str, landed: DataFrame) -> DataFrame:
    """The newest complete version, or the ``landed`` rows while nothing is stored yet."""
    return read_current(spark, table_path, landed.schema) if current_version(spark, table_path) else landed


def write_next(df: DataFrame, table_path: str, partition_by=None) -> str:
    """Write ``df`` as the next version of the table and return its folder."""
    spark = df.sparkSession
    v = (current_version(spark, table_path) or 0) + 1
    path = version_path(table_path, v)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)
    return path


def store_version(df: DataFrame, table_path: str, schema: T.StructType | None = None,
                  partition_by=None) -> DataFrame:
    """Write ``df`` as the table's next version and return the stored rows."""
    path = write_next(df, table_path, partition_by)
    reader = df.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    names = schema.names if schema is not None else df.columns
    return reader.parquet(path).select(*names)


def table_in(warehouse: str, area: str, name: str) -> str:
    """Folder of table ``name`` in an area (``silver``, ``inventory``, ``items``...) of a warehouse."""
    return f"{warehouse.rstrip('/')}/{area}/{name}"
