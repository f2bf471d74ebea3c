"""Lake tables: one Parquet table per entity, read with its explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright import schemas
from tillwright.session import pin_utc


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read lake table ``name`` under ``root`` bound to its declared schema.

    The session zone is pinned to UTC first, since the tables' instants are UTC.
    """
    pin_utc(spark)
    schema = schemas.TABLES.get(name)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table_path(root, name, fmt))


def register_tables(spark: SparkSession, root: str, names=None, fmt: str = "parquet") -> DataFrame:
    """Register each lake table as a temporary view named after its file.

    Returns one row per registered view with the number of rows the name
    returns, so the listing doubles as a load check.  Counting reads only
    Parquet footers, so the listing stays cheap as the tables grow.
    """
    names = list(names or schemas.TABLES)
    counts = None
    for name in names:
        read_table(spark, root, name, fmt).createOrReplaceTempView(name)
        one = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts
