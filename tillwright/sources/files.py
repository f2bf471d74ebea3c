"""Delimited and JSON-lines files: typed reads with reject reporting, and exports.

CSV follows RFC 4180: a header line, fields with commas, quotes or line
breaks double-quoted with quotes doubled, an empty unquoted field for NULL
and ``""`` for an empty string.  Leading and trailing spaces are data and
are never trimmed.  Reads bind columns by header name and cast them to an
explicit schema; a value that does not cast is reported, not dropped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}

LEDGER_JSON_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Export a table as CSV files with a header line."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


# Stand-in for a quoted empty field while reading, so it stays apart from NULL.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every column of a CSV folder as text, named by the header line.

    An unquoted empty field is NULL and a quoted empty field is the empty string.
    """
    opts = dict(CSV_OPTIONS)
    opts["emptyValue"] = _EMPTY_MARK
    raw = spark.read.options(**opts).csv(path)
    return raw.select(*[F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`"))
                        .alias(c) for c in raw.columns])


def load_csv(spark: SparkSession, path: str, schema: T.StructType,
             renames: Mapping[str, str] | None = None,
             defaults: Mapping | None = None) -> tuple[DataFrame, DataFrame]:
    """Read a CSV folder into ``schema``; returns the typed rows and the rejects.

    Columns bind by header name (``renames`` maps header names to schema
    names).  A row is rejected, with the offending column named, when a
    non-empty field does not cast to its type; rejected rows keep their text.
    """
    renames = dict(renames or {})
    defaults = dict(defaults or {})
    text = read_csv_text(spark, path)
    by_name = {renames.get(c, c): c for c in text.columns}
    typed_cols, problems = [], []
    for field in schema.fields:
        if field.name in by_name:
            raw = F.col(f"`{by_name[field.name]}`")
            value = raw.try_cast(field.dataType)
            problems.append(F.when(raw.isNotNull() & value.isNull(), F.lit(field.name)))
        else:
            value = F.lit(defaults.get(field.name)).cast(field.dataType)
        typed_cols.append(value.alias(field.name))
    reason = F.concat_ws(", ", *problems) if problems else F.lit("")
    checked = text.withColumn("_reject", F.when(reason != "", F.concat(F.lit("does not cast: "), reason)))
    good = checked.where(F.col("_reject").isNull()).select(*typed_cols)
    bad = checked.where(F.col("_reject").isNotNull()).withColumnRenamed("_reject", "reject_reason")
    return good, bad


def write_ndjson(df: DataFrame, path: str, max_rows: int = 50000) -> bool:
    """Append rows as JSON lines, at most ``max_rows`` per file; nothing for empty input.

    Returns whether anything was written.  Spark names every file with the
    write's unique id, so appends from different runs never collide.
    """
    if df.isEmpty():
        return False
    (df.write.mode("append").option("maxRecordsPerFile", max_rows)
     .options(**LEDGER_JSON_OPTIONS).json(path))
    return True


def read_ndjson(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**LEDGER_JSON_OPTIONS).json(path)
