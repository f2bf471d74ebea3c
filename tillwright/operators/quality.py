"""Data-quality checks: declared keys, uniqueness, not-null, lengths and foreign keys.

Every check is a count over the table; row rules for one table share one
scan, key rules aggregate the key column with map-side combining, and
foreign keys are anti-joins against the (small, size-checked) parent keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.dims import bounded_broadcast

PRIMARY_KEY = "primary key"
UNIQUE = "unique"
NOT_NULL = "not null"
LENGTH = "length"

# Declared rules of the retail tables: (table, rule, column, limit).
RETAIL_RULES = [
    ("item_categories", PRIMARY_KEY, "category_code", None),
    ("item_master", PRIMARY_KEY, "item_id", None),
    ("stores", PRIMARY_KEY, "store_id", None),
    ("promotions", PRIMARY_KEY, "promotion_id", None),
    ("pos_scans", PRIMARY_KEY, "scan_id", None),
    ("inventory_trx", PRIMARY_KEY, "trx_id", None),
    ("item_master", UNIQUE, "item_upc", None),
    ("promotions", NOT_NULL, "start_date", None),
    ("promotions", NOT_NULL, "end_date", None),
    ("promotions", NOT_NULL, "discount_type", None),
    ("promotions", NOT_NULL, "discount_value", None),
    ("item_master", LENGTH, "item_upc", 15),
    ("stores", LENGTH, "state", 2),
    ("stores", LENGTH, "zipcode", 10),
    ("stores", LENGTH, "timezone", 32),
    ("stores", LENGTH, "region", 32),
    ("pos_scans", LENGTH, "scan_id", 48),
    ("inventory_trx", LENGTH, "trx_id", 48),
    ("promotions", LENGTH, "promotion_name", 100),
]

# Declared foreign keys: (child table, child column, parent table, parent column).
RETAIL_FOREIGN_KEYS = [
    ("pos_scans", "store_id", "stores", "store_id"),
    ("pos_scans", "item_upc", "item_master", "item_upc"),
    ("item_master", "category_code", "item_categories", "category_code"),
    ("inventory_trx", "store_id", "stores", "store_id"),
    ("inventory_trx", "item_id", "item_master", "item_id"),
    ("inventory_counts", "store_id", "stores", "store_id"),
    ("inventory_counts", "item_id", "item_master", "item_id"),
]


def _row_rules(df: DataFrame, table: str, rules) -> DataFrame | None:
    exprs = []
    for rule, column, limit in rules:
        if rule == NOT_NULL:
            cond = F.col(column).isNull()
        else:
            cond = F.char_length(F.col(column)) > F.lit(limit)
        exprs.append(F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                              F.lit(column).alias("column_name"),
                              F.count(F.when(cond, 1)).alias("violations")))
    if not exprs:
        return None
    return df.agg(F.array(*exprs).alias("r")).select(F.inline("r"))


def _key_rule(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    if rule == PRIMARY_KEY:
        extra = F.when(F.col(column).isNull(), F.col("n")).otherwise(F.col("n") - 1)
    else:
        extra = F.when(F.col(column).isNull(), F.lit(0)).otherwise(F.col("n") - 1)
    return per_value.agg(F.coalesce(F.sum(extra), F.lit(0)).cast("bigint").alias("violations")) \
        .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                F.lit(column).alias("column_name"), "violations")


def check_constraints(tables: Mapping[str, DataFrame], rules=RETAIL_RULES) -> DataFrame:
    """One row per rule with the number of violating rows.

    A key counts NULL rows plus every row beyond the first of a repeated
    value; ``unique`` does the same but lets NULL pass; ``not null`` counts
    NULL rows; ``length`` counts values longer than the limit in characters.
    """
    parts = []
    by_table: dict[str, list] = {}
    for table, rule, column, limit in rules:
        if rule in (PRIMARY_KEY, UNIQUE):
            parts.append(_key_rule(tables[table], table, rule, column))
        else:
            by_table.setdefault(table, []).append((rule, column, limit))
    for table, row_rules in by_table.items():
        part = _row_rules(tables[table], table, row_rules)
        if part is not None:
            parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", "column_name", F.col("violations").cast("bigint"))


def find_orphans(tables: Mapping[str, DataFrame], foreign_keys=RETAIL_FOREIGN_KEYS) -> DataFrame:
    """Child values that match no parent row, with the number of child rows each.

    NULL child values pass; matching is exact.  Child rows are counted per
    value with map-side combining before the shuffle.
    """
    parts = []
    for child, ccol, parent, pcol in foreign_keys:
        keys = bounded_broadcast(tables[parent].select(F.col(pcol).alias(ccol))
                                 .where(F.col(ccol).isNotNull()).distinct())
        orphans = (tables[child].select(ccol).where(F.col(ccol).isNotNull())
                   .join(keys, ccol, "left_anti")
                   .groupBy(ccol).agg(F.count(F.lit(1)).alias("orphan_rows")))
        parts.append(orphans.select(F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
                                    F.col(ccol).cast("string").alias("orphan_value"), "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_schema(df: DataFrame, schema, defaults: Mapping | None = None,
                   renames: Mapping[str, str] | None = None) -> DataFrame:
    """Bind columns by name and cast them to ``schema``.

    ``renames`` maps input names to schema names (e.g. ``frequency`` to
    ``_frequency``); a schema column missing from the input takes its default
    (or NULL); values that do not cast become NULL.  Text is not trimmed.
    """
    defaults = dict(defaults or {})
    renames = dict(renames or {})
    present = {renames.get(c, c): c for c in df.columns}
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = F.col(f"`{present[field.name]}`")
            cols.append(src.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


# DuckDB statements of the same results, used by the tests as independent checks.
def _rule_sql(table, rule, column, limit):
    if rule == PRIMARY_KEY:
        expr = f"count(*) - count(DISTINCT {column})"
    elif rule == UNIQUE:
        expr = f"count({column}) - count(DISTINCT {column})"
    elif rule == NOT_NULL:
        expr = f"count(*) FILTER (WHERE {column} IS NULL)"
    else:
        expr = f"count(*) FILTER (WHERE length({column}) > {limit})"
    return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, "
            f"CAST({expr} AS BIGINT) AS violations FROM {table}")


CHECK_CONSTRAINTS_SQL = "\nUNION ALL\n".join(_rule_sql(*r) for r in RETAIL_RULES)

FIND_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{cc}' AS child_column, CAST({cc} AS VARCHAR) AS orphan_value, "
    f"count(*) AS orphan_rows FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN "
    f"(SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for c, cc, p, pc in RETAIL_FOREIGN_KEYS)
