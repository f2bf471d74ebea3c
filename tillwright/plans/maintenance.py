"""Item-master maintenance, data-quality and transform jobs over the lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwright.functions import strings as S
from tillwright.functions import timezones as Z
from tillwright.functions.timestamps import add_timestamp as _add_timestamp
from tillwright.functions.transforms import apply_transforms as _apply_transforms
from tillwright.operators import changes, quality, traffic
from tillwright import schemas
from tillwright.plans.inputs import sales_inputs
from tillwright.plans.tables import read_current, store_version, table_in
from tillwright.session import new_work_dir
from tillwright.sources.lake import read_table

# Per item, the latest applied change (deletes included) with its sequence number.
ITEM_CHANGE_STATE = T.StructType([f for f in schemas.ITEM_CHANGES.fields
                                  if f.name not in ("change_ts", "ingest_ts")])

# Clock of repeatable transform runs (a UTC instant with sub-millisecond digits).
RUN_AS_OF = "2026-12-31 18:45:30.123456"
# Category and factor of the registered repricing run.
REPRICE_CATEGORY = 20110
REPRICE_FACTOR = "1.05"


def _tables(spark, root, names):
    return {n: read_table(spark, root, n) for n in names}


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    names = sorted({r[0] for r in quality.RETAIL_RULES})
    return quality.check_constraints(_tables(spark, root, names))


def find_orphans(spark: SparkSession, root: str) -> DataFrame:
    names = sorted({t for fk in quality.RETAIL_FOREIGN_KEYS for t in (fk[0], fk[2])})
    return quality.find_orphans(_tables(spark, root, names))


def apply_item_changes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Apply the change feed to the item master and store the item table and its change state.

    The winning change per item (deletes included, with their sequence) is
    stored next to the table; a later run applies new changes together with
    that state, so an older change landing late cannot revive a deleted item.
    """
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    state_path = table_in(warehouse, "items", "item_change_state")
    feed = read_table(spark, root, "item_changes")
    prior = read_current(spark, state_path, ITEM_CHANGE_STATE)
    current, winners = changes.apply_changes(read_table(spark, root, "item_master"),
                                             prior.unionByName(feed.select(*ITEM_CHANGE_STATE.names)), "item_id")
    store_version(winners.select(*ITEM_CHANGE_STATE.names), state_path, ITEM_CHANGE_STATE)
    return store_version(current, table_in(warehouse, "items", "item_master"), schemas.ITEM_MASTER)


def reprice_category_items(spark: SparkSession, root: str, category_code=REPRICE_CATEGORY,
                           factor=REPRICE_FACTOR) -> DataFrame:
    return changes.reprice_items(read_table(spark, root, "item_master"), category_code, factor)


def register_unknown_upcs(spark: SparkSession, root: str) -> DataFrame:
    return changes.register_unknown_upcs(read_table(spark, root, "item_master"),
                                         read_table(spark, root, "pos_scans"))


def delete_items(spark: SparkSession, root: str) -> DataFrame:
    return changes.delete_items(read_table(spark, root, "item_master"),
                                read_table(spark, root, "item_changes"),
                                read_table(spark, root, "pos_scans"))


def normalize_store_timezones(spark: SparkSession, root: str) -> DataFrame:
    return Z.normalize_store_timezones(read_table(spark, root, "stores"))


def store_local_time(spark: SparkSession, root: str) -> DataFrame:
    t = sales_inputs(spark, root)
    return Z.store_local_time(t.scans, t.stores)


def traffic_vs_profile(spark: SparkSession, root: str) -> DataFrame:
    t = sales_inputs(spark, root)
    return traffic.traffic_vs_profile(t.scans, t.stores)


def region_throughput(spark: SparkSession, root: str) -> DataFrame:
    t = sales_inputs(spark, root)
    return traffic.region_throughput(t.scans, t.stores)


def arrival_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = sales_inputs(spark, root)
    return traffic.arrival_latency_quantiles(t.scans, t.stores)


def late_arrival_share(spark: SparkSession, root: str) -> DataFrame:
    t = sales_inputs(spark, root)
    return traffic.late_arrival_share(t.scans, t.stores)


def approx_distinct_items_per_store_day(spark: SparkSession, root: str) -> DataFrame:
    return traffic.approx_distinct_items_per_store_day(read_table(spark, root, "pos_scans"))


def add_timestamp(spark: SparkSession, root: str, granularity: str = "millisecond",
                  as_of: str = RUN_AS_OF) -> DataFrame:
    cats = read_table(spark, root, "item_categories").select("category_code")
    return _add_timestamp(cats, "_timestamp", granularity, as_of)


# Steps of the registered transform chain: trim the UPC, pad it to 12 digits, stamp the day.
TRANSFORM_STEPS = [
    {"stringop.operation": "trim", "stringop.source.column": "item_upc",
     "stringop.dest.column": "item_upc"},
    {"stringop.operation": "padLeft", "stringop.source.column": "item_upc",
     "stringop.dest.column": "upc12", "stringop.param.totalLength": "12",
     "stringop.param.padChar": "0"},
    {"timestamp.column": "_timestamp", "timestamp.granularity": "day"},
]


def apply_transforms(spark: SparkSession, root: str, steps=None, as_of: str = RUN_AS_OF,
                     strict: bool = False) -> DataFrame:
    scans = read_table(spark, root, "pos_scans").select("scan_id", "item_upc")
    out = _apply_transforms(scans, steps or TRANSFORM_STEPS, strict, as_of)
    return out.select("scan_id", "item_upc", "upc12", "_timestamp")


def _string_job(table, key, source, dest, fn, *params):
    def job(spark: SparkSession, root: str) -> DataFrame:
        df = read_table(spark, root, table)
        return df.select(key, source, fn(F.col(source), *params).alias(dest))
    return job


string_trim = _string_job("stores", "store_id", "address", "address_trim", S.op_trim)
string_ltrim = _string_job("stores", "store_id", "address", "address_ltrim", S.op_ltrim)
string_rtrim = _string_job("stores", "store_id", "address", "address_rtrim", S.op_rtrim)
string_left = _string_job("item_master", "item_id", "item_upc", "upc_prefix", S.op_left, 6)
string_right = _string_job("item_master", "item_id", "item_upc", "upc_suffix", S.op_right, 5)
string_substring = _string_job("item_master", "item_id", "item_upc", "upc_part", S.op_substring, 1, 5)
string_upper = _string_job("item_categories", "category_code", "category_name", "name_upper", S.op_upper)
string_lower = _string_job("item_categories", "category_code", "category_name", "name_lower", S.op_lower)
string_replace = _string_job("item_categories", "category_code", "category_name", "name_replaced",
                             S.op_replace, " & ", " and ")
string_regex_replace = _string_job("stores", "store_id", "zipcode", "zip_digits", S.op_regex_replace,
                                   "[^0-9]", "")
string_pad_left = _string_job("item_master", "item_id", "item_upc", "upc_padded", S.op_pad_left, 12, "0")
string_pad_right = _string_job("stores", "store_id", "city", "city_padded", S.op_pad_right, 12, ".")


# DuckDB statements of the same results, used by the tests as independent checks.
STRING_JOBS_SQL = {
    "string_trim": "SELECT store_id, address, trim(address, ' ') AS address_trim FROM stores",
    "string_ltrim": "SELECT store_id, address, ltrim(address, ' ') AS address_ltrim FROM stores",
    "string_rtrim": "SELECT store_id, address, rtrim(address, ' ') AS address_rtrim FROM stores",
    "string_left": "SELECT item_id, item_upc, left(item_upc, 6) AS upc_prefix FROM item_master",
    "string_right": "SELECT item_id, item_upc, right(item_upc, 5) AS upc_suffix FROM item_master",
    "string_substring": "SELECT item_id, item_upc, substring(item_upc, 2, 5) AS upc_part FROM item_master",
    "string_upper": "SELECT category_code, category_name, upper(category_name) AS name_upper FROM item_categories",
    "string_lower": "SELECT category_code, category_name, lower(category_name) AS name_lower FROM item_categories",
    "string_replace": ("SELECT category_code, category_name, replace(category_name, ' & ', ' and ') "
                       "AS name_replaced FROM item_categories"),
    "string_regex_replace": ("SELECT store_id, zipcode, regexp_replace(zipcode, '[^0-9]', '', 'g') "
                             "AS zip_digits FROM stores"),
    "string_pad_left": "SELECT item_id, item_upc, lpad(item_upc, 12, '0') AS upc_padded FROM item_master",
    "string_pad_right": "SELECT store_id, city, rpad(city, 12, '.') AS city_padded FROM stores",
}

ADD_TIMESTAMP_SQL = ("SELECT category_code, date_trunc('millisecond', TIMESTAMPTZ '{as_of}+00') "
                     "AS _timestamp FROM item_categories")

APPLY_TRANSFORMS_SQL = ("SELECT scan_id, trim(item_upc, ' ') AS item_upc, lpad(trim(item_upc, ' '), 12, '0') "
                        "AS upc12, date_trunc('day', TIMESTAMPTZ '{as_of}+00') AS _timestamp FROM pos_scans")
