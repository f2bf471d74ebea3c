"""Explicit schemas of the retail tables; no job infers a schema."""

from pyspark.sql import types as T

ITEM_CATEGORIES = T.StructType([
    T.StructField("category_code", T.LongType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("category_description", T.StringType()),
    T.StructField("ytd_sales", T.LongType()),
    T.StructField("avg_price", T.DecimalType(10, 2)),
    T.StructField("_frequency", T.DoubleType()),
])

ITEM_MASTER = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("category_code", T.LongType()),
    T.StructField("item_price", T.DecimalType(10, 2)),
    T.StructField("item_upc", T.StringType()),
    T.StructField("repl_qty", T.IntegerType()),
    T.StructField("_frequency", T.IntegerType()),
])

STORES = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("region", T.StringType()),
])

PROMOTIONS = T.StructType([
    T.StructField("promotion_id", T.LongType()),
    T.StructField("promotion_name", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("discount_type", T.StringType()),
    T.StructField("discount_value", T.DecimalType(10, 2)),
    T.StructField("region", T.StringType()),
    T.StructField("category_code", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("conversions", T.IntegerType()),
])

# One scan row as carried by bronze, files and messages.
SCAN = T.StructType([
    T.StructField("scan_id", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("scan_datetime", T.StringType()),
    T.StructField("item_upc", T.StringType()),
    T.StructField("unit_qty", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
])

POS_SCANS = T.StructType(SCAN.fields + [T.StructField("arrival_ts", T.TimestampType())])

SCAN_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

BATCH_SCAN = T.StructType([
    T.StructField("scan_id", T.StringType()),
    T.StructField("scan_datetime", T.StringType()),
    T.StructField("item_upc", T.StringType()),
    T.StructField("unit_qty", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
])

SCAN_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("batch_ts", T.TimestampType()),
    T.StructField("scans", T.ArrayType(BATCH_SCAN)),
])

ITEM_CHANGES = T.StructType([
    T.StructField("change_seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("change_ts", T.TimestampType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_code", T.LongType()),
    T.StructField("item_price", T.DecimalType(10, 2)),
    T.StructField("item_upc", T.StringType()),
    T.StructField("repl_qty", T.IntegerType()),
    T.StructField("_frequency", T.IntegerType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

INVENTORY_TRX = T.StructType([
    T.StructField("trx_id", T.StringType()),
    T.StructField("trx_type", T.StringType()),
    T.StructField("inv_date", T.DateType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("unit_qty", T.IntegerType()),
    T.StructField("trx_timestamp", T.TimestampNTZType()),
    T.StructField("is_deleted", T.BooleanType()),
])

INVENTORY_COUNTS = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("qty_in_stock", T.IntegerType()),
    T.StructField("qty_on_order", T.IntegerType()),
    T.StructField("last_updated", T.TimestampNTZType()),
])

RESTOCK_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("request_qty", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("due_at", T.TimestampNTZType()),
])

# Inventory ledger rows produced by the replay of the store rules.
LEDGER = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("scan_id", T.StringType()),
    T.StructField("trx_type", T.StringType()),
    T.StructField("unit_qty", T.IntegerType()),
    T.StructField("qty_in_stock", T.IntegerType()),
    T.StructField("qty_on_order", T.IntegerType()),
    T.StructField("trx_id", T.StringType()),
])

SALES_DETAIL = T.StructType([
    T.StructField("scan_id", T.StringType()),
    T.StructField("scan_datetime", T.TimestampNTZType()),
    T.StructField("item_upc", T.StringType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("unit_qty", T.IntegerType()),
    T.StructField("net_sale", T.DecimalType(10, 2)),
    T.StructField("category_code", T.LongType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("region", T.StringType()),
])

# The lake tables by file name.
TABLES = {
    "item_categories": ITEM_CATEGORIES,
    "item_master": ITEM_MASTER,
    "stores": STORES,
    "promotions": PROMOTIONS,
    "pos_scans": POS_SCANS,
    "scan_messages": SCAN_MESSAGES,
    "scan_batches": SCAN_BATCHES,
    "item_changes": ITEM_CHANGES,
    "inventory_trx": INVENTORY_TRX,
    "inventory_counts": INVENTORY_COUNTS,
    "restock_requests": RESTOCK_REQUESTS,
}
