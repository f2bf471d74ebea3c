"""Streaming jobs.

Each job takes a streaming DataFrame (from Kafka, files or a table) plus
output and checkpoint folders, starts its queries and returns them.  State
lives in Spark's state store, so a restart from the checkpoint resumes
exactly where the last committed micro-batch ended; sinks either are Spark's
exactly-once file sink or write each micro-batch into a folder named by its
batch id, which a replay overwrites with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillwright import schemas
from tillwright.functions.scan_time import local_time
from tillwright.functions.timezones import offset_hours
from tillwright.operators import inventory as inv
from tillwright.operators.dims import bounded_broadcast
from tillwright.operators.sales import sales_detail
from tillwright.operators.scans import resolve_copies
from tillwright.plans.tables import current_version, version_path, write_next
from tillwright.sources import messages
from tillwright.sources.files import LEDGER_JSON_OPTIONS
from tillwright.streaming.changelog import DELETED, batch_path, compact, read_latest, read_logged, write_batch

BRONZE_LOG = T.StructType(schemas.SCAN.fields + [T.StructField("voided", T.BooleanType()), T.StructField("_order", T.LongType())])
SILVER_LOG = T.StructType(schemas.SALES_DETAIL.fields + [T.StructField(DELETED, T.BooleanType())])
ITEM_LOG = T.StructType(schemas.ITEM_MASTER.fields + [T.StructField("change_seq", T.LongType()),
                                                      T.StructField(DELETED, T.BooleanType())])
COUNT_LOG = T.StructType([T.StructField("store_id", T.LongType()), T.StructField("item_id", T.LongType()),
                          T.StructField("qty_in_stock", T.IntegerType()),
                          T.StructField("qty_on_order", T.IntegerType()),
                          T.StructField("last_seq", T.LongType())])


def _log_batch(df: DataFrame, log: str, batch_id: int, schema: T.StructType, keys,
               compact_every: int | None, partition_by=None) -> None:
    """Write one micro-batch to a change log and fold the log every ``compact_every`` batches."""
    write_batch(df, log, batch_id, partition_by)
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact(df.sparkSession, log, schema, keys, partition_by)


def _upsert_scans(rows: DataFrame, bronze: str, batch_id: int) -> DataFrame:
    """Log the current row of every scan id of a micro-batch, and return the logged rows.

    ``rows`` carry ``_order``: the highest one of an id wins, and a void anywhere zeroes it. Rows logged earlier count
    too; a voided one has quantity 0, so it stays void.
    """
    spark = rows.sparkSession
    columns = [*schemas.SCAN.names, "_order"]
    rows = rows.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    earlier = read_logged(spark, bronze, BRONZE_LOG, before=batch_id).select(*columns) \
        .join(rows.select("scan_id"), "scan_id", "left_semi")
    current = resolve_copies(rows.unionByName(earlier), order="_order").withColumnRenamed("last__order", "_order")
    write_batch(current.select(*BRONZE_LOG.names), bronze, batch_id)
    rows.unpersist()
    return spark.read.schema(BRONZE_LOG).parquet(batch_path(bronze, batch_id))


def _fold(spark: SparkSession, log: str, batch_id: int, schema: T.StructType, keys, compact_every: int | None) -> None:
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact(spark, log, schema, keys)


def scan_stream_to_bronze(messages_stream: DataFrame, bronze: str, rejects: str, checkpoint: str,
                          trigger: dict | None = None, compact_every: int | None = None) -> list[StreamingQuery]:
    """Decode the scan topic, quarantine rejects and upsert valid scans into bronze by scan id.

    Two queries share the source: rejects (with raw value, offset and reason)
    go to an append-only file sink; valid scans are merged with the logged
    rows of their ids, and every changed id is logged to bronze each
    micro-batch (folded into a base every ``compact_every`` batches when given).
    """
    trigger = trigger or {"availableNow": True}
    decoded = messages.decode_scans(messages_stream)
    bad = decoded.where(F.col("reject_reason").isNotNull()).select("msg_offset", "raw_value", "reject_reason")
    q1 = (bad.writeStream.format("parquet").option("path", rejects)
          .option("checkpointLocation", f"{checkpoint}/rejects").trigger(**trigger).start())
    good = decoded.where(F.col("reject_reason").isNull()).select(
        F.col("msg_offset").alias("_order"), "scan_id", "store_id",
        F.date_format("scan_ts", "yyyy-MM-dd HH:mm:ss").alias("scan_datetime"), "item_upc", "unit_qty", "unit_price")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _upsert_scans(batch, bronze, batch_id)
        _fold(batch.sparkSession, bronze, batch_id, BRONZE_LOG, "scan_id", compact_every)

    q2 = (good.writeStream.option("checkpointLocation", f"{checkpoint}/bronze")
          .foreachBatch(upsert).trigger(**trigger).start())
    return [q1, q2]


def stream_upsert_sales(scans_stream: DataFrame, stores: DataFrame, catalog: DataFrame, bronze: str,
                        silver: str, checkpoint: str, trigger: dict | None = None,
                        compact_every: int | None = None) -> StreamingQuery:
    """Keep bronze scans and silver sales detail current as scans, voids and copies arrive.

    Every micro-batch merges its scans with the logged rows of their ids, then
    logs the changed ids to bronze and their enriched rows to silver.  An id
    whose current row no longer enriches (bad time, unknown store or item) is
    logged to silver as deleted, so a late change can both add and retract.
    """
    trigger = trigger or {"availableNow": True}

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = _upsert_scans(batch.withColumn("_order", F.unix_micros("arrival_ts")), bronze, batch_id)
        detail = sales_detail(changed.withColumn("arrival_ts", F.lit(None).cast("timestamp")), stores, catalog)
        found = changed.select("scan_id").join(detail, "scan_id", "left").withColumn(DELETED, F.col("store_id").isNull())
        write_batch(found.select(*SILVER_LOG.names), silver, batch_id)
        _fold(spark, silver, batch_id, SILVER_LOG, "scan_id", compact_every)
        _fold(spark, bronze, batch_id, BRONZE_LOG, "scan_id", compact_every)

    return (scans_stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(upsert).trigger(**trigger).start())


def item_changes_stream(changes_stream: DataFrame, items_log: str, checkpoint: str,
                        trigger: dict | None = None, compact_every: int | None = None) -> StreamingQuery:
    """Keep the latest change per item id in state and log changed items each micro-batch.

    The state holds the highest ``change_seq`` per item, deletes included, so
    an older change landing late can never revive a deleted item.
    """
    trigger = trigger or {"availableNow": True}
    cols = ["op", "category_code", "item_price", "item_upc", "repl_qty", "_frequency"]
    latest = changes_stream.groupBy("item_id").agg(F.max(F.struct("change_seq", *cols)).alias("_l"))
    out = latest.select("item_id", *[F.col(f"_l.{c}").alias(c) for c in cols if c != "op"],
                        F.col("_l.change_seq").alias("change_seq"), (F.col("_l.op") == "d").alias(DELETED))
    return (out.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: _log_batch(df.select(*ITEM_LOG.names), items_log, batch_id,
                                                          ITEM_LOG, "item_id", compact_every))
            .trigger(**trigger).start())


def current_items(base: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Items after the logged changes: changed ids take their latest change, deletes drop."""
    live = latest_changes.where(~F.col(DELETED)).select(*schemas.ITEM_MASTER.names)
    return base.join(latest_changes.select("item_id"), "item_id", "left_anti") \
        .select(*schemas.ITEM_MASTER.names).unionByName(live)


def _before(spark: SparkSession, log: str, batch_id: int, schema: T.StructType, keys, compact_every: int | None) -> DataFrame:
    """A logged table as it was before this micro-batch, also when the micro-batch is replayed.

    Only earlier batches are folded into a base, every ``compact_every`` of them.
    """
    if compact_every and batch_id and batch_id % compact_every == 0:
        compact(spark, log, schema, keys, before=batch_id)
    return read_latest(spark, log, schema, keys, keep_deleted=True, before=batch_id)


def _stock_sink(counts: DataFrame, ledger: str, counts_log: str, max_rows: int,
                compact_every: int | None) -> Callable[[DataFrame, int], None]:
    """Apply the stock rules to each micro-batch's scans, store the entries as JSON lines and log the changed counts.

    Stock continues from the counts logged before the micro-batch. Keys without any start from the physical ``counts``,
    which are stored when the stream first runs.
    """
    opening = f"{ledger.rstrip('/')}/_opening"

    def sink(scans: DataFrame, batch_id: int) -> None:
        spark = scans.sparkSession
        if current_version(spark, opening) is None:
            write_next(inv.latest_counts(counts), opening)
        scans = scans.persist(StorageLevel.MEMORY_AND_DISK)
        stored = _before(spark, counts_log, batch_id, COUNT_LOG, inv.KEY, compact_every) \
            .select(*inv.KEY, F.col("qty_in_stock").alias("_stock"), F.col("qty_on_order").alias("_order"), F.col("last_seq").alias("open_seq"))
        seen = F.col("open_seq").isNotNull()
        rows = inv.with_latest_count(scans, spark.read.parquet(version_path(opening, current_version(spark, opening)))) \
            .join(stored, inv.KEY, "left") \
            .withColumns({"open_stock": F.when(seen, F.col("_stock")).otherwise(F.col("open_stock")),
                          "open_on_order": F.when(seen, F.col("_order")).otherwise(F.col("open_on_order"))})
        staged = f"{ledger.rstrip('/')}/_staged/batch_id={batch_id:012d}"
        inv.with_trx_id(inv.replay(rows, scans=scans)).write.mode("overwrite").parquet(staged)
        scans.unpersist()
        entries = spark.read.parquet(staged)
        (inv.ledger_columns(entries).write.mode("overwrite").option("maxRecordsPerFile", max_rows)
         .options(**LEDGER_JSON_OPTIONS).json(f"{ledger.rstrip('/')}/entries/batch_id={batch_id:012d}"))
        write_batch(inv.current_counts(entries).select(*COUNT_LOG.names), counts_log, batch_id)

    return sink


def inventory_stream(scans_stream: DataFrame, items: DataFrame, counts: DataFrame, ledger: str,
                     counts_log: str, rejects: str, checkpoint: str, max_rows: int = 50000,
                     trigger: dict | None = None, compact_every: int | None = None) -> list[StreamingQuery]:
    """Run the inventory rules continuously, with the stock of every key kept across micro-batches.

    ``scans_stream`` carries a ``restock`` flag per scan.  Scans with an
    unknown UPC go to the rejects sink.  Each micro-batch appends its ledger
    entries as JSON lines (at most ``max_rows`` per file) and logs the
    changed counts, from which the next one continues; both land in folders
    named by batch id, so a replayed batch rewrites the same entries and a
    restart repeats and loses nothing.
    """
    trigger = trigger or {"availableNow": True}
    lookup = items.select("item_upc", "item_id", "repl_qty").where(F.col("item_upc").isNotNull())
    looked = scans_stream.join(bounded_broadcast(lookup), "item_upc", "left")
    unknown = looked.where(F.col("item_id").isNull()).select(*schemas.POS_SCANS.names)
    q1 = (unknown.writeStream.format("parquet").option("path", rejects)
          .option("checkpointLocation", f"{checkpoint}/rejects").trigger(**trigger).start())
    known = looked.where(F.col("item_id").isNotNull()) \
        .select(*inv.KEY, "scan_id", "unit_qty", "repl_qty", "restock", "arrival_ts")
    q2 = (known.writeStream.option("checkpointLocation", f"{checkpoint}/ledger")
          .foreachBatch(_stock_sink(counts, ledger, counts_log, max_rows, compact_every)).trigger(**trigger).start())
    return [q1, q2]


def inventory_from_topic(messages_stream: DataFrame, items: DataFrame, counts: DataFrame, restock: Column, ledger: str,
                         counts_log: str, rejects: str, checkpoint: str, max_rows: int = 50000,
                         trigger: dict | None = None, compact_every: int | None = None) -> list[StreamingQuery]:
    """Keep the stock ledger and counts current from the raw messages of the scan topic.

    ``restock`` gives each decoded scan's delivery flag (``none``, ``lot`` or ``all``). Messages that can't be decoded
    and scans of unknown UPCs go only to ``rejects``, with their raw value and the reason. Stock, ledger entries and
    changed counts are kept as in :func:`inventory_stream`; neither restarts nor the cut into micro-batches change
    them, as long as offsets rise from one micro-batch to the next.
    """
    trigger = trigger or {"availableNow": True}
    lookup = items.select("item_upc", "item_id", "repl_qty").where(F.col("item_upc").isNotNull())
    decoded = messages.decode_scans(messages_stream).join(bounded_broadcast(lookup), "item_upc", "left") \
        .withColumn("reject_reason", F.coalesce("reject_reason", F.when(F.col("item_id").isNull(), F.lit("unknown item_upc"))))
    q1 = (decoded.where(F.col("reject_reason").isNotNull()).select("msg_offset", "raw_value", "reject_reason")
          .writeStream.format("parquet").option("path", rejects)
          .option("checkpointLocation", f"{checkpoint}/rejects").trigger(**trigger).start())
    # The rules take scans by arrival; here that is the order of their offsets.
    scans = decoded.where(F.col("reject_reason").isNull()).select(
        *inv.KEY, "scan_id", "unit_qty", "repl_qty", restock.alias("restock"), F.timestamp_micros("msg_offset").alias("arrival_ts"))
    q2 = (scans.writeStream.option("checkpointLocation", f"{checkpoint}/ledger")
          .foreachBatch(_stock_sink(counts, ledger, counts_log, max_rows, compact_every)).trigger(**trigger).start())
    return [q1, q2]


SEVERAL_STATES = "spark.sql.streaming.statefulOperator.allowMultiple"
WINDOW_OUT = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("store_id", T.LongType()), T.StructField("item_upc", T.StringType()),
    T.StructField("units", T.LongType()),
])


def windowed_sales(scans_stream: DataFrame, stores: DataFrame, out: str, checkpoint: str,
                   size_minutes: int = 5, lateness_minutes: int = 10, arrival_delay: str = "1 minute",
                   trigger: dict | None = None) -> StreamingQuery:
    """Five-minute unit totals per store and item from raw scans, each emitted once.

    Windows are aligned UTC intervals of the scan time (local time less the
    store's offset).  A row counts if it arrives no later than
    ``lateness_minutes`` after its window ends; the watermark follows arrival
    time, so a window is emitted exactly once when the feed passes that
    point, and its state is dropped.  Rows may come out of arrival order by
    up to ``arrival_delay``, which also delays each window by as much.
    """
    trigger = trigger or {"processingTime": "0 seconds"}
    st = stores.select("store_id", offset_hours("timezone").alias("_off")).where(F.col("_off").isNotNull())
    size = size_minutes * 60
    last = F.col("window_end") + F.expr(f"INTERVAL {lateness_minutes} MINUTES")
    # A window closes by its last allowed arrival. Rows that come later carry their own arrival, which moves the
    # watermark on like any other, and don't count.
    rows = (scans_stream.withWatermark("arrival_ts", arrival_delay)
            .withColumn("_local", local_time("scan_datetime")).where(F.col("_local").isNotNull())
            .join(bounded_broadcast(st), "store_id")
            .withColumn("_utc", F.unix_seconds(F.col("_local").cast("timestamp")) - F.col("_off") * 3600)
            .withColumn("_ws", F.col("_utc") - F.pmod(F.col("_utc"), F.lit(size)))
            .withColumn("window_start", F.timestamp_seconds("_ws"))
            .withColumn("window_end", F.timestamp_seconds(F.col("_ws") + size))
            .select("window_start", "window_end", "store_id", "item_upc", "unit_qty",
                    F.greatest(last, F.timestamp_micros(F.unix_micros("arrival_ts"))).alias("closes"))
            .withWatermark("closes", "0 seconds").where(F.col("closes") == last))
    agg = rows.groupBy("closes", "window_start", "window_end", "store_id", "item_upc").agg(F.sum("unit_qty").alias("units"))
    # Two watermarks need queries with a single stateful step; the stream takes the setting along when it starts.
    conf = scans_stream.sparkSession.conf
    several = conf.get(SEVERAL_STATES, "true")
    conf.set(SEVERAL_STATES, "false")
    try:
        return (agg.select(*WINDOW_OUT.names).writeStream.format("parquet").option("path", out)
                .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    finally:
        conf.set(SEVERAL_STATES, several)


def ingest_files(spark, landing: str, schema: T.StructType, bronze: str, checkpoint: str,
                 max_files_per_trigger: int = 10) -> StreamingQuery:
    """Append every newly dropped CSV file in ``landing`` to bronze exactly once.

    The file source records processed files in the checkpoint, so files seen
    before a stop are skipped after it; the file sink commits each batch once.
    """
    from tillwright.sources.files import CSV_OPTIONS, _EMPTY_MARK
    opts = dict(CSV_OPTIONS)
    opts["emptyValue"] = _EMPTY_MARK
    raw = (spark.readStream.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
           .options(**opts).option("maxFilesPerTrigger", max_files_per_trigger).csv(landing))
    typed = raw.select(*[F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
                         .try_cast(f.dataType).alias(f.name) for f in schema.fields])
    return (typed.writeStream.format("parquet").option("path", bronze).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
