"""Stateless and keyed streaming jobs over the message log: cleaning,
first-copy de-duplication and the live latest-quote table; and the streaming
feed producer.

All write through ``foreachBatch`` into tables keyed by query and batch
(``candlewick.streaming.sinks``), so a replayed batch is harmless, and all keep
their offsets in a caller-given checkpoint.
"""

import logging

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.wire import encode_wire
from candlewick.operators import decode as dec
from candlewick.operators.normalize import read_messages
from candlewick.plans.work import write_stamp
from candlewick.schemas import STORED_TRADE_COLUMNS, STORED_TRADE_SCHEMA
from candlewick.sources.parts import HOUR_MS, PartedTables, period_of
from candlewick.streaming.sinks import KeyedTable, batch_writer, overwrite_batch, query_id

log = logging.getLogger(__name__)

#: Name of the trades in a table split by hour.
TRADES = "trades"


def trade_hour() -> Column:
    return period_of(F.col("trade_time_ms"), HOUR_MS)


class CleaningBatchWriter:
    """Cleaning: decode, keep complete storable trades, add timestamps and one
    write stamp per batch, append to the trades table. Unusable and unstorable
    records go to ``<checkpoint>/quarantine``; each batch's outcome (records
    read, trades written, or no data) goes to ``<checkpoint>/report``. An empty
    batch writes nothing but its report row."""

    def __init__(self, trades_path: str, checkpoint: str):
        self.trades_path = trades_path
        self.root = checkpoint.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, query = batch.sparkSession, query_id(batch)
        decoded = dec.decode_wire_records(batch, keep=("partition", "offset", "value"))
        reason = F.coalesce(dec.quarantine_reason(), F.when(~dec.is_storable(), F.lit("unstorable")))
        tagged = (decoded.withColumn("reason", reason)
                  .withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
                  .persist(StorageLevel.MEMORY_AND_DISK))
        counts = tagged.agg(F.count(F.lit(1)).alias("records"),
                            F.count_if(F.col("reason").isNull()).alias("trades")).first()
        if counts["records"]:
            clean = dec.clean_rows(tagged.filter(F.col("reason").isNull()), write_stamp())
            if counts["trades"]:
                self.store(clean.select(*STORED_TRADE_COLUMNS), batch_id, query)
            rejects = tagged.filter(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")
            overwrite_batch(rejects, f"{self.root}/quarantine", batch_id, query)
        outcome = "written" if counts["trades"] else "no data"
        log.info("cleaning batch %s: %s records, %s trades, %s", batch_id, counts["records"], counts["trades"], outcome)
        report = spark.createDataFrame([(int(batch_id), int(counts["records"]), int(counts["trades"]), outcome)],
                                       "batch_id bigint, records bigint, trades bigint, outcome string")
        overwrite_batch(report, f"{self.root}/report", batch_id, query)
        tagged.unpersist()

    def store(self, trades: DataFrame, batch_id: int, query: str) -> None:
        overwrite_batch(trades, self.trades_path, batch_id, query)


class MergingBatchWriter(CleaningBatchWriter):
    """Cleaning into a trades table split by hour of trade time, whose small files are merged as the stream goes on.

    A batch adds one file per hour, or several of about a million rows, and, in the same commit, merges hours that have come to more than
    ``most_parts`` of them. Readers see the table before or after a batch, never in between."""

    def __init__(self, trades_path: str, checkpoint: str, most_parts: int = 8):
        super().__init__(trades_path, checkpoint)
        self.tables, self.most_parts = PartedTables(trades_path), most_parts

    def store(self, trades: DataFrame, batch_id: int, query: str) -> None:
        spark, state = trades.sparkSession, self.tables.before(trades.sparkSession, query, batch_id)
        if state is not None:
            # A large batch can lie in a single hour, whose rows are then written by several tasks.
            rows = dict(trades.groupBy(trade_hour()).count().collect())
            state = state.plus(self.tables.write(trades, TRADES, trade_hour(), rows))
            self.tables.commit(spark, self.tables.merge(spark, state, TRADES, STORED_TRADE_SCHEMA, trade_hour(), self.most_parts), query, batch_id)


def merge_trades_table(spark: SparkSession, trades_path: str) -> None:
    """Merge what is left of small files, after the stream has stopped. Without any, nothing is written."""
    tables = PartedTables(trades_path)
    state = tables.newest(spark)
    merged = tables.merge(spark, state, TRADES, STORED_TRADE_SCHEMA, trade_hour())
    if merged is not state:
        tables.commit(spark, merged)


def hourly_files(spark: SparkSession, trades_path: str) -> DataFrame:
    """Per hour of trade time: rows, quantity and files of a trades table that is split by hour."""
    rows = PartedTables(trades_path).read(spark, TRADES, STORED_TRADE_SCHEMA)
    # An empty table is not read from files.
    path = F.col("_metadata.file_path") if rows.inputFiles() else F.lit("")
    hour = F.timestamp_millis(trade_hour() * HOUR_MS).alias("hour_start")
    files = rows.groupBy(hour, path.alias("path")).agg(F.count(F.lit(1)).alias("trades"), F.sum("quantity").alias("quantity"))
    return files.groupBy("hour_start").agg(F.sum("trades").alias("trades"), F.sum("quantity").cast("decimal(30,8)").alias("total_quantity"),
                                           F.count(F.lit(1)).alias("files"))


def first_copies(log_stream: DataFrame) -> DataFrame:
    """Per trade (symbol, trade_id): the earliest-arriving clean copy
    (timestamp, partition, offset) and the batch times the key was first and
    last seen. As a streaming aggregation in update mode, Spark keeps one
    entry per trade in its state store and each batch touches only its own
    keys, so the cost of a batch does not grow with the trades already
    stored."""
    decoded = dec.decode_wire_records(log_stream, keep=("partition", "offset", "timestamp"))
    clean = dec.trade_timestamps(dec.conform_storage_types(dec.complete_trades(decoded)))
    body = [c for c in STORED_TRADE_COLUMNS if c not in ("symbol", "trade_id", "processed_at")]
    clean = clean.withColumn("_seen", F.current_timestamp())
    return clean.groupBy("symbol", "trade_id").agg(
        F.min_by(F.struct(*body), F.struct("timestamp", "partition", "offset")).alias("first"),
        F.min("_seen").alias("first_seen"),
        F.max("_seen").alias("last_seen"))


class FirstCopyBatchWriter:
    """Appends the trades first seen in this batch (their earliest copy); keys
    seen in earlier batches are already stored and are skipped."""

    def __init__(self, trades_path: str):
        self.trades_path = trades_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(F.col("first_seen") == F.col("last_seen"))
        rows = new.select("symbol", "trade_id", "first.*").withColumn("processed_at", write_stamp())
        overwrite_batch(rows.select(*STORED_TRADE_COLUMNS), self.trades_path, batch_id, query_id(batch))


def latest_quotes(log_stream: DataFrame) -> DataFrame:
    """Per symbol: the clean trade with the largest (trade_time_ms, trade_id),
    ties to the last arrival. A streaming aggregation in update mode: Spark
    keeps one entry per symbol in its state store and emits the symbols each
    batch touched."""
    decoded = dec.decode_wire_records(log_stream, keep=("partition", "offset", "timestamp"))
    trades = dec.conform_storage_types(dec.complete_trades(decoded))
    rank = F.struct("trade_time_ms", "trade_id", "timestamp", "partition", "offset")
    return (trades.groupBy("symbol").agg(F.max_by(F.struct("trade_id", "price", "trade_time_ms"), rank).alias("w"))
            .select("symbol", "w.trade_id", "w.price", "w.trade_time_ms"))


class FeedBatchWriter:
    """Streaming producer: normalize raw messages and append one wire record per
    accepted message to the log folder (JSON lines, one folder partition per
    batch); rejected messages go to ``<checkpoint>/quarantine``."""

    def __init__(self, log_folder: str, checkpoint: str):
        self.log_folder = log_folder
        self.root = checkpoint.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        verdict = read_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        accepted = verdict.filter(F.col("reason").isNull()).select(
            "recv_id", F.unix_millis("received_at").alias("timestamp_ms"), encode_wire().alias("value"))
        batch_writer(accepted, batch_id, query_id(batch)).json(self.log_folder)
        overwrite_batch(verdict.filter(F.col("reason").isNotNull()).select("recv_id", "reason", "missing", "value"),
                        f"{self.root}/quarantine", batch_id, query_id(batch))
        verdict.unpersist()


def start(source: DataFrame, body, checkpoint: str, trigger: dict | None = None, query_name: str | None = None):
    """Start a ``foreachBatch`` stream with offsets under ``<checkpoint>/offsets``.
    No trigger means back-to-back micro-batches."""
    writer = source.writeStream.foreachBatch(body).option("checkpointLocation", f"{checkpoint.rstrip('/')}/offsets")
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def start_cleaning(source: DataFrame, trades_path: str, checkpoint: str, trigger: dict | None = None):
    """The cleaning job."""
    return start(source, CleaningBatchWriter(trades_path, checkpoint), checkpoint, trigger, "clean_trades")


def start_merging_cleaning(source: DataFrame, trades_path: str, checkpoint: str, trigger: dict | None = None, most_parts: int = 8):
    """The cleaning job on a trades table that stays in few files."""
    return start(source, MergingBatchWriter(trades_path, checkpoint, most_parts), checkpoint, trigger, "clean_trades")


def start_first_copy_cleaning(source: DataFrame, trades_path: str, checkpoint: str, trigger: dict | None = None):
    """Cleaning that stores each trade once (first arrival), with the seen keys
    in the state store under ``checkpoint``."""
    writer = (first_copies(source).writeStream.outputMode("update")
              .foreachBatch(FirstCopyBatchWriter(trades_path))
              .option("checkpointLocation", f"{checkpoint.rstrip('/')}/offsets").queryName("dedup_trades"))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


QUOTE_SCHEMA = "symbol string, trade_id bigint, price decimal(20,8), trade_time_ms bigint"


def quote_table(path: str) -> KeyedTable:
    """The live quote table: one row per symbol."""
    return KeyedTable(path, ["symbol"])


def start_latest_quotes(source: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Merges the symbols each batch changed into the live quote table."""
    table = quote_table(table_path)
    writer = (latest_quotes(source).writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: table.upsert(batch, batch_id, query_id(batch)))
              .option("checkpointLocation", f"{checkpoint.rstrip('/')}/offsets").queryName("latest_quotes"))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_feed_producer(source: DataFrame, log_folder: str, checkpoint: str, trigger: dict | None = None):
    return start(source, FeedBatchWriter(log_folder, checkpoint), checkpoint, trigger, "feed_producer")
