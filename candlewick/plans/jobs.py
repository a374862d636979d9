"""Batch jobs that write tables: cleaning, publishing, settling and merging.

Each job reads its inputs, writes its outputs (plus a quarantine table
for what it rejects) and returns the rows it wrote, read back from storage,
which also cuts the lineage of what follows.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import decode as dec
from candlewick.operators import settle
from candlewick.operators.candles import candle_input, candles, average_price_bars
from candlewick.operators.normalize import read_messages
from candlewick.functions.wire import encode_wire
from candlewick.plans.work import write_stamp
from candlewick.schemas import STORAGE_DECIMAL, STORED_TRADE_COLUMNS, STORED_TRADE_SCHEMA, TRADE_FIELDS
from candlewick.sources import tables
from candlewick.sources.logfolder import read_log_folder, write_log_folder


def clean_trades_job(spark: SparkSession, log: DataFrame, trades_path: str, quarantine_path: str) -> DataFrame:
    """Decode the whole log, keep complete trades, add timestamps and storage
    types, append them to the trades table (created if missing) with one write
    stamp, and quarantine unusable and unstorable records with their payload.

    Each of the two writes reads the log anew, which costs a second parse but
    holds nothing of the log's size on the executors.
    """
    tables.ensure_table(spark, trades_path, STORED_TRADE_SCHEMA)
    decoded = dec.decode_wire_records(log, keep=("partition", "offset", "value"))
    reason = F.coalesce(dec.quarantine_reason(), F.when(~dec.is_storable(), F.lit("unstorable")))
    tagged = (decoded.withColumn("reason", reason)
              .withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))))
    stamp = write_stamp()
    clean = dec.clean_rows(tagged.filter(F.col("reason").isNull()), stamp)
    tables.append(clean.select(*STORED_TRADE_COLUMNS), trades_path)
    tables.append(tagged.filter(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value"),
                  quarantine_path)
    # The rows of this write, recognised by their write stamp.
    return tables.read_trades(spark, trades_path).filter(F.col("processed_at") == stamp)


def publish_wire_log_job(spark: SparkSession, feed: DataFrame, log_folder: str, quarantine_path: str) -> DataFrame:
    """Normalize the raw feed, append one wire record per accepted message to
    the log folder and quarantine rejected messages with their reason."""
    verdict = read_messages(feed)
    accepted = verdict.filter(F.col("reason").isNull()).select("recv_id", encode_wire().alias("value"))
    write_log_folder(accepted, log_folder)
    verdict.filter(F.col("reason").isNotNull()).select("recv_id", "reason", "missing", "value").write.mode(
        "append").parquet(quarantine_path)
    return read_log_folder(spark, log_folder)


def normalize_feed_job(spark: SparkSession, feed: DataFrame, trades_path: str, quarantine_path: str) -> DataFrame:
    """Normalized six-field trades written to a table, rejects quarantined."""
    verdict = read_messages(feed)
    verdict.filter(F.col("reason").isNull()).select("recv_id", *TRADE_FIELDS).write.mode("append").parquet(trades_path)
    verdict.filter(F.col("reason").isNotNull()).select("recv_id", "reason", "missing", "value").write.mode(
        "append").parquet(quarantine_path)
    return spark.read.parquet(trades_path)


def conform_job(spark: SparkSession, log: DataFrame, setaside_path: str) -> DataFrame:
    """Complete trades' prices and quantities in the stored type; records that
    do not fit are written to the set-aside table with their payload."""
    decoded = dec.decode_wire_records(log, keep=("partition", "offset", "value"))
    complete = dec.complete_trades(decoded)
    dec.unstorable_trades(complete).select("partition", "offset", F.lit("unstorable").alias("reason"),
                                           "value").write.mode("append").parquet(setaside_path)
    return dec.conform_storage_types(complete).select("partition", "offset", "price", "quantity")


def quarantine_job(spark: SparkSession, log: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the log records that cannot become complete trades to their own
    table and return them."""
    dec.quarantine_records(log).write.mode("append").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def compaction_job(spark: SparkSession, candles_df: DataFrame, out_path: str) -> DataFrame:
    """Write the settled candle table (one candle per symbol and window)."""
    settle.compact_candles(candles_df).write.mode("overwrite").parquet(out_path)
    return tables.read_candles(spark, out_path)


def dedup_job(spark: SparkSession, trades_df: DataFrame, out_path: str) -> DataFrame:
    """Write the de-duplicated trades table (one row per trade)."""
    settle.dedup_trades(trades_df).write.mode("overwrite").parquet(out_path)
    return tables.read_trades(spark, out_path)


def fresh_candles(log: DataFrame) -> DataFrame:
    """5 s candles from the log in the stored types, with a flag for those
    whose volume does not fit DECIMAL(20,8)."""
    c = candles(candle_input(log), 5)
    stored_volume = F.col("total_volume").try_cast(STORAGE_DECIMAL)
    return c.withColumn("fits", stored_volume.isNotNull() | F.col("total_volume").isNull()).withColumn(
        "total_volume", stored_volume)


def kline_upsert_job(spark: SparkSession, log: DataFrame, stored: DataFrame, out_path: str,
                     setaside_path: str) -> DataFrame:
    """Recompute 5 s candles from the log and merge them into the candle table
    by (symbol, window_start); candles that cannot be stored are set aside and
    leave the stored row in place."""
    fresh = fresh_candles(log).persist(StorageLevel.MEMORY_AND_DISK)
    fresh.filter(~F.col("fits")).drop("fits").write.mode("append").parquet(setaside_path)
    merged = settle.upsert_candles(stored, fresh.filter(F.col("fits")).drop("fits"), write_stamp())
    merged.write.mode("overwrite").parquet(out_path)
    fresh.unpersist()
    return tables.read_candles(spark, out_path)


def trade_store_merge_job(spark: SparkSession, log: DataFrame, stored: DataFrame, out_path: str) -> DataFrame:
    """Merge clean trades from the log into the trades table by (symbol,
    trade_id): stored trades stay as settled, new keys get their
    earliest-arriving record."""
    decoded = dec.decode_wire_records(log, keep=("partition", "offset", "timestamp"))
    clean = dec.trade_timestamps(dec.conform_storage_types(dec.complete_trades(decoded)))
    settle.merge_trades(stored, clean, write_stamp()).write.mode("overwrite").parquet(out_path)
    return tables.read_trades(spark, out_path)


def average_price_bars_job(spark: SparkSession, log: DataFrame, bars_path: str) -> DataFrame:
    """Append 5 s average-price bars to the price-bars table and return them."""
    bars = average_price_bars(candle_input(log), 5)
    bars.write.mode("append").parquet(bars_path)
    return spark.read.parquet(bars_path)
