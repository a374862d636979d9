"""The streaming jobs as functions of ``(spark, tables)``: each reads a stored
table as a file stream, runs until the stream is drained
(``availableNow``), and returns what its sink holds.

In production the same ``start_*`` functions take a Kafka stream
(``candlewick.sources.kafka``) and a processing-time trigger.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.timecols import bucket_start_ms
from candlewick.operators.candles import candles
from candlewick.operators.decode import aggregatable_trades, conform_storage_types, decode_wire_records
from candlewick.operators.layers import layered_candles, stored_until
from candlewick.operators.settle import first_write_per_trade
from candlewick.plans.corrections import correct_candles
from candlewick.plans.work import run_folder, use_utc
from candlewick.schemas import CANDLE_SCHEMA, FEED_SCHEMA, LOG_SCHEMA, PRICE_BAR_SCHEMA, STORED_TRADE_SCHEMA
from candlewick.sources.logfolder import read_log_folder, read_log_folder_stream
from candlewick.sources.tables import dealt, read_log, read_trades, table_path
from candlewick.streaming import analysis, cleaning, fanout
from candlewick.streaming.alerts import read_alerts, start_price_alerts
from candlewick.streaming.candles import CandleSpec, candle_table, start_candle_stream
from candlewick.streaming.late import read_late_trades, read_slices, start_late_trades
from candlewick.streaming.sinks import read_table
from candlewick.streaming.watermarks import slice_limits

DRAIN = {"availableNow": True}
#: Most bytes of files that a replayed micro-batch takes.
BATCH_BYTES = 16 << 30


def log_stream(spark: SparkSession, path_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as a file stream (files in arrival order), in micro-batches
    of bounded size."""
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return dealt(use_utc(spark).readStream.schema(LOG_SCHEMA).option(*limit).parquet(path_glob))


def feed_stream(spark: SparkSession, path_glob: str) -> DataFrame:
    return use_utc(spark).readStream.schema(FEED_SCHEMA).option("maxBytesPerTrigger", BATCH_BYTES).parquet(path_glob)


def table_glob(tables: str, name: str) -> str:
    # A file stream needs a directory or a glob, not a single-file path.
    return f"{tables.rstrip('/')}/{name}.parquet*"


def log_limits(spark: SparkSession, tables: str, run: str) -> DataFrame:
    """What had closed to each arrival slice of the stored log."""
    return slice_limits(read_log(use_utc(spark), table_path(tables, "trade_log")), run + "/limits")


def candle_sink(spark: SparkSession, run: str, spec: CandleSpec) -> DataFrame:
    schema = PRICE_BAR_SCHEMA if spec.measures == "average" else CANDLE_SCHEMA
    if spec.mode != "append":
        return candle_table(run + "/sink").read(spark, schema)
    return read_table(spark, run + "/sink", schema)


def run_candles(spark: SparkSession, source_glob: str, run: str, spec: CandleSpec = CandleSpec()) -> DataFrame:
    """Drain a log into candles under ``run`` and return them. The trades that come too late for them are stored
    first (``<run>/late``), with the arrival slices by which the candle job then replays the log."""
    start_late_trades(log_stream(spark, source_glob), run + "/late", run + "/checkpoint/late", spec, DRAIN).awaitTermination()
    start_candle_stream(log_stream(spark, source_glob), run + "/sink", run + "/checkpoint", spec, DRAIN,
                        read_slices(spark, run + "/late")).awaitTermination()
    return candle_sink(spark, run, spec)


def _candle_query(spark, tables, name, spec):
    return run_candles(spark, table_glob(tables, "trade_log"), run_folder(spark, name), spec)


def stream_candles_5s(spark: SparkSession, tables: str) -> DataFrame:
    return _candle_query(spark, tables, "stream_candles_5s", CandleSpec())


def stream_candles_1m(spark: SparkSession, tables: str) -> DataFrame:
    return _candle_query(spark, tables, "stream_candles_1m", CandleSpec(interval_s=60))


def stream_candles_sliding(spark: SparkSession, tables: str) -> DataFrame:
    return _candle_query(spark, tables, "stream_candles_sliding", CandleSpec(interval_s=10, slide_s=5))


def stream_average_price_bars(spark: SparkSession, tables: str) -> DataFrame:
    return _candle_query(spark, tables, "stream_price_bars", CandleSpec(measures="average"))


def stream_kline_upsert(spark: SparkSession, tables: str) -> DataFrame:
    return _candle_query(spark, tables, "stream_kline_upsert", CandleSpec(mode="upsert"))


def stream_batch_report(spark: SparkSession, tables: str) -> DataFrame:
    """What each micro-batch of the candle stream did with the log, from what the stream stored."""
    run = run_folder(spark, "stream_batch_report")
    candles = run_candles(spark, table_glob(tables, "trade_log"), run)
    return analysis.batch_report(read_slices(spark, run + "/late"), read_late_trades(spark, run + "/late"), candles)


def stream_late_trades(spark: SparkSession, tables: str) -> DataFrame:
    """The trades of the log that come too late for the candle stream."""
    run = run_folder(spark, "stream_late_trades")
    start_late_trades(log_stream(spark, table_glob(tables, "trade_log")), run + "/late", run + "/checkpoint", trigger=DRAIN).awaitTermination()
    return read_late_trades(spark, run + "/late").drop("price", "quantity")


def stream_clean_trades(spark: SparkSession, tables: str) -> DataFrame:
    run = run_folder(spark, "stream_clean_trades")
    cleaning.start_cleaning(log_stream(spark, table_glob(tables, "trade_log")), run + "/trades",
                            run + "/checkpoint", DRAIN).awaitTermination()
    return read_table(spark, run + "/trades", STORED_TRADE_SCHEMA)


def stream_dedup_trades(spark: SparkSession, tables: str) -> DataFrame:
    run = run_folder(spark, "stream_dedup_trades")
    cleaning.start_first_copy_cleaning(log_stream(spark, table_glob(tables, "trade_log")), run + "/trades",
                                       run + "/checkpoint", DRAIN).awaitTermination()
    return read_table(spark, run + "/trades", STORED_TRADE_SCHEMA)


def stream_latest_quote(spark: SparkSession, tables: str) -> DataFrame:
    run = run_folder(spark, "stream_latest_quote")
    cleaning.start_latest_quotes(log_stream(spark, table_glob(tables, "trade_log")), run + "/quotes",
                                 run + "/checkpoint", DRAIN).awaitTermination()
    return cleaning.quote_table(run + "/quotes").read(spark, cleaning.QUOTE_SCHEMA).select("symbol", "trade_id", "price", "trade_time_ms")


def stream_price_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """An alert each time a symbol's price has moved one percent since its last alert."""
    run = run_folder(spark, "stream_price_alerts")
    start_price_alerts(log_stream(spark, table_glob(tables, "trade_log")), run + "/alerts", run + "/checkpoint", DRAIN).awaitTermination()
    return read_alerts(spark, run + "/alerts")


def stream_normalize_feed(spark: SparkSession, tables: str) -> DataFrame:
    run = run_folder(spark, "stream_normalize_feed")
    cleaning.start_feed_producer(feed_stream(spark, table_glob(tables, "feed_messages")), run + "/log",
                                 run + "/checkpoint", DRAIN).awaitTermination()
    return read_log_folder(spark, run + "/log")


def fan_out(spark: SparkSession, source, run: str, limits: DataFrame) -> None:
    """Start the cleaning and candle streams together on one log (``source()`` opens it), each with its
    own checkpoint and sink, and wait until both have drained it."""
    started = fanout.start_all(source, run + "/trades", run + "/candles", run + "/checkpoints", CandleSpec(), DRAIN, limits)
    fanout.await_all(spark, started)


def per_symbol(counts: dict[str, DataFrame]) -> DataFrame:
    """Per symbol the counts that several tables hold (each symbol, n), 0 where a table has none."""
    marked = [df.select("symbol", *[(F.col("n") if c == name else F.lit(0)).cast("bigint").alias(c) for c in counts])
              for name, df in counts.items()]
    return reduce(DataFrame.unionByName, marked).groupBy("symbol").agg(*[F.sum(c).alias(c) for c in counts])


def stored_and_emitted(spark: SparkSession, run: str) -> dict[str, DataFrame]:
    """What the two streams of ``fan_out`` stored per symbol: trades, and trades in emitted candles."""
    trades, candles = read_table(spark, run + "/trades", STORED_TRADE_SCHEMA), read_table(spark, run + "/candles", CANDLE_SCHEMA)
    return {"stored_trades": trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("n")),
            "candle_trades": candles.groupBy("symbol").agg(F.sum("trade_count").alias("n"))}


def stream_fan_out(spark: SparkSession, tables: str) -> DataFrame:
    """Run cleaning and candles together over one log and reconcile per symbol what each stored."""
    run, source = run_folder(spark, "stream_fan_out"), table_glob(tables, "trade_log")
    fan_out(spark, lambda: log_stream(spark, source), run, log_limits(spark, tables, run))
    return per_symbol(stored_and_emitted(spark, run))


def feed_to_tables(spark: SparkSession, source_glob: str, run: str) -> DataFrame:
    """Take a raw feed through the whole project and account per symbol for every message that it accepts.

    The producer publishes accepted messages to a log folder. The cleaning, candle and late-trade streams read that log,
    each with a checkpoint of its own under ``<run>/checkpoints``. A trade in a window that ends after the last
    watermark is still open in the candle job's state.
    """
    cleaning.start_feed_producer(feed_stream(spark, source_glob), run + "/log", run + "/checkpoints/producer", DRAIN).awaitTermination()
    folder = run + "/log/*/*"

    def source() -> DataFrame:
        return read_log_folder_stream(spark, folder, maxBytesPerTrigger=str(BATCH_BYTES))

    spec = CandleSpec()
    start_late_trades(source(), run + "/late", run + "/checkpoints/late", spec, DRAIN).awaitTermination()
    slices = read_slices(spark, run + "/late")
    fan_out(spark, source, run, slices)
    published = decode_wire_records(read_log_folder(spark, run + "/log"), keep=())
    end = bucket_start_ms(F.col("trade_time_ms"), spec.interval_s * 1000) + spec.interval_s * 1000
    newest = slices.agg(F.max("slice_max_ms").alias("ms")).first()["ms"]
    is_open = end > F.lit(newest).cast("bigint") - spec.delay_s * 1000
    counts = {name: df.groupBy("symbol").agg(F.count(F.lit(1)).alias("n")) for name, df in {
        "published": published, "late_dropped": read_late_trades(spark, run + "/late"),
        "open_trades": conform_storage_types(aggregatable_trades(published)).filter(is_open)}.items()}
    accounted = per_symbol({"published": counts["published"]} | stored_and_emitted(spark, run) | counts)
    return accounted.select("symbol", "published", "stored_trades", "candle_trades", "late_dropped", "open_trades")


def stream_feed_to_tables(spark: SparkSession, tables: str) -> DataFrame:
    return feed_to_tables(spark, table_glob(tables, "feed_messages"), run_folder(spark, "stream_feed_to_tables"))


def lambda_candles(spark: SparkSession, tables: str) -> DataFrame:
    """One candle history: recomputed from stored trades as far as they go, continued by the candle stream."""
    trades = read_trades(use_utc(spark), table_path(tables, "trade_store"))
    return layered_candles(candles(first_write_per_trade(trades)), stream_candles_5s(spark, tables), stored_until(trades))


def late_trade_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Correct the candles that the candle stream closed before all their trades had come."""
    run = run_folder(spark, "late_trade_corrections")
    run_candles(spark, table_glob(tables, "trade_log"), run, CandleSpec(mode="keyed"))
    log = read_log(spark, table_path(tables, "trade_log"))
    return correct_candles(spark, log, read_late_trades(spark, run + "/late"), candle_table(run + "/sink"), run + "/corrections")
