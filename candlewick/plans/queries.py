"""Every job as a function of ``(spark, tables)``.

``tables`` is a folder holding the input tables as ``<name>.parquet``:
``trade_log`` (the message log), ``feed_messages`` (raw exchange messages),
``trade_store`` and ``kline_store`` (the serving tables). Jobs that write put
their tables in a fresh run folder under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import backtest, correlation, impact
from candlewick.operators import candles as cdl
from candlewick.operators import decode as dec
from candlewick.operators import normalize as nrm
from candlewick.operators import orders
from candlewick.operators import quality as qa
from candlewick.operators import serving as srv
from candlewick.operators import settle, trend
from candlewick.plans import jobs
from candlewick.plans.archive import TradeArchive
from candlewick.plans.dashboard import snapshot
from candlewick.plans.work import run_folder, use_utc
from candlewick.sources import tables as tb
from candlewick.streaming import analysis

HOT_SYMBOL = "ZELUSDX"


def _log(spark, tables):
    return tb.read_log(use_utc(spark), tb.table_path(tables, "trade_log"))


def _feed(spark, tables):
    return tb.read_feed(use_utc(spark), tb.table_path(tables, "feed_messages"))


def _trades(spark, tables):
    return tb.read_trades(use_utc(spark), tb.table_path(tables, "trade_store"))


def _candles(spark, tables):
    return tb.read_candles(use_utc(spark), tb.table_path(tables, "kline_store"))


# Message log: decoding and validation.

def decode_wire_records(spark: SparkSession, tables: str) -> DataFrame:
    return dec.decode_wire_records(_log(spark, tables))


def complete_trades(spark: SparkSession, tables: str) -> DataFrame:
    return dec.complete_trades(dec.decode_wire_records(_log(spark, tables)))


def aggregatable_trades(spark: SparkSession, tables: str) -> DataFrame:
    return dec.aggregatable_trades(dec.decode_wire_records(_log(spark, tables)))


def trade_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    trades = dec.trade_timestamps(complete_trades(spark, tables))
    return trades.select("partition", "offset", "event_time_ms", "trade_time_ms", "event_time", "trade_time")


def conform_storage_types(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.conform_job(spark, _log(spark, tables), run_folder(spark, "conform") + "/set_aside")


def wire_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    encoded = dec.encode_trades(complete_trades(spark, tables))
    return dec.decode_wire_records(encoded)


def quarantine_wire_records(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.quarantine_job(spark, _log(spark, tables), run_folder(spark, "quarantine") + "/quarantine")


def clean_trades(spark: SparkSession, tables: str) -> DataFrame:
    run = run_folder(spark, "clean_trades")
    return jobs.clean_trades_job(spark, _log(spark, tables), run + "/trades", run + "/quarantine")


# Candles and bars from the log.

def candles_5s(spark: SparkSession, tables: str) -> DataFrame:
    return cdl.candles(cdl.candle_input(_log(spark, tables)), 5)


def candles_1m(spark: SparkSession, tables: str) -> DataFrame:
    return cdl.candles(cdl.candle_input(_log(spark, tables)), 60)


def candles_1h(spark: SparkSession, tables: str) -> DataFrame:
    return cdl.candles(cdl.candle_input(_log(spark, tables)), 3600)


def candles_sliding(spark: SparkSession, tables: str) -> DataFrame:
    return cdl.candles(cdl.candle_input(_log(spark, tables)), 10, 5)


def average_price_bars(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.average_price_bars_job(spark, _log(spark, tables), run_folder(spark, "price_bars") + "/bars")


def candles_multi_interval(spark: SparkSession, tables: str) -> DataFrame:
    return cdl.multi_interval_candles(cdl.candle_input(_log(spark, tables)))


def symbol_session_summary(spark: SparkSession, tables: str) -> DataFrame:
    return cdl.session_summary(cdl.candle_input(_log(spark, tables)))


# Stored tables: candles rebuilt, rolled up, settled, merged and audited.

def candles_from_trade_store(spark: SparkSession, tables: str) -> DataFrame:
    return cdl.candles(settle.first_write_per_trade(_trades(spark, tables)), 5)


def kline_store_compaction(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.compaction_job(spark, _candles(spark, tables), run_folder(spark, "compaction") + "/candles")


def candle_rollup_1m(spark: SparkSession, tables: str) -> DataFrame:
    return cdl.roll_up(settle.compact_candles(_candles(spark, tables)), 60)


def candle_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return qa.candle_gaps(_candles(spark, tables))


def candle_emit_delay(spark: SparkSession, tables: str) -> DataFrame:
    return qa.candle_emit_delay(_candles(spark, tables))


def trade_store_dedup(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.dedup_job(spark, _trades(spark, tables), run_folder(spark, "dedup") + "/trades")


def kline_upsert(spark: SparkSession, tables: str) -> DataFrame:
    run = run_folder(spark, "kline_upsert")
    return jobs.kline_upsert_job(spark, _log(spark, tables), _candles(spark, tables), run + "/candles",
                                 run + "/set_aside")


def trade_store_merge(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.trade_store_merge_job(spark, _log(spark, tables), _trades(spark, tables),
                                      run_folder(spark, "trade_merge") + "/trades")


def trade_store_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    return settle.trade_duplicates(_trades(spark, tables))


def kline_store_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return settle.candle_conflicts(_candles(spark, tables))


def kline_store_check(spark: SparkSession, tables: str) -> DataFrame:
    return settle.candle_breaches(_candles(spark, tables))


def candle_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    stored = settle.compact_candles(_candles(spark, tables))
    rebuilt = candles_from_trade_store(spark, tables)
    return settle.reconcile_candles(stored, rebuilt)


def taker_orders(spark: SparkSession, tables: str) -> DataFrame:
    """The orders behind the stored trades, each with its fills, size and prices."""
    return orders.taker_orders(_trades(spark, tables))


def candle_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Every symbol's candles as a series without gaps, with one- and five-minute moving averages."""
    return trend.candle_trend(settle.compact_candles(_candles(spark, tables)))


def strategy_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """How a moving-average crossover would have done on every symbol's candles, against simply holding."""
    return backtest.backtest(settle.compact_candles(_candles(spark, tables)))


def market_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Correlation of one-minute returns for every pair of symbols."""
    candles = _candles(spark, tables)
    symbols = candles.agg(F.approx_count_distinct("symbol")).first()[0]
    return correlation.market_correlation(settle.compact_candles(candles), symbols)


def price_impact(spark: SparkSession, tables: str) -> DataFrame:
    """The price before every taker order and 10 and 60 seconds after it."""
    return impact.price_impact(_trades(spark, tables))


def _archive(spark, tables):
    archive = TradeArchive(spark, run_folder(spark, "trade_archive"))
    archive.append(_trades(spark, tables))
    archive.move()
    return archive


def trade_store_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Move all but the newest hour of stored trades to an archive and report what each archived hour holds."""
    return _archive(spark, tables).report()


def latest_trades_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 newest distinct trades, found by reading only the newest hours of a table split by hour."""
    return _archive(spark, tables).latest(50)


# Dashboard.

def latest_trades(spark: SparkSession, tables: str) -> DataFrame:
    return srv.latest_trades(_trades(spark, tables), 50)


def latest_trades_for_symbol(spark: SparkSession, tables: str) -> DataFrame:
    return srv.latest_trades(_trades(spark, tables), 50, symbol=HOT_SYMBOL)


def latest_candles(spark: SparkSession, tables: str) -> DataFrame:
    return srv.latest_candles(_candles(spark, tables), 100)


def latest_quote(spark: SparkSession, tables: str) -> DataFrame:
    return srv.latest_quote(_trades(spark, tables))


def latest_quote_per_symbol(spark: SparkSession, tables: str) -> DataFrame:
    return srv.latest_quote_per_symbol(_trades(spark, tables))


def candlestick_series(spark: SparkSession, tables: str) -> DataFrame:
    return srv.candlestick_series(_candles(spark, tables), 100)


def volume_series(spark: SparkSession, tables: str) -> DataFrame:
    return srv.volume_series(_candles(spark, tables), 100)


def trade_count_series(spark: SparkSession, tables: str) -> DataFrame:
    return srv.trade_count_series(_candles(spark, tables), 100)


def headline(spark: SparkSession, tables: str) -> DataFrame:
    return srv.headline(_trades(spark, tables), HOT_SYMBOL)


def symbol_candles_range(spark: SparkSession, tables: str) -> DataFrame:
    settled = settle.compact_candles(_candles(spark, tables))
    return srv.symbol_candles_range(settled, HOT_SYMBOL, "2025-06-02 09:00:00", "2025-06-02 10:00:00")


def dashboard_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    return snapshot(_trades(spark, tables), _candles(spark, tables), HOT_SYMBOL)


# Raw feed.

def normalize_feed(spark: SparkSession, tables: str) -> DataFrame:
    run = run_folder(spark, "normalize_feed")
    return jobs.normalize_feed_job(spark, _feed(spark, tables), run + "/trades", run + "/quarantine")


def feed_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return nrm.feed_rejects(_feed(spark, tables))


def publish_wire_log(spark: SparkSession, tables: str) -> DataFrame:
    run = run_folder(spark, "publish_wire_log")
    return jobs.publish_wire_log_job(spark, _feed(spark, tables), run + "/log", run + "/quarantine")


def feed_reconnect_replays(spark: SparkSession, tables: str) -> DataFrame:
    return qa.feed_replays(_feed(spark, tables))


# Quality reports over the log.

def _decoded_with_arrival(spark, tables):
    return dec.decode_wire_records(_log(spark, tables), keep=("partition", "offset", "timestamp"))


def ingest_latency_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return qa.latency_quantiles(dec.complete_trades(_decoded_with_arrival(spark, tables)))


def price_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return qa.price_quantiles(complete_trades(spark, tables))


def suspect_prices(spark: SparkSession, tables: str) -> DataFrame:
    return qa.suspect_prices(aggregatable_trades(spark, tables))


def approx_distinct_trades(spark: SparkSession, tables: str) -> DataFrame:
    return qa.approx_distinct_trades(complete_trades(spark, tables))


def exchange_delay_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return qa.exchange_delay_histogram(complete_trades(spark, tables))


def trade_id_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return qa.id_gaps(complete_trades(spark, tables)).select("symbol", "gap_first", "gap_last", "missing")


def symbol_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    return qa.spelling_variants(complete_trades(spark, tables))


def late_arrival_profile(spark: SparkSession, tables: str) -> DataFrame:
    return qa.late_arrival_profile(dec.aggregatable_trades(_decoded_with_arrival(spark, tables)))


def duplicate_wire_records(spark: SparkSession, tables: str) -> DataFrame:
    return qa.duplicate_deliveries(dec.complete_trades(_decoded_with_arrival(spark, tables)))


def log_partition_summary(spark: SparkSession, tables: str) -> DataFrame:
    return qa.partition_summary(_decoded_with_arrival(spark, tables))
