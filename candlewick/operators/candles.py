"""Event-time OHLCV candles and average-price bars.

Windows are epoch-aligned and half-open, ``[start, start + interval)``, on
``trade_time_ms``; a sliding window additionally starts every ``slide``.
Open and close follow the total trade order ``(trade_time_ms, trade_id)``;
among trades tied on both, the open takes the smallest price (a null price
counts as smallest) and the close the largest, so the result never depends on
input order or partitioning.

Grouping is on (symbol, window), so a hot symbol spreads over its many
windows, and every measure is algebraic: Spark aggregates partially before the
shuffle and moves one buffer per (symbol, window) per task.
"""

from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.timecols import bucket_start_ms
from candlewick.operators.decode import aggregatable_trades, conform_storage_types, decode_wire_records

OHLCV_COLUMNS = ["open_price", "high_price", "low_price", "close_price", "total_volume", "trade_count"]


def trade_order() -> Column:
    """Sort key of a trade inside a window; price breaks exact ties."""
    return F.struct("trade_time_ms", "trade_id", "price")


def candle_input(log: DataFrame) -> DataFrame:
    """Trades that count in candles: aggregatable, with price and quantity in
    the stored 8-decimal type (NaN becomes null; unstorable records are left
    out)."""
    decoded = decode_wire_records(log, keep=())
    return conform_storage_types(aggregatable_trades(decoded)).select(
        "symbol", "trade_id", "trade_time_ms", "price", "quantity")


def assign_windows(trades: DataFrame, interval_s: int, slide_s: int | None = None) -> DataFrame:
    """Adds ``ws_ms``, the window start in epoch ms. A sliding window puts each
    trade in ``interval / slide`` windows (one row per trade and window)."""
    interval_ms = int(interval_s * 1000)
    ttm = F.col("trade_time_ms")
    if slide_s is None or slide_s == interval_s:
        return trades.withColumn("ws_ms", bucket_start_ms(ttm, interval_ms))
    slide_ms = int(slide_s * 1000)
    if interval_ms % slide_ms:
        raise ValueError("the window interval must be a whole multiple of the slide")
    last = bucket_start_ms(ttm, slide_ms)
    first = last - F.lit(interval_ms - slide_ms)
    return trades.withColumn("ws_ms", F.explode(F.sequence(first, last, F.lit(slide_ms))))


def ohlcv_measures() -> list[Column]:
    order = trade_order()
    return [
        F.min_by("price", order).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", order).alias("close_price"),
        F.sum("quantity").alias("total_volume"),
        F.count(F.lit(1)).alias("trade_count"),
    ]


def _with_bounds(df: DataFrame, interval_s) -> DataFrame:
    """Window bounds from ``window_start``; ``interval_s`` is a number or a column."""
    width = F.lit(int(interval_s)) if isinstance(interval_s, int) else interval_s
    return df.withColumn("window_end", F.col("window_start") + F.make_dt_interval(secs=width))


def _grouped(trades_with_windows: DataFrame, measures, extra_keys=()) -> DataFrame:
    """Aggregate per (symbol, window_start[, extra keys]). Grouping on the
    timestamp itself leaves the result hash-partitioned on the key that later
    joins use, so a join on (symbol, window_start) needs no second shuffle."""
    start = F.timestamp_millis("ws_ms").alias("window_start")
    return trades_with_windows.groupBy("symbol", start, *extra_keys).agg(*measures)


def candles(trades: DataFrame, interval_s: int = 5, slide_s: int | None = None) -> DataFrame:
    """One OHLCV candle per symbol and non-empty window.

    Columns: window_start, window_end, symbol, open_price, high_price,
    low_price, close_price, total_volume (exact DECIMAL sum), trade_count.
    """
    grouped = _grouped(assign_windows(trades, interval_s, slide_s), ohlcv_measures())
    return _with_bounds(grouped, interval_s).select(
        "window_start", "window_end", "symbol", *OHLCV_COLUMNS)


def average_price_bars(trades: DataFrame, interval_s: int = 5) -> DataFrame:
    """Plain (not volume-weighted) mean of the non-null prices, volume and trade
    count per symbol and window. The mean is the exact decimal sum as a double
    divided by the count (a decimal average would round to 12 places, too
    coarse for prices of 1e-5)."""
    grouped = _grouped(assign_windows(trades, interval_s), [
        (F.sum("price").cast("double") / F.count("price")).alias("avg_price"),
        F.sum("quantity").alias("total_volume"),
        F.count(F.lit(1)).alias("trade_count")])
    return _with_bounds(grouped, interval_s).select(
        "window_start", "window_end", "symbol", "avg_price", "total_volume", "trade_count")


def _rolled_measures() -> list[Column]:
    """The measures of a candle from those of finer ones, which start at ``fine_start``."""
    return [
        F.min_by("open_price", "fine_start").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "fine_start").alias("close_price"),
        F.sum("total_volume").cast("decimal(30,8)").alias("total_volume"),
        F.sum("trade_count").cast("bigint").alias("trade_count")]


def roll_up(candles_df: DataFrame, interval_s: int) -> DataFrame:
    """Coarser candles from finer, non-overlapping ones: open of the earliest,
    close of the latest, extremes of the extremes, sums of volume and count.
    The coarse interval must be a whole multiple of the fine one."""
    ws_ms = bucket_start_ms(F.unix_millis("window_start"), int(interval_s * 1000))
    grouped = candles_df.withColumn("ws_ms", ws_ms).withColumnRenamed("window_start", "fine_start")
    grouped = _grouped(grouped, _rolled_measures())
    return _with_bounds(grouped, interval_s).select(
        "window_start", "window_end", "symbol", *OHLCV_COLUMNS)


def multi_interval_candles(trades: DataFrame, intervals_s=(5, 60, 3600)) -> DataFrame:
    """Candles at several intervals from one pass over the trades, tagged with
    ``interval_s``. Trades are aggregated once, into candles of the longest
    interval that divides all others; each of those is then paired with its
    window at every interval, so no trade is copied or sorted per interval."""
    fine = candles(trades, gcd(*map(int, intervals_s))).withColumnRenamed("window_start", "fine_start")
    pairs = F.array(*[F.struct(F.lit(int(w)).alias("interval_s"),
                               bucket_start_ms(F.unix_millis("fine_start"), int(w) * 1000).alias("ws_ms")) for w in intervals_s])
    tagged = fine.withColumn("_w", F.explode(pairs)).select("*", "_w.interval_s", "_w.ws_ms").drop("_w")
    out = _with_bounds(_grouped(tagged, _rolled_measures(), extra_keys=("interval_s",)), F.col("interval_s"))
    return out.select(F.col("interval_s").cast("int"), "window_start", "window_end", "symbol", *OHLCV_COLUMNS)


def session_summary(trades: DataFrame) -> DataFrame:
    """One row per symbol over all its trades: first and last trade time,
    open, high, low, close, volume and count."""
    return trades.groupBy("symbol").agg(
        F.min("trade_time_ms").alias("first_trade_ms"),
        F.max("trade_time_ms").alias("last_trade_ms"),
        *ohlcv_measures()).select(
        "symbol", "first_trade_ms", "last_trade_ms", *OHLCV_COLUMNS)
