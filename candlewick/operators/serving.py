"""Serving queries over the stored trades and candles tables: the dashboard's
newest-rows tables, latest price, chart series and headline figures.

Every ordering is total (ties broken on every column, nulls last), so a result
is repeatable. Top-n queries compile to Spark's ``TakeOrderedAndProject``:
each task keeps its own n best rows and only those reach the final merge.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.display import NO_DATA, price_text, time_text

TRADE_TABLE_ORDER = ["trade_time", "trade_id", "symbol", "processed_at",
                     "price", "quantity", "event_time_ms", "trade_time_ms", "event_time"]
TRADE_TABLE_DESC = {"trade_time", "trade_id", "processed_at"}

CANDLE_TABLE_ORDER = ["window_start", "symbol", "processed_at", "trade_count",
                      "window_end", "open_price", "high_price", "low_price", "close_price", "total_volume"]
CANDLE_TABLE_DESC = {"window_start", "processed_at", "trade_count"}


def _sort_keys(order, desc, present=None) -> list[Column]:
    cols = [c for c in order if present is None or c in present]
    return [F.col(c).desc_nulls_last() if c in desc else F.col(c).asc_nulls_last() for c in cols]


def trade_sort_keys() -> list[Column]:
    """Newest first: trade_time, trade_id descending, symbol ascending,
    processed_at descending, then the other columns ascending; nulls last."""
    return _sort_keys(TRADE_TABLE_ORDER, TRADE_TABLE_DESC)


def candle_sort_keys(present=None) -> list[Column]:
    """Newest first: window_start descending, symbol ascending, processed_at and
    trade_count descending, then the other columns ascending; nulls last.
    ``present`` limits the keys to the columns a frame has (freshly computed
    candles have no processed_at)."""
    return _sort_keys(CANDLE_TABLE_ORDER, CANDLE_TABLE_DESC, present)


def _top_n(df: DataFrame, keys: list[Column], n: int) -> DataFrame:
    top = df.orderBy(*keys).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*keys)).cast("int"))


def latest_trades(trades: DataFrame, n: int = 50, symbol: str | None = None) -> DataFrame:
    """The ``n`` newest stored trades (all symbols, or one symbol matched
    exactly). Repeated rows each take a place; position 1 is the newest."""
    if symbol is not None:
        trades = trades.filter(F.col("symbol") == F.lit(symbol))
    return _top_n(trades, trade_sort_keys(), n).select(
        "position", "trade_id", "symbol", "price", "quantity", "trade_time", "processed_at")


def latest_candles(candles: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest stored candles with all their columns, duplicates kept."""
    cols = list(candles.columns)
    return _top_n(candles, candle_sort_keys(cols), n).select("position", *cols)


def latest_quote(trades: DataFrame) -> DataFrame:
    """Exactly one row: symbol, trade_id, price and trade_time of the newest
    stored trade; all null when there is none. The global aggregate over the
    (at most one) newest row returns one row even on empty input."""
    top = trades.orderBy(*trade_sort_keys()).limit(1)
    return top.agg(*[F.max(c).alias(c) for c in ("symbol", "trade_id", "price", "trade_time")])


def _newest_first_key() -> Column:
    """Aggregation key whose maximum is the newest row of one symbol under the
    dashboard order: descending columns as they are, ascending ones negated;
    a null field is smallest, so non-null values win as "nulls last" asks."""
    return F.struct(
        F.col("trade_time"), F.col("trade_id"), F.col("processed_at"),
        -F.col("price"), -F.col("quantity"), -F.col("event_time_ms"), -F.col("trade_time_ms"),
        -F.unix_micros("event_time"))


def latest_quote_per_symbol(trades: DataFrame) -> DataFrame:
    """Per symbol: the newest stored trade's id, price and time, and the number
    of stored rows. An aggregate, not a window: each task reduces its rows to
    one buffer per symbol before the shuffle, so a hot symbol costs nothing
    extra."""
    key = _newest_first_key()
    newest = F.max_by(F.struct("trade_id", "price", "trade_time"), key)
    return (trades.groupBy("symbol")
            .agg(newest.alias("n"), F.count(F.lit(1)).alias("trade_count"))
            .select("symbol", "n.trade_id", "n.price", "n.trade_time", "trade_count"))


def chart_rows(candles: DataFrame, n: int = 100) -> DataFrame:
    """The rows of ``latest_candles`` renumbered oldest first (position 1 is
    the row ranked last there)."""
    top = latest_candles(candles, n)
    total = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    return top.withColumn("position", (total + 1 - F.col("position")).cast("int"))


def candlestick_series(candles: DataFrame, n: int = 100) -> DataFrame:
    return chart_rows(candles, n).select(
        "position", "window_start", "symbol", "open_price", "high_price", "low_price", "close_price")


def volume_series(candles: DataFrame, n: int = 100) -> DataFrame:
    return chart_rows(candles, n).select("position", "window_start", "symbol", "total_volume")


def trade_count_series(candles: DataFrame, n: int = 100) -> DataFrame:
    return chart_rows(candles, n).select("position", "window_start", "symbol", "trade_count")


def headline(trades: DataFrame, symbol: str) -> DataFrame:
    """One row for one symbol: the label, the newest price as text and the
    newest trade time as text, or ``No Data``."""
    newest = latest_quote(trades.filter(F.col("symbol") == F.lit(symbol)))
    return newest.select(
        F.lit(symbol).alias("symbol"),
        F.coalesce(price_text(F.col("price")), F.lit(NO_DATA)).alias("price_text"),
        F.coalesce(time_text(F.col("trade_time")), F.lit(NO_DATA)).alias("time_text"))


def symbol_candles_range(settled_candles: DataFrame, symbol: str, start, end) -> DataFrame:
    """Settled candles of one symbol with ``start <= window_start < end``,
    oldest first."""
    rows = settled_candles.filter(
        (F.col("symbol") == F.lit(symbol))
        & (F.col("window_start") >= F.lit(start).cast("timestamp"))
        & (F.col("window_start") < F.lit(end).cast("timestamp")))
    return rows.orderBy("window_start").select(
        "window_start", "window_end", "open_price", "high_price", "low_price",
        "close_price", "total_volume", "trade_count")
