"""One dashboard refresh read from one snapshot of both serving tables.

Every section is planned over the same file listing of its table, so the trades table, the candle table, the charts and the
headline describe the same rows even while a sink keeps appending files. The
three chart series are derived from the newest-candles rows. Output is
long-format: one row per displayed item with ``section``, ``position`` and the
item's fields as JSON.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators import serving as srv



def _section(name: str, df: DataFrame, with_position: bool = True) -> DataFrame:
    cols = [c for c in df.columns if c != "position"]
    pos = F.col("position") if with_position else F.lit(1)
    return df.select(F.lit(name).alias("section"), pos.cast("int").alias("position"),
                     F.to_json(F.struct(*cols)).alias("fields"))


def snapshot(trades: DataFrame, candles: DataFrame, symbol: str, n_trades: int = 50, n_candles: int = 100) -> DataFrame:
    newest = srv.latest_candles(candles, n_candles)
    cols = [c for c in newest.columns if c != "position"]
    # The charts show the same rows oldest first.
    oldest_first = (F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))) + 1 - F.col("position")).cast("int")

    def item(name: str, position, *fields) -> Column:
        return F.struct(F.lit(name).alias("section"), position.cast("int").alias("position"),
                        F.to_json(F.struct(*fields)).alias("fields"))

    chart = F.col("chart_position")
    items = F.array(
        item("latest_candles", F.col("position"), *cols),
        item("candlestick_series", chart, "window_start", "symbol", "open_price", "high_price", "low_price", "close_price"),
        item("volume_series", chart, "window_start", "symbol", "total_volume"),
        item("trade_count_series", chart, "window_start", "symbol", "trade_count"))
    from_candles = newest.withColumn("chart_position", oldest_first).select(F.inline(items))
    return (_section("latest_trades", srv.latest_trades(trades, n_trades))
            .unionByName(_section("headline", srv.headline(trades, symbol), with_position=False))
            .unionByName(from_candles))
