"""What orders do to a market: its price before an order and some time after.

Each lookup asks for the newest price at a moment. Symbols are cut into stretches of time; a stretch begins with the price
known until then and ends with the trades that its last orders look ahead to, so no task holds a whole symbol.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.orders import taker_orders
from candlewick.operators.settle import first_write_per_trade

#: Length of a stretch of time, in milliseconds.
STRETCH_MS = 600_000


def price_impact(trades: DataFrame, after_s: tuple[int, ...] = (10, 60), stretch_ms: int = STRETCH_MS) -> DataFrame:
    """One row per taker order with the market's price just before it and ``after_s`` seconds after it.

    Trades without a price are passed over. ``price_before`` is null for a symbol's first order, a later price if
    the symbol has no priced trade at or after that moment, as its price then is not known yet.
    """
    ahead = max(after_s) * 1000
    if ahead > stretch_ms:
        raise ValueError("a stretch must be as long as the furthest look ahead")
    stretch = F.floor(F.col("trade_time_ms") / stretch_ms)
    priced = F.col("price").isNotNull()
    # One price per symbol and instant; null where no trade of that instant has one.
    instants = first_write_per_trade(trades).groupBy("symbol", "trade_time_ms").agg(F.max_by("price", F.when(priced, F.col("trade_id"))).alias("price"))
    ends = instants.groupBy("symbol", stretch.alias("stretch")).agg(
        F.max_by("price", F.when(priced, F.col("trade_time_ms"))).alias("price"), F.max(F.when(priced, F.col("trade_time_ms"))).alias("newest_ms"))
    symbol = Window.partitionBy("symbol")
    until = symbol.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("symbol", "stretch", (F.col("stretch") * stretch_ms - 1).alias("trade_time_ms"),
                         F.last("price", ignorenulls=True).over(until).alias("price"), F.max("newest_ms").over(symbol).alias("newest_ms"))
    looked_at = F.when(F.pmod("trade_time_ms", F.lit(stretch_ms)) < ahead, F.array(stretch - 1, stretch)).otherwise(F.array(stretch))
    quotes = instants.filter(priced).select("symbol", "trade_time_ms", "price", F.explode(looked_at).alias("stretch"))
    asked = taker_orders(trades).select("symbol", "trade_time_ms", stretch.alias("stretch"), "first_trade_id", "total_quantity")

    rows = quotes.unionByName(starts, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
    whole = Window.partitionBy("symbol", "stretch")

    def price_until(ms: int) -> Column:
        return F.last("price", ignorenulls=True).over(whole.orderBy("trade_time_ms").rangeBetween(Window.unboundedPreceding, ms))

    known = F.max("newest_ms").over(whole)
    prices = {"price_before": price_until(-1)} | {
        f"price_{s}s": F.when(F.col("trade_time_ms") + s * 1000 <= known, price_until(s * 1000)) for s in after_s}
    return rows.withColumns(prices).filter("first_trade_id IS NOT NULL").select(
        "symbol", "first_trade_id", "trade_time_ms", "total_quantity", *prices)
