"""Orders behind stored trades.

One taker order is often filled by several resting ones, which leaves consecutive trade ids at one
instant. Symbols are cut into ranges of ids, so no task orders a whole symbol; runs of
trades that reach a range's border are then joined with those on its other side.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.quality import ID_RANGE
from candlewick.operators.settle import first_write_key

ORDER_COLUMNS = ["symbol", "first_trade_id", "trade_time_ms", "fills", "total_quantity", "first_price", "last_price", "avg_price"]


def numbered_runs(df: DataFrame, within: list[str], starts: Column, order: str) -> DataFrame:
    """Adds ``run``, the number of rows so far (in ``order``) at which a run ``starts``."""
    rows = Window.partitionBy(*within).orderBy(order)
    return df.withColumn("starts", starts).withColumn("run", F.count_if("starts").over(rows)).drop("starts")


def taker_orders(trades: DataFrame, range_width: int = ID_RANGE) -> DataFrame:
    """One row per order: a longest run of a symbol's trades with consecutive ids and equal trade times.

    Repeated trades count once, as first written. The average price is weighted by
    quantity; a trade without price or quantity is left out of it.
    """
    ranged = trades.withColumn("rng", F.floor(F.col("trade_id") / range_width)).repartition("symbol", "rng")
    body = F.struct("price", "quantity", "trade_time_ms")
    # Grouping and windows on (symbol, rng, ...) use the one shuffle above.
    settled = ranged.groupBy("symbol", "rng", "trade_id").agg(F.min_by(body, first_write_key()).alias("k")).select(
        "symbol", "rng", "trade_id", "k.*")
    before = Window.partitionBy("symbol", "rng").orderBy("trade_id")
    follows = (F.lag("trade_id").over(before) == F.col("trade_id") - 1) & F.lag("trade_time_ms").over(before).eqNullSafe(F.col("trade_time_ms"))
    runs = numbered_runs(settled, ["symbol", "rng"], ~F.coalesce(follows, F.lit(False)), "trade_id")
    priced = F.col("price").isNotNull() & F.col("quantity").isNotNull()
    pieces = runs.groupBy("symbol", "rng", "run").agg(
        F.min("trade_id").alias("first_trade_id"), F.max("trade_id").alias("last_trade_id"), F.first("trade_time_ms").alias("trade_time_ms"),
        F.count(F.lit(1)).alias("fills"), F.sum("quantity").alias("total_quantity"),
        F.min_by("price", "trade_id").alias("first_price"), F.max_by("price", "trade_id").alias("last_price"),
        F.sum(F.when(priced, F.col("quantity"))).alias("weight"),
        F.sum(F.when(priced, F.col("price").cast("double") * F.col("quantity").cast("double"))).alias("value"))
    at_border = (F.pmod("first_trade_id", F.lit(range_width)) == 0) | (F.pmod("last_trade_id", F.lit(range_width)) == range_width - 1)
    orders = pieces.filter(~at_border).drop("rng", "run", "last_trade_id").unionByName(joined_runs(pieces.filter(at_border)))
    average = F.when(F.col("weight") != 0, F.col("value") / F.col("weight").cast("double"))
    return orders.withColumns({"avg_price": average, "total_quantity": F.col("total_quantity").cast("decimal(30,8)")}).select(*ORDER_COLUMNS)


def joined_runs(pieces: DataFrame) -> DataFrame:
    """Runs that reach a border, joined where the next piece goes on with the following id at the same time."""
    instant = ["symbol", "trade_time_ms"]
    last = F.lag("last_trade_id").over(Window.partitionBy(*instant).orderBy("first_trade_id"))
    runs = numbered_runs(pieces, instant, ~F.coalesce(last == F.col("first_trade_id") - 1, F.lit(False)), "first_trade_id")
    return runs.groupBy(*instant, "run").agg(
        F.min_by("first_price", "first_trade_id").alias("first_price"), F.max_by("last_price", "first_trade_id").alias("last_price"),
        F.min("first_trade_id").alias("first_trade_id"), F.sum("fills").alias("fills"), F.sum("total_quantity").alias("total_quantity"),
        F.sum("weight").alias("weight"), F.sum("value").alias("value")).drop("run")
