"""Gapless candle series with moving averages.

A symbol's series grows with time for as long as it is traded. It is therefore cut into spans of
``SPAN_STEPS`` steps, each worked on by itself: a span starts early enough to fill its longest
average, and from the last close known before that.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.schemas import STORAGE_DECIMAL

#: Steps worked on in one piece: half a day of five-second candles.
SPAN_STEPS = 8640


def candle_trend(settled: DataFrame, interval_s: int = 5, averages: dict[str, int] | None = None, span_steps: int = SPAN_STEPS) -> DataFrame:
    """One row per symbol and step from its first to its last candle, with ``traded``, the close carried over
    steps without one, volume and count (0 without trades), and a plain mean of the closes of the latest steps per
    entry of ``averages`` (column name: steps).

    ``settled`` has one candle per symbol and window; candles that do not start on a step are left out.
    """
    averages = averages or {"avg_1m": 60 // interval_s, "avg_5m": 300 // interval_s}
    rows = gapless(settled, interval_s, max(averages.values()) - 1, span_steps)
    latest = Window.partitionBy("symbol", "span").orderBy("at")
    means = {name: mean_of(latest.rowsBetween(1 - steps, 0)) for name, steps in averages.items()}
    series = rows.withColumns(means).filter(in_own_span(span_steps))
    return series.select("symbol", F.timestamp_micros(F.col("at") * interval_s * 1_000_000).alias("window_start"), "traded", "close_price",
                         "total_volume", "trade_count", *averages)


def in_own_span(span_steps: int) -> Column:
    """False for the rows of ``gapless`` that only lead up to their span."""
    return F.col("at") >= F.col("span") * span_steps


def gapless(settled: DataFrame, interval_s: int, before: int, span_steps: int = SPAN_STEPS) -> DataFrame:
    """Every step ``at`` (in intervals since the epoch) of each symbol from its first to its last candle, ``first_step``
    being the first, with the close carried over steps without one.

    Rows are spread by ``symbol`` and ``span``. Each span begins with the ``before`` steps that lead up to it, so windows over
    (symbol, span) may look back as far; ``in_own_span`` then keeps each step once.
    """
    if span_steps <= before:
        raise ValueError("a span must be longer than the steps that lead up to it")
    step_us, start_us = interval_s * 1_000_000, F.unix_micros("window_start")
    candles = settled.filter(F.pmod(start_us, F.lit(step_us)) == 0).select(
        "symbol", F.expr(f"unix_micros(window_start) DIV {step_us}").alias("step"), "close_price", "total_volume", "trade_count")
    span = F.floor(F.col("step") / span_steps)
    # The last steps of a span are also the first that the next one needs.
    again = F.when(F.pmod("step", F.lit(span_steps)) >= span_steps - before, F.array(span, span + 1)).otherwise(F.array(span))
    held = candles.select("*", F.explode(again).alias("span"), F.lit(True).alias("traded"))
    rows = held.unionByName(span_starts(candles, span, before, span_steps), allowMissingColumns=True)

    # A start comes before a candle at the same step, which then leaves no step to it.
    order = Window.partitionBy("symbol", "span").orderBy("step", F.col("traded").isNotNull())
    whole = Window.partitionBy("symbol", "span")
    rows = rows.withColumns({"next_step": F.coalesce(F.lead("step").over(order), F.max("last_step").over(whole) + 1),
                             "first_step": F.max("first_step").over(whole),
                             "close_price": F.last("close_price", ignorenulls=True).over(order)}).filter("next_step > step")
    rows = rows.select("*", F.posexplode(F.sequence("step", F.col("next_step") - 1)).alias("nth", "at"))
    traded = F.coalesce(F.col("traded") & (F.col("nth") == 0), F.lit(False))
    return rows.select(
        "symbol", "span", "at", "first_step", traded.alias("traded"), "close_price",
        F.coalesce(F.when(traded, F.col("total_volume")), F.lit(0).cast(STORAGE_DECIMAL)).alias("total_volume"),
        F.coalesce(F.when(traded, F.col("trade_count")), F.lit(0)).alias("trade_count"))


def mean_of(window) -> Column:
    """Mean close over a window: an exact sum divided as doubles."""
    return F.sum("close_price").over(window).cast("double") / F.nullif(F.count("close_price").over(window), F.lit(0))


def span_starts(candles: DataFrame, span: Column, before: int, span_steps: int) -> DataFrame:
    """One row per symbol and span between its first and last candle: the step where the span's rows begin, the close
    known before it, and the span's last step."""
    in_head = F.pmod("step", F.lit(span_steps)) < span_steps - before
    at = F.when(F.col("close_price").isNotNull(), F.col("step"))
    closes = candles.groupBy("symbol", span.alias("span")).agg(
        F.min("step").alias("lo"), F.max("step").alias("hi"), F.max_by("close_price", at).alias("close"),
        F.max_by("close_price", F.when(in_head, at)).alias("head_close"))
    symbol = Window.partitionBy("symbol")
    order = symbol.orderBy("span")
    known = F.last("close", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = closes.select(
        "symbol", "span", "close", F.coalesce("head_close", known).alias("until_tail"), F.last("close", ignorenulls=True).over(order).alias("until_end"),
        F.lead("span").over(order).alias("next_span"), F.min("lo").over(symbol).alias("first_step"), F.max("hi").over(symbol).alias("last_step"))
    # Each span hands its last close to those after it, up to the next one with candles. The first also begins its own.
    is_first = F.col("span") == F.floor(F.col("first_step") / span_steps)
    targets = F.filter(F.sequence("span", F.coalesce("next_span", "span")), lambda to: is_first | (to > F.col("span")))
    handed = spans.select("*", F.explode(targets).alias("to"))
    close = F.when(F.col("to") == F.col("span") + 1, F.col("until_tail")).when(F.col("to") > F.col("span"), F.col("until_end"))
    begun = handed.select("symbol", F.col("to").alias("span"), close.alias("close_price"), "first_step", "last_step")
    return begun.select(
        "symbol", "span", "close_price", "first_step", F.greatest("first_step", F.col("span") * span_steps - before).alias("step"),
        F.least("last_step", (F.col("span") + 1) * span_steps - 1).alias("last_step"))
