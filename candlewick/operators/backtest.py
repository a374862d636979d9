"""Testing a moving-average crossover strategy on candle history.

The strategy holds a market for the next step whenever its fast average is above its slow one. A position's value is
a running sum of log returns, and its worst fall is the largest drop below an earlier peak. Both can be put together
from parts, so a symbol's history is worked on span by span and only one row per span is then joined in order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.trend import SPAN_STEPS, gapless, in_own_span

#: Lengths of the fast and the slow average, in steps.
LENGTHS = [(fast, slow) for fast in (12, 24, 60) for slow in (120, 360, 720)]


def since_first_price(settled: DataFrame) -> DataFrame:
    """Candles from each symbol's first usable close on, with closes of 0 or less taken as missing."""
    candles = settled.withColumn("close_price", F.when(F.col("close_price") > 0, F.col("close_price")))
    begun = candles.filter("close_price IS NOT NULL").groupBy("symbol").agg(F.min("window_start").alias("begun"))
    return candles.join(begun, "symbol").filter(F.col("window_start") >= F.col("begun")).drop("begun")


def backtest(settled: DataFrame, lengths: list[tuple[int, int]] = LENGTHS, interval_s: int = 5, span_steps: int = SPAN_STEPS) -> DataFrame:
    """One row per symbol and pair of ``lengths`` for which the symbol has more prices than the slow average takes.

    ``settled`` has one candle per symbol and window; candles that do not start on a step are left out. The averages are
    compared as exact decimals. The strategy starts out of the market, with a value of 1, at the first full slow average.
    """
    on_step = F.pmod(F.unix_micros("window_start"), F.lit(interval_s * 1_000_000)) == 0
    # A step's return follows from the averages one step before it, an entry from those two before.
    steps = gapless(since_first_price(settled.filter(on_step)), interval_s, max(slow for _, slow in lengths) + 1, span_steps)
    rows = Window.partitionBy("symbol", "span").orderBy("at")
    # Differences of exact running sums: a sliding window would add up every length anew at each step.
    steps = steps.withColumns({"total": F.sum("close_price").over(rows), "nth": F.col("at") - F.col("first_step") + 1})
    steps = steps.withColumns({f"sum_{n}": F.col("total") - F.coalesce(F.lag("total", n).over(rows), F.lit(0).cast("decimal(20,8)"))
                               for n in {n for pair in lengths for n in pair}})

    def above(fast: int, slow: int) -> Column:
        length = {n: F.lit(n).cast("decimal(6,0)") for n in (fast, slow)}
        return (F.col("nth") >= slow) & (F.col(f"sum_{fast}") * length[slow] > F.col(f"sum_{slow}") * length[fast])

    pairs = range(len(lengths))
    steps = steps.withColumns({f"long_{i}": above(*lengths[i]) for i in pairs})
    price = F.col("close_price").cast("double")
    held = {f"held_{i}": F.coalesce(F.lag(f"long_{i}").over(rows), F.lit(False)) for i in pairs}
    kept = {f"stayed_{i}": F.coalesce(F.lag(f"long_{i}", 2).over(rows), F.lit(False)) for i in pairs}
    steps = steps.withColumns(held | kept | {"gain": F.log(price / F.lag(price).over(rows))}).filter(in_own_span(span_steps))
    steps = steps.withColumns({f"value_{i}": F.sum(F.when(F.col(f"held_{i}"), F.col("gain")).otherwise(0.0)).over(rows) for i in pairs})
    steps = steps.withColumns({f"fall_{i}": F.col(f"value_{i}") - F.greatest(F.lit(0.0), F.max(f"value_{i}").over(rows)) for i in pairs})

    measures = [[F.lit(fast).alias("fast_steps"), F.lit(slow).alias("slow_steps"), F.count_if(F.col(f"held_{i}")).alias("long_steps"),
                 F.count_if(F.col(f"held_{i}") & ~F.col(f"stayed_{i}")).alias("entries"),
                 F.max_by(f"value_{i}", "at").alias("change"), F.max(f"value_{i}").alias("peak"), F.min(f"value_{i}").alias("low"),
                 F.min(f"fall_{i}").alias("fall"), F.max(F.when(F.col("nth") == slow, price)).alias("first_price")]
                for i, (fast, slow) in enumerate(lengths)]
    spans = steps.groupBy("symbol", "span").agg(
        F.array(*[F.struct(*columns) for columns in measures]).alias("pairs"), F.max_by(price, "at").alias("last_price"), F.max("nth").alias("prices"))
    return joined_spans(spans.select("symbol", "span", "last_price", "prices", F.inline("pairs")))


def joined_spans(spans: DataFrame) -> DataFrame:
    """Whole results from those of consecutive spans, whose values all start at 0."""
    one = ["symbol", "fast_steps", "slow_steps"]
    earlier = Window.partitionBy(*one).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("before", F.coalesce(F.sum("change").over(earlier), F.lit(0.0)))
    spans = spans.withColumn("top", F.greatest(F.lit(0.0), F.max(F.col("before") + F.col("peak")).over(earlier)))
    fall = F.least("fall", F.col("before") + F.col("low") - F.col("top"))
    results = spans.groupBy(*one).agg(
        F.sum("entries").alias("entries"), F.sum("long_steps").alias("long_steps"), F.exp(F.sum("change")).alias("final_value"),
        (F.max_by("last_price", "span") / F.max("first_price")).alias("hold_value"), F.exp(F.min(fall)).alias("worst_fall"),
        F.max("prices").alias("prices"))
    return results.filter(F.col("prices") > F.col("slow_steps")).drop("prices")
