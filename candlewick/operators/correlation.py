"""Which markets move together: correlations of one-minute returns.

Every pair of symbols is wanted, so pairs are not joined minute by minute. Each symbol's returns of one span of time become
one vector, and symbols are dealt to groups; a task multiplies the vectors of two groups as matrices and
returns one row of sums per pair. Correlations follow from the sums over all spans.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.trend import gapless, in_own_span

#: Minutes in one vector.
SPAN_MINUTES = 1440
#: Symbols in one group, on average.
GROUP_SYMBOLS = 256

SUMS = ["minutes", "sum_a", "sum_b", "square_a", "square_b", "product", "changes_a", "changes_b"]


def minute_returns(settled: DataFrame, span_minutes: int = SPAN_MINUTES) -> DataFrame:
    """Log returns per symbol and whole minute, whether each differs from the one before, and whether it ``begins`` the series.

    A minute's price is the close of the newest candle that started before it; candles without a positive close are left out.
    """
    minute = F.floor(F.unix_micros("window_start") / 60_000_000) + 1
    closes = settled.filter("close_price > 0").groupBy("symbol", minute.alias("minute")).agg(F.max_by("close_price", "window_start").alias("close_price"))
    closes = closes.select("symbol", F.timestamp_micros(F.col("minute") * 60_000_000).alias("window_start"), "close_price",
                           F.lit(None).cast("decimal(20,8)").alias("total_volume"), F.lit(None).cast("long").alias("trade_count"))
    steps = gapless(closes, 60, 2, span_minutes)
    rows = Window.partitionBy("symbol", "span").orderBy("at")
    price = F.col("close_price").cast("double")
    steps = steps.withColumn("change", F.log(price / F.lag(price).over(rows)))
    changed = F.coalesce(F.col("change") != F.lag("change").over(rows), F.lit(False))
    steps = steps.withColumn("changed", changed.cast("double"))
    returns = steps.filter(in_own_span(span_minutes) & (F.col("at") > F.col("first_step")))
    return returns.select("symbol", "span", "at", "change", "changed", (F.col("at") == F.col("first_step") + 1).alias("begins"))


def matrices(vectors: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per symbol (row) and minute (column): the return, 1 if it differs from the one before, 1 if there is a return,
    and 1 if there is also one before it."""
    values, moved, present, goes_on = (np.zeros((len(vectors), width)) for _ in range(4))
    for row, vector in enumerate(vectors.select(["first_minute", "change", "changed", "begins"]).to_pylist()):
        minutes = slice(vector["first_minute"], vector["first_minute"] + len(vector["change"]))
        values[row, minutes], moved[row, minutes], present[row, minutes], goes_on[row, minutes] = vector["change"], vector["changed"], 1, 1
        if vector["begins"]:
            goes_on[row, vector["first_minute"]] = 0
    return values, moved, present, goes_on


def pair_sums(vectors: pa.Table, width: int) -> pa.Table:
    """The sums of every pair of symbols between two groups, or within one, over the minutes that both have."""
    groups = [vectors[c][0].as_py() for c in ("group_a", "group_b")]
    sides = [vectors.filter(pc.equal(vectors["group"], group)) for group in groups]
    (a, moved_a, in_a, on_a), (b, moved_b, in_b, on_b) = (matrices(side, width) for side in sides)
    sums = [in_a @ in_b.T, a @ in_b.T, in_a @ b.T, a**2 @ in_b.T, in_a @ (b**2).T, a @ b.T, moved_a @ on_b.T, on_a @ moved_b.T]
    names = [np.array(side["symbol"].to_pylist(), dtype=object) for side in sides]
    wanted = sums[0] > 0
    if groups[0] == groups[1]:
        wanted &= names[0][:, None] < names[1][None, :]
    rows, columns = np.nonzero(wanted)
    return pa.table([pa.array(names[0][rows], pa.string()), pa.array(names[1][columns], pa.string()), *[pa.array(s[rows, columns]) for s in sums]],
                    names=["symbol_a", "symbol_b", *SUMS])


def market_correlation(settled: DataFrame, symbols: int, span_minutes: int = SPAN_MINUTES, group_symbols: int = GROUP_SYMBOLS) -> DataFrame:
    """One row per pair of symbols with returns at two or more common minutes.

    ``settled`` has one candle per symbol and window. ``symbols`` is about how many symbols it has. The correlation is null if
    either symbol's returns in these minutes are all equal.
    """
    groups = -(-max(symbols, 1) // group_symbols)
    minute = F.struct("at", "change", "changed")
    vectors = minute_returns(settled, span_minutes).groupBy("symbol", "span").agg(
        F.sort_array(F.collect_list(minute)).alias("minutes"), F.max("begins").alias("begins"))
    vectors = vectors.select(
        "symbol", "span", "begins", (F.col("minutes")[0]["at"] - F.col("span") * span_minutes).alias("first_minute"),
        F.col("minutes.change").alias("change"), F.col("minutes.changed").alias("changed"), F.pmod(F.xxhash64("symbol"), F.lit(groups)).alias("group"))
    other = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    tiles = vectors.select("*", other.alias("other")).select(
        "*", F.least("group", "other").alias("group_a"), F.greatest("group", "other").alias("group_b")).drop("other")
    sums = tiles.groupBy("span", "group_a", "group_b").applyInArrow(
        lambda tile: pair_sums(tile, span_minutes), "symbol_a string, symbol_b string, " + ", ".join(f"{c} double" for c in SUMS))
    pairs = sums.groupBy("symbol_a", "symbol_b").agg(*[F.sum(c).alias(c) for c in SUMS]).filter("minutes >= 2")

    def spread(side: str) -> Column:
        return F.col("minutes") * F.col(f"square_{side}") - F.col(f"sum_{side}") * F.col(f"sum_{side}")

    shared = F.col("minutes") * F.col("product") - F.col("sum_a") * F.col("sum_b")
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), shared / F.nullif(F.sqrt(spread("a")) * F.sqrt(spread("b")), F.lit(0.0))))
    correlation = F.when((F.col("changes_a") > 0) & (F.col("changes_b") > 0), F.round(bounded, 6).cast("decimal(7,6)"))
    return pairs.select(F.least("symbol_a", "symbol_b").alias("symbol_a"), F.greatest("symbol_a", "symbol_b").alias("symbol_b"),
                        F.col("minutes").cast("long").alias("minutes"), correlation.alias("correlation"))
