"""What the candle stream loses to late data: a report per batch from what a run stored, and the losses
under other watermark delays, computed over a stored log with the same arrival-slice rule.

For each trade the *slack* is the maximum trade time that judges its slice (see
``watermarks``) minus its window end: under a delay ``d`` the trade is late exactly when
``slack >= d``. One pass over the trades therefore evaluates every candidate
delay at once (a conditional count per delay), with no copy of the data per
delay.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.candles import assign_windows
from candlewick.operators.decode import conform_storage_types, decode_wire_records, is_aggregatable
from candlewick.streaming import watermarks as wm

DEFAULT_DELAYS_S = (0, 5, 10, 30, 60, 300)


def judged_trades(log: DataFrame, limits: DataFrame, interval_s: int = 5) -> DataFrame:
    """Usable trades with their window's end ``end_ms`` and ``slack_ms``, null for
    trades of the first two slices, which nothing closed can precede."""
    recs = wm.with_slice(decode_wire_records(log, keep=("partition", "offset", "timestamp")))
    trades = assign_windows(conform_storage_types(recs.filter(is_aggregatable())), interval_s)
    end = F.col("ws_ms") + F.lit(int(interval_s * 1000))
    return trades.join(limits, "slice").withColumns({"end_ms": end, "slack_ms": F.col("closed_ms") - end})


def batch_report(slices: DataFrame, late: DataFrame, candles: DataFrame, delay_s: int = 10) -> DataFrame:
    """Per arrival slice, and for a last batch without data: records, late trades, watermark and candles emitted,
    from what a run stored: its slices, late trades and candles.

    A candle is emitted by the first batch whose watermark reaches its end. All but the late trades is one row per
    slice or window."""
    delay = F.lit(int(delay_s * 1000))
    last = slices.agg(F.count(F.lit(1)).alias("batch_index"), F.lit(0).cast("bigint").alias("input_records"),
                      F.max("slice_max_ms").alias("prior_max_ms"))
    batches = slices.select("batch_index", "input_records", "prior_max_ms").unionByName(last).select(
        "batch_index", "input_records", (F.col("prior_max_ms") - delay).alias("watermark_ms"))
    dropped = late.groupBy("batch_index").agg(F.count(F.lit(1)).alias("late_dropped"))
    ends = candles.groupBy(F.unix_millis("window_end").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    reached = batches.filter("watermark_ms IS NOT NULL").select(
        F.col("watermark_ms").alias("at"), "batch_index", F.lit(0).cast("bigint").alias("n"))
    both = reached.unionByName(ends.select("at", F.lit(None).cast("bigint").alias("batch_index"), "n"))
    first = F.min("batch_index").over(Window.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0))
    emitted = both.withColumn("batch_index", first).groupBy("batch_index").agg(F.sum("n").alias("candles_written"))
    counted = batches.join(dropped, "batch_index", "left").join(emitted, "batch_index", "left").fillna(
        0, ["late_dropped", "candles_written"])
    return counted.select("batch_index", "input_records", "late_dropped", "watermark_ms", "candles_written",
                          F.when(F.col("candles_written") == 0, "no data").otherwise("written").alias("outcome"))


def watermark_sensitivity(log: DataFrame, limits: DataFrame, delays_s=DEFAULT_DELAYS_S, interval_s: int = 5) -> DataFrame:
    """Per delay: trades dropped as late, candles emitted, emitted candles with
    fewer trades than the full batch candle, and closed windows never emitted."""
    top = limits.agg(F.max("slice_max_ms").alias("top")).first()["top"]
    trades = judged_trades(log, limits, interval_s)
    kept = {d: F.count_if(F.col("slack_ms").isNull() | (F.col("slack_ms") < F.lit(int(d * 1000)))).alias(f"k{d}")
            for d in delays_s}
    windows = trades.groupBy("symbol", "ws_ms", "end_ms").agg(F.count(F.lit(1)).alias("n"), *kept.values())
    aggs = []
    for d in delays_s:
        k = F.col(f"k{d}")
        closed = (F.col("end_ms") <= F.lit(top - int(d * 1000))) if top is not None else F.lit(False)
        aggs += [F.sum(F.col("n") - k).alias(f"late{d}"),
                 F.count_if(closed & (k > 0)).alias(f"emit{d}"),
                 F.count_if(closed & (k > 0) & (k < F.col("n"))).alias(f"short{d}"),
                 F.count_if(closed & (k == 0)).alias(f"miss{d}")]
    totals = windows.agg(*aggs)
    rows = ", ".join(f"{int(d)}, late{d}, emit{d}, short{d}, miss{d}" for d in delays_s)
    return totals.selectExpr(
        f"stack({len(delays_s)}, {rows}) as (delay_s, late_dropped, candles_emitted, candles_short, candles_missing)"
    ).select(F.col("delay_s").cast("int"), F.coalesce(F.col("late_dropped"), F.lit(0)).cast("bigint").alias("late_dropped"),
             F.col("candles_emitted").cast("bigint"), F.col("candles_short").cast("bigint"),
             F.col("candles_missing").cast("bigint"))
