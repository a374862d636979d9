"""Data-quality and operations reports over the message log, the raw feed and
the candle table: gaps, lateness, duplicates, spelling variants, quantiles.

Scale notes. Reports keyed by symbol reduce map-side first (counts, extremes,
sketches), so a hot symbol costs nothing extra. Gap searches need order within
a symbol; ``trade_id_gaps`` therefore orders ids inside fixed-width id ranges
and joins the ranges in a second, much smaller pass, so no task ever holds all
of one symbol's ids.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.timecols import bucket_start_ms
from candlewick.operators.decode import is_complete, is_unreadable

# Width of the id ranges that bound the work of one task in ``trade_id_gaps``.
ID_RANGE = 1 << 20


def candle_gaps(candles: DataFrame, interval_s: int = 5) -> DataFrame:
    """Maximal runs of empty windows between each symbol's earliest and latest
    stored window. The distinct windows of one symbol grow with time, not with
    data volume (17,280 a day at 5 s), so one ordered pass per symbol is cheap."""
    width_us = int(interval_s * 1_000_000)
    starts = candles.select("symbol", F.unix_micros("window_start").alias("ws")).distinct()
    nxt = F.lead("ws").over(Window.partitionBy("symbol").orderBy("ws"))
    steps = starts.withColumn("next_ws", nxt).filter(F.col("next_ws") - F.col("ws") > F.lit(width_us))
    return steps.select(
        "symbol",
        F.timestamp_micros(F.col("ws") + F.lit(width_us)).alias("gap_start"),
        F.timestamp_micros("next_ws").alias("gap_end"),
        ((F.col("next_ws") - F.col("ws")) / F.lit(width_us) - 1).cast("bigint").alias("missing_windows"))


def id_gaps(ids: DataFrame, key: str = "symbol", id_col: str = "trade_id", range_width: int = ID_RANGE) -> DataFrame:
    """Runs of missing integers between each key's smallest and largest id.

    Two passes. Inside each fixed-width id range, consecutive distinct ids give
    the gaps within the range. Then each range's smallest and largest id, one
    row per non-empty range, give the gaps that cross range borders.
    """
    # One shuffle by (key, id range) serves the de-duplication, the ordered
    # pass inside each range and the per-range bounds; a range holds at most
    # ``range_width`` ids, however hot the key.
    ranged = ids.select(key, id_col).withColumn("rng", F.floor(F.col(id_col) / F.lit(range_width)))
    distinct = ranged.repartition(key, "rng").dropDuplicates([key, "rng", id_col])
    inner_next = F.lead(id_col).over(Window.partitionBy(key, "rng").orderBy(id_col))
    inner = (distinct.withColumn("nxt", inner_next)
             .filter(F.col("nxt") - F.col(id_col) > 1)
             .select(key, (F.col(id_col) + 1).alias("gap_first"), (F.col("nxt") - 1).alias("gap_last")))
    bounds = distinct.groupBy(key, "rng").agg(F.min(id_col).alias("lo"), F.max(id_col).alias("hi"))
    next_lo = F.lead("lo").over(Window.partitionBy(key).orderBy("rng"))
    across = (bounds.withColumn("next_lo", next_lo)
              .filter(F.col("next_lo") - F.col("hi") > 1)
              .select(key, (F.col("hi") + 1).alias("gap_first"), (F.col("next_lo") - 1).alias("gap_last")))
    return inner.unionByName(across).withColumn(
        "missing", F.col("gap_last") - F.col("gap_first") + 1)


def suspect_prices(trades: DataFrame) -> DataFrame:
    """Trades priced far from their market: at zero or below, or under half or over
    twice the median of their symbol's positive prices in the same minute. Such
    trades pass the usability checks but distort candle highs and lows.

    The median is the lower of the two middle prices where their number is even;
    NaN prices are left out. Keys are (symbol, minute), so a hot symbol spreads.
    """
    minute = bucket_start_ms(F.col("trade_time_ms"), 60_000)
    priced = trades.filter(~F.isnan("price")).withColumn("minute", minute)
    middle = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)")
    medians = priced.filter("price > 0").groupBy("symbol", "minute").agg(middle.alias("median_price"))
    price, median = F.col("price"), F.col("median_price")
    return (priced.join(medians, ["symbol", "minute"], "left")
            .filter((price <= 0) | (price < median / 2) | (price > median * 2))
            .select("partition", "offset", "symbol", "trade_id", "trade_time_ms", "price", "median_price"))


def normal_symbol(symbol: Column) -> Column:
    """Leading and trailing Unicode white space removed, then upper case by the
    locale-free Unicode mapping."""
    return F.upper(F.regexp_replace(symbol, r"(?U)^\s+|\s+$", ""))


def spelling_variants(trades: DataFrame) -> DataFrame:
    """Exact symbols whose normal form is shared with another exact symbol, with
    their record counts. Counting per exact symbol first leaves one row per
    symbol for the window over normal forms."""
    per_symbol = trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("trades"))
    per_symbol = per_symbol.withColumn("normal_form", normal_symbol(F.col("symbol")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normal_form"))
    return (per_symbol.withColumn("spellings", spellings).filter(F.col("spellings") >= 2)
            .select("normal_form", "symbol", "trades"))


def arrival_lag_ms() -> Column:
    """Log append time (epoch ms, floored) minus trade time."""
    return F.unix_millis("timestamp") - F.col("trade_time_ms")


def late_arrival_profile(trades: DataFrame) -> DataFrame:
    lag = arrival_lag_ms()
    return trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(lag > 10_000).alias("late_10s"),
        F.count_if(lag > 60_000).alias("late_60s"),
        F.count_if(lag > 600_000).alias("late_600s"),
        F.max(lag).alias("max_lag_ms"))


# Relative rank error of the quantile sketches: 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def latency_quantiles(trades: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of arrival latency per symbol
    (a mergeable sketch per task, not a sort)."""
    q = F.percentile_approx(arrival_lag_ms(), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
            .select("symbol", "records", F.col("q")[0].alias("p50_ms"),
                    F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms")))


def price_quantiles(trades: DataFrame) -> DataFrame:
    """Approximate 1st, 50th and 99th price percentile per symbol, NaN left out."""
    priced = trades.filter(~F.isnan("price"))
    q = F.percentile_approx("price", [0.01, 0.5, 0.99], QUANTILE_ACCURACY)
    return (priced.groupBy("symbol").agg(F.count(F.lit(1)).alias("trades"), q.alias("q"))
            .select("symbol", "trades", F.col("q")[0].alias("p01"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99")))


def approx_distinct_trades(trades: DataFrame) -> DataFrame:
    """Records and an estimate of the distinct trade ids per symbol and hour, from
    a sketch that each task fills before the shuffle; exact for small groups."""
    hour = F.timestamp_millis(bucket_start_ms(F.col("trade_time_ms"), 3_600_000))
    return trades.groupBy("symbol", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"), F.hll_sketch_agg("trade_id", 14).alias("ids")).select(
        "symbol", "hour_start", "records", F.least("records", F.hll_sketch_estimate("ids")).alias("distinct_trades"))


def delay_bucket(delay: Column) -> Column:
    return (F.when(delay < 0, "negative").when(delay < 10, "0-9").when(delay < 50, "10-49")
             .when(delay < 100, "50-99").when(delay < 1000, "100-999").otherwise("1000+"))


def exchange_delay_histogram(trades: DataFrame) -> DataFrame:
    """Trades per symbol and bucket of event time minus trade time."""
    delay = F.col("event_time_ms") - F.col("trade_time_ms")
    return trades.groupBy("symbol", delay_bucket(delay).alias("bucket")).agg(
        F.count(F.lit(1)).alias("trades"))


def duplicate_deliveries(trades: DataFrame) -> DataFrame:
    """Trades (symbol, trade_id) the log delivers more than once: copies,
    whether all copies agree in the six fields (NaN equals NaN), first and last
    arrival."""
    fields = F.struct("price", "quantity", "event_time_ms", "trade_time_ms")
    return (trades.groupBy("symbol", "trade_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(fields).alias("versions"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"))
        .filter(F.col("copies") >= 2)
        .select("symbol", "trade_id", "copies", (F.col("versions") == 1).alias("identical"),
                "first_arrival", "last_arrival"))


def partition_summary(decoded: DataFrame) -> DataFrame:
    """Per log partition: records, offset range and gaps, arrival span,
    unreadable and incomplete records. ``decoded`` holds partition, offset,
    timestamp and the six decoded fields."""
    return (decoded.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_if(is_unreadable()).alias("unreadable"),
        F.count_if(~is_complete()).alias("incomplete"))
        .select("partition", "records", "first_offset", "last_offset",
                (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("offset_gaps"),
                "first_timestamp", "last_timestamp", "unreadable", "incomplete"))


def feed_replays(feed: DataFrame) -> DataFrame:
    """Message texts received more than once (byte-for-byte equal): the first
    copy's receive id, copies, distinct connections and the receive-time span."""
    first = F.min_by("recv_id", F.struct("received_at", "recv_id"))
    span = F.floor((F.unix_micros(F.max("received_at")) - F.unix_micros(F.min("received_at"))) / 1000)
    return (feed.groupBy("value").agg(
        first.alias("first_recv_id"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("conn_id").alias("connections"),
        span.cast("bigint").alias("span_ms"))
        .filter(F.col("copies") >= 2)
        .select("first_recv_id", "copies", "connections", "span_ms"))


def candle_emit_delay(candles: DataFrame) -> DataFrame:
    """How long after its window closed each stored candle was written
    (processed_at minus window_end), per symbol: candles, approximate median
    and 99th percentile in ms, the largest delay, and candles written more
    than a minute after their window closed. Monitors the candle job's
    latency and finds late emissions (replays, restarts, backlogs)."""
    delay = F.unix_micros("processed_at") - F.unix_micros("window_end")
    delay_ms = F.floor(delay / 1000).cast("bigint")
    q = F.percentile_approx(delay_ms, [0.5, 0.99], QUANTILE_ACCURACY)
    return (candles.withColumn("delay_ms", delay_ms).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("candles"), q.alias("q"), F.max("delay_ms").alias("max_delay_ms"),
        F.count_if(F.col("delay_ms") > 60_000).alias("late_60s"))
        .select("symbol", "candles", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p99_ms"),
                "max_delay_ms", "late_60s"))
