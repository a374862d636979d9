"""Settling the at-least-once serving tables and auditing them.

The sinks append and never update, so a replayed batch leaves repeated trades
and candles, and a restart that lost its state leaves partial candles. These
transforms pick one row per key by a total order, merge new results in by key,
and report duplicates, conflicts and rule breaches.

All of them are keyed aggregations or joins on (symbol, trade_id) or
(symbol, window_start): keys are nearly unique, so the hash shuffle spreads
evenly even when one symbol holds a third of the rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.schemas import CANDLE_COLUMNS, STORED_TRADE_COLUMNS

CANDLE_KEY = ["symbol", "window_start"]
TRADE_KEY = ["symbol", "trade_id"]


def _nulls_last(c: str) -> list[Column]:
    """Ascending-with-nulls-last as struct fields (a struct orders nulls first)."""
    return [F.col(c).isNull(), F.col(c)]


def _nulls_last_negated(c: str) -> Column:
    """For a maximum: the negated value, whose null is smallest (so last)."""
    return -F.col(c)


def compact_candles(candles: DataFrame) -> DataFrame:
    """One candle per (symbol, window_start): the largest trade_count, then the
    latest processed_at, then the smallest other columns in column order
    (nulls last). Idempotent; every key survives; kept rows are unchanged."""
    others = ["window_end", "open_price", "high_price", "low_price", "close_price", "total_volume"]
    key = F.struct(F.col("trade_count"), F.col("processed_at"),
                   -F.unix_micros("window_end"), *[_nulls_last_negated(c) for c in others[1:]])
    body = [c for c in CANDLE_COLUMNS if c not in CANDLE_KEY]
    return (candles.groupBy(*CANDLE_KEY)
            .agg(F.max_by(F.struct(*body), key).alias("k"))
            .select(*[F.col(c) if c in CANDLE_KEY else F.col("k." + c) for c in CANDLE_COLUMNS]))


def first_write_key() -> Column:
    """Least for the first write of a trade (earliest processed_at), ties to the
    smallest other columns in column order, nulls last."""
    rest = ["price", "quantity", "event_time_ms", "trade_time_ms", "event_time", "trade_time"]
    return F.struct(F.col("processed_at"), *[x for c in rest for x in _nulls_last(c)])


def counted_trades(trades: DataFrame, copies: Column | None = None) -> DataFrame:
    """One row per (symbol, trade_id), the first write, with its number of ``copies``. Each row counts as
    one, or as many as ``copies`` says."""
    body = [c for c in STORED_TRADE_COLUMNS if c not in TRADE_KEY]
    return (trades.groupBy(*TRADE_KEY)
            .agg(F.min_by(F.struct(*body), first_write_key()).alias("k"), F.sum(F.lit(1) if copies is None else copies).alias("copies"))
            .select(*[F.col(c) if c in TRADE_KEY else F.col("k." + c) for c in STORED_TRADE_COLUMNS], "copies"))


def dedup_trades(trades: DataFrame) -> DataFrame:
    """One row per (symbol, trade_id): the first write."""
    return counted_trades(trades).select(*STORED_TRADE_COLUMNS)


def first_write_per_trade(trades: DataFrame) -> DataFrame:
    """Stored trades counted once each, for rebuilding candles: the copy with the
    earliest processed_at, then the smallest price (nulls last), then the
    smallest quantity. Rows without a trade time are skipped."""
    key = F.struct(F.col("processed_at"), *_nulls_last("price"), *_nulls_last("quantity"))
    body = ["price", "quantity", "trade_time_ms"]
    return (trades.filter(F.col("trade_time_ms").isNotNull())
            .groupBy(*TRADE_KEY)
            .agg(F.min_by(F.struct(*body), key).alias("k"))
            .select("symbol", "trade_id", "k.trade_time_ms", "k.price", "k.quantity"))


def merge_trades(stored: DataFrame, clean: DataFrame, now) -> DataFrame:
    """The trades table after merging clean trades from the log by
    (symbol, trade_id): stored trades settled and unchanged, plus one row for
    each new key, taken from its earliest-arriving log record.

    ``clean`` holds clean trade rows plus the log's ``timestamp``, ``partition``
    and ``offset``.
    """
    body = F.struct(*[c for c in STORED_TRADE_COLUMNS if c not in TRADE_KEY])
    arrival = F.struct("timestamp", "partition", "offset")
    held = stored.select(*TRADE_KEY, body.alias("held"), first_write_key().alias("written"))
    new = clean.withColumn("processed_at", now).select(*TRADE_KEY, body.alias("new"), arrival.alias("arrived"))
    # One aggregation settles the stored copies and finds the first arrival; a stored trade wins.
    best = held.unionByName(new, allowMissingColumns=True).groupBy(*TRADE_KEY).agg(
        F.coalesce(F.min_by("held", "written"), F.min_by("new", "arrived")).alias("k"))
    return best.select(*[F.col(c) if c in TRADE_KEY else F.col("k." + c) for c in STORED_TRADE_COLUMNS])


def upsert_candles(stored: DataFrame, fresh: DataFrame, now) -> DataFrame:
    """The candles table after merging freshly computed candles by
    (symbol, window_start): fresh candles replace or add their keys with
    ``processed_at = now``; other keys keep their settled row unchanged.
    ``fresh`` must already be in the stored types."""
    settled = compact_candles(stored)
    fresh = fresh.withColumn("processed_at", now).select(*CANDLE_COLUMNS)
    kept = settled.join(fresh.select(*CANDLE_KEY), CANDLE_KEY, "left_anti")
    return kept.unionByName(fresh)


def trade_duplicates(trades: DataFrame) -> DataFrame:
    """Trades stored more than once: copies, distinct versions ignoring
    processed_at, first and last write."""
    body = [c for c in STORED_TRADE_COLUMNS if c not in TRADE_KEY and c != "processed_at"]
    return (trades.groupBy(*TRADE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*body)).alias("versions"),
        F.min("processed_at").alias("first_processed_at"),
        F.max("processed_at").alias("last_processed_at"))
        .filter(F.col("copies") >= 2))


def candle_conflicts(candles: DataFrame) -> DataFrame:
    """Candle keys stored more than once: copies, distinct versions ignoring
    processed_at (1 means pure replays), trade-count range, first and last
    write."""
    body = [c for c in CANDLE_COLUMNS if c not in CANDLE_KEY and c != "processed_at"]
    return (candles.groupBy(*CANDLE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*body)).alias("versions"),
        F.min("trade_count").alias("min_trade_count"),
        F.max("trade_count").alias("max_trade_count"),
        F.min("processed_at").alias("first_processed_at"),
        F.max("processed_at").alias("last_processed_at"))
        .filter(F.col("copies") >= 2)
        .select("symbol", "window_start", "copies", "versions", "min_trade_count",
                "max_trade_count", "first_processed_at", "last_processed_at"))


def candle_breaches(candles: DataFrame, interval_s: int = 5) -> DataFrame:
    """One row per stored candle and broken rule: window (start not aligned or
    end not start + interval), range (low above high, or open / close outside
    [low, high], among non-null values), count (null or below 1), volume (null
    or negative), missing (a null price)."""
    width_us = int(interval_s * 1_000_000)
    o, h, lo, c = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price"))

    def outside(p):
        return (p.isNotNull() & ((lo.isNotNull() & (p < lo)) | (h.isNotNull() & (p > h))))

    rules = [
        ("window", (F.pmod(F.unix_micros("window_start"), F.lit(width_us)) != 0)
         | (F.unix_micros("window_end") != F.unix_micros("window_start") + F.lit(width_us))),
        ("range", (lo.isNotNull() & h.isNotNull() & (lo > h)) | outside(o) | outside(c)),
        ("count", F.col("trade_count").isNull() | (F.col("trade_count") < 1)),
        ("volume", F.col("total_volume").isNull() | (F.col("total_volume") < 0)),
        ("missing", o.isNull() | h.isNull() | lo.isNull() | c.isNull()),
    ]
    broken = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules]),
                      lambda x: x.isNotNull())
    return candles.select("window_start", "symbol", "processed_at", F.explode(broken).alias("rule"))


def reconcile_candles(stored_settled: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Keys where the candle table and candles rebuilt from trades disagree:
    only_store, only_trades, or differs (any measure differs; null equals null,
    decimals by value). One full outer join on (symbol, window_start)."""
    measures = ("open_price", "high_price", "low_price", "close_price", "total_volume", "trade_count")
    s = stored_settled.select(*CANDLE_KEY, *[F.col(c).alias("s_" + c) for c in measures],
                              F.lit(True).alias("s_present"))
    r = rebuilt.select(*CANDLE_KEY, *[F.col(c).alias("r_" + c) for c in measures],
                       F.lit(True).alias("r_present"))
    same = F.lit(True)
    for m in measures:
        same = same & F.col("s_" + m).eqNullSafe(F.col("r_" + m))
    status = (F.when(F.col("r_present").isNull(), F.lit("only_store"))
               .when(F.col("s_present").isNull(), F.lit("only_trades"))
               .when(~same, F.lit("differs")))
    return (s.join(r, CANDLE_KEY, "full_outer")
            .withColumn("status", status).filter(F.col("status").isNotNull())
            .select("symbol", "window_start", "status",
                    F.col("s_trade_count").alias("stored_count"),
                    F.col("r_trade_count").alias("rebuilt_count")))
