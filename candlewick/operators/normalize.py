"""Normalizing raw exchange messages into typed trades and wire records.

Each message is parsed once (strictly) and checked in a fixed order; the
first failing check names the rejection reason:

1. ``not_object`` - not exactly one JSON value, or not an object;
2. ``missing_key`` - a top-level key among t, s, p, q, E, T is absent
   (a message wrapped in another object lands here);
3. ``bad_symbol`` - ``s`` is null or not a string;
4. ``bad_number`` - ``t``, ``E`` or ``T`` is not a 64-bit integer (bare or as
   a string of digits), or ``p`` or ``q`` is not a number (bare or as text).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions import feed as ff
from candlewick.functions.wire import encode_wire

REASONS = ["not_object", "missing_key", "bad_symbol", "bad_number"]


def read_messages(feed: DataFrame) -> DataFrame:
    """Adds the typed trade fields, the rejection reason (null when the message
    is accepted) and, for missing keys, the list of absent keys.

    The work is staged in projections so that every lookup into the parsed
    message is computed once: the message, then the six raw values with their
    JSON types and texts, then the typed fields and the verdict. (Raw keys
    differ only in case, so staging columns are numbered, not named after
    them.)
    """
    keys = [key for _, key in ff.FEED_KEYS]
    idx = range(len(keys))
    staged = feed.withColumn("_v", ff.parse_message(F.col("value")))
    staged = staged.withColumns({
        "_obj": F.coalesce(ff.is_object(F.col("_v")), F.lit(False)),
        **{f"_r{i}": ff.field(F.col("_v"), keys[i]) for i in idx}}).drop("_v")
    staged = staged.withColumns({
        **{f"_y{i}": ff.json_type(F.col(f"_r{i}")) for i in idx},
        **{f"_x{i}": F.variant_get(F.col(f"_r{i}"), "$", "string") for i in idx}})
    typed = {ff.FEED_KEYS[i][0]: ff.typed_value(ff.FEED_KINDS[i], F.col(f"_r{i}"), F.col(f"_y{i}"), F.col(f"_x{i}"))
             for i in idx}
    staged = staged.withColumns({**typed, **{f"_a{i}": F.col(f"_r{i}").isNull() for i in idx}})
    missing = F.concat_ws(",", *[F.when(F.col(f"_a{i}"), F.lit(keys[i])) for i in idx])
    any_missing = F.lit(False)
    for i in idx:
        any_missing = any_missing | F.col(f"_a{i}")
    numbers_ok = F.lit(True)
    for name in ("trade_id", "price", "quantity", "event_time_ms", "trade_time_ms"):
        numbers_ok = numbers_ok & F.col(name).isNotNull()
    reason = (F.when(~F.col("_obj"), F.lit("not_object"))
               .when(any_missing, F.lit("missing_key"))
               .when(F.col("symbol").isNull(), F.lit("bad_symbol"))
               .when(~numbers_ok, F.lit("bad_number")))
    staged = staged.withColumns({"reason": reason, "_missing": missing})
    result = F.struct(*[F.col(name) for name, _ in ff.FEED_KEYS], F.col("reason"),
                      F.when(F.col("reason") == "missing_key", F.col("_missing")).alias("missing"))
    # A generator is a barrier to filter pushdown: later filters on the
    # verdict stay above it instead of re-inlining every lookup.
    return staged.select(*feed.columns, F.inline(F.array(result)))


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Accepted messages as six-field trades, one row per message (repeated
    texts give repeated rows)."""
    return (read_messages(feed).filter(F.col("reason").isNull())
            .select("recv_id", "trade_id", "symbol", "price", "quantity", "event_time_ms", "trade_time_ms"))


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Rejected messages with the first failing reason and, for missing keys,
    the absent keys in t,s,p,q,E,T order."""
    return (read_messages(feed).filter(F.col("reason").isNotNull())
            .select("recv_id", "reason", "missing"))


def wire_records(feed: DataFrame) -> DataFrame:
    """One wire record (JSON text) per accepted message, keyed by the message's
    receive id."""
    return normalize_feed(feed).select("recv_id", encode_wire().alias("value"))
