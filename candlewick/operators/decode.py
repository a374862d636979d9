"""Decoding and validating message-log records.

Pipeline: ``decode_wire_records`` (permissive parse of every record) ->
``complete_trades`` / ``aggregatable_trades`` (null and time-range checks) ->
``conform_storage_types`` (8-decimal fixed point) -> ``trade_timestamps``.
Records that cannot become clean trades are listed by ``quarantine_records``
with a reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numeric import storable, to_storage_decimal
from candlewick.functions.timecols import plausible_ms
from candlewick.functions.wire import checked_trade, encode_wire, parse_wire
from candlewick.schemas import TRADE_FIELDS

RECORD_ID = ["partition", "offset"]


def decode_wire_records(log: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """One row per log record: ``keep`` columns then the six decoded fields.

    The payload is parsed exactly once per record (plus a second look at the
    rare values whose JSON type must be checked): the parse is a column of a
    projection, and ``inline`` over a one-element array turns the checked
    struct into columns without letting the optimizer copy the parse into
    every later filter and projection.
    """
    staged = log.select(*keep, F.col("value").cast("string").alias("_text"))
    staged = staged.select(*keep, "_text", parse_wire(F.col("_text")).alias("_parsed"))
    return staged.select(*keep, F.inline(F.array(checked_trade(F.col("_parsed"), F.col("_text")))))


def _all_present(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def is_complete(prefix: str = "") -> Column:
    """All six trade fields present and both times plausible."""
    return (_all_present([prefix + c for c in TRADE_FIELDS])
            & plausible_ms(F.col(prefix + "event_time_ms"))
            & plausible_ms(F.col(prefix + "trade_time_ms")))


def is_aggregatable(prefix: str = "") -> Column:
    """The five fields other than event time present and trade time plausible."""
    five = [c for c in TRADE_FIELDS if c != "event_time_ms"]
    return _all_present([prefix + c for c in five]) & plausible_ms(F.col(prefix + "trade_time_ms"))


def is_unreadable() -> Column:
    """All six decoded fields null."""
    cond = F.lit(True)
    for c in TRADE_FIELDS:
        cond = cond & F.col(c).isNull()
    return cond


def complete_trades(decoded: DataFrame) -> DataFrame:
    """Decoded records fit for the trades table: no range check beyond the
    time bounds, so zero, negative and NaN numbers and odd symbols pass."""
    return decoded.filter(is_complete())


def aggregatable_trades(decoded: DataFrame) -> DataFrame:
    """Decoded records usable for bars; event time may be null or anything."""
    return decoded.filter(is_aggregatable())


def is_storable() -> Column:
    """Price and quantity both fit DECIMAL(20,8) (NaN counts as storable: it is
    stored as null)."""
    return storable(F.col("price")) & storable(F.col("quantity"))


def conform_storage_types(trades: DataFrame) -> DataFrame:
    """Prices and quantities as DECIMAL(20,8); records that cannot be stored are
    left out (see ``unstorable_trades``)."""
    return (trades.filter(is_storable())
            .withColumns({"price": to_storage_decimal(F.col("price")),
                          "quantity": to_storage_decimal(F.col("quantity"))}))


def unstorable_trades(trades: DataFrame) -> DataFrame:
    """Records whose price or quantity is infinite or of magnitude 10^12 or
    more after rounding."""
    return trades.filter(~is_storable())


def trade_timestamps(trades: DataFrame) -> DataFrame:
    """Adds ``event_time`` and ``trade_time``: the exact UTC instants of the
    epoch-millisecond columns, which stay unchanged."""
    return trades.withColumns({"event_time": F.timestamp_millis("event_time_ms"),
                               "trade_time": F.timestamp_millis("trade_time_ms")})


def with_processed_at(df: DataFrame, now=None) -> DataFrame:
    """Adds ``processed_at``: ``now`` when given (a timestamp column with one value for a whole write),
    else the query's current timestamp."""
    stamp = now if now is not None else F.current_timestamp()
    return df.withColumn("processed_at", stamp)


def clean_rows(decoded: DataFrame, now=None) -> DataFrame:
    """Complete, storable trades in stored column order with timestamps and
    the write stamp."""
    trades = trade_timestamps(conform_storage_types(complete_trades(decoded)))
    trades = with_processed_at(trades, now)
    return trades.select(*TRADE_FIELDS, "event_time", "trade_time", "processed_at")


def quarantine_reason() -> Column:
    """Why a decoded record is not a complete trade, or null when it is one:
    unreadable (all six fields null), incomplete (some null), bad_time (a
    time outside the plausible range)."""
    return (F.when(is_unreadable(), F.lit("unreadable"))
             .when(~_all_present(TRADE_FIELDS), F.lit("incomplete"))
             .when(~(plausible_ms(F.col("event_time_ms")) & plausible_ms(F.col("trade_time_ms"))),
                   F.lit("bad_time")))


def quarantine_records(log: DataFrame) -> DataFrame:
    """Log records that cannot become complete trades, with the reason and the
    original payload."""
    decoded = decode_wire_records(log, keep=("partition", "offset", "value"))
    return (decoded.withColumn("reason", quarantine_reason())
            .filter(F.col("reason").isNotNull())
            .select("partition", "offset", "reason", "value"))


def encode_trades(trades: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Wire records (UTF-8 JSON bytes) of the six trade fields."""
    return trades.select(*keep, encode_wire().cast("binary").alias("value"))
