"""Record shapes shared by every job, declared once.

The message log, the raw feed and the two serving tables have fixed schemas;
nothing is inferred.
"""

from pyspark.sql import types as T

# Field names of a trade, in wire and storage order.
TRADE_FIELDS = ["trade_id", "symbol", "price", "quantity", "event_time_ms", "trade_time_ms"]

# A decoded trade: every field nullable, numbers still as doubles.
TRADE_SCHEMA = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("event_time_ms", T.LongType()),
    T.StructField("trade_time_ms", T.LongType()),
])

# One record of the message log, as a log source (Kafka) delivers it.
LOG_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# One raw message as received from the exchange socket.
FEED_SCHEMA = T.StructType([
    T.StructField("recv_id", T.LongType()),
    T.StructField("conn_id", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Fixed-point type of prices and amounts at rest.
STORAGE_DECIMAL = T.DecimalType(20, 8)

# The trades table.
STORED_TRADE_SCHEMA = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", STORAGE_DECIMAL),
    T.StructField("quantity", STORAGE_DECIMAL),
    T.StructField("event_time_ms", T.LongType()),
    T.StructField("trade_time_ms", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("trade_time", T.TimestampType()),
    T.StructField("processed_at", T.TimestampType()),
])

# The candles table.
CANDLE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open_price", STORAGE_DECIMAL),
    T.StructField("high_price", STORAGE_DECIMAL),
    T.StructField("low_price", STORAGE_DECIMAL),
    T.StructField("close_price", STORAGE_DECIMAL),
    T.StructField("total_volume", STORAGE_DECIMAL),
    T.StructField("trade_count", T.LongType()),
    T.StructField("processed_at", T.TimestampType()),
])

# The average-price bars table.
PRICE_BAR_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("avg_price", STORAGE_DECIMAL),
    T.StructField("total_volume", STORAGE_DECIMAL),
    T.StructField("trade_count", T.LongType()),
    T.StructField("processed_at", T.TimestampType()),
])

CANDLE_COLUMNS = [f.name for f in CANDLE_SCHEMA.fields]
STORED_TRADE_COLUMNS = [f.name for f in STORED_TRADE_SCHEMA.fields]

# Plausible epoch-millisecond range for trade and event times:
# [2000-01-01 00:00:00 UTC, 2100-01-01 00:00:00 UTC).
MIN_PLAUSIBLE_MS = 946684800000
MAX_PLAUSIBLE_MS = 4102444800000

# Defaults of the candle job: 5 s tumbling windows, 10 s watermark delay.
DEFAULT_INTERVAL_S = 5
DEFAULT_DELAY_S = 10
