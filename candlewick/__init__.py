"""candlewick: trade-stream analytics on Spark.

Raw exchange messages are normalized into typed trades, published to a log,
decoded and validated, aggregated into event-time OHLCV candles and
average-price bars (in batch and as Structured Streaming jobs), settled into
serving tables, and queried for dashboards and data-quality reports.

Every transform takes and returns a DataFrame, so the same code runs on batch
tables and on streaming micro-batches.
"""

__version__ = "0.1.0"
