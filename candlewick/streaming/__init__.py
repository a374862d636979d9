"""Structured Streaming jobs: cleaning, candles and bars, latest quotes,
de-duplication and the feed producer. Each job reads a streaming DataFrame
(Kafka or files), writes through ``foreachBatch`` with batch-keyed,
replay-safe writes, and keeps offsets and state in a caller-given checkpoint.
"""
