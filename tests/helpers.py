"""Small inputs built by the tests."""

import json
from datetime import datetime, timezone

from candlewick.schemas import LOG_SCHEMA

B = 1704067200000  # 2024-01-01 00:00:00 UTC in epoch ms


def wire(trade_id, symbol, price, quantity, trade_ms, event_ms=None, **extra):
    rec = {"trade_id": trade_id, "symbol": symbol, "price": price, "quantity": quantity,
           "event_time_ms": event_ms if event_ms is not None else trade_ms + 5, "trade_time_ms": trade_ms}
    rec.update(extra)
    return json.dumps(rec).encode()


def log_rows(payloads, arrival_ms=None, partition=0, first_offset=100):
    """Log records with the given payloads; append times default to 100 ms
    after each payload's trade time."""
    rows = []
    for i, p in enumerate(payloads):
        if arrival_ms is not None:
            ms = arrival_ms[i]
        else:
            try:
                ms = json.loads(p)["trade_time_ms"] + 100
            except Exception:
                ms = B
        ts = datetime.fromtimestamp(ms / 1000, tz=timezone.utc)
        rows.append((partition, first_offset + i, ts, 0, "exch.spot.trades.v2", None,
                     bytearray(p) if p is not None else None))
    return rows


def log_df(spark, payloads, arrival_ms=None, **kw):
    return spark.createDataFrame(log_rows(payloads, arrival_ms, **kw), LOG_SCHEMA)
