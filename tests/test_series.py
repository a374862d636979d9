"""Orders, gapless series, layered and corrected candles on small rows, against plain Python."""

import math
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from candlewick.operators.decode import clean_rows, decode_wire_records
from candlewick.operators.normalize import wire_records
from candlewick.operators.orders import taker_orders
from candlewick.operators.trend import candle_trend
from candlewick.plans import streams
from candlewick.schemas import CANDLE_SCHEMA, STORED_TRADE_SCHEMA
from candlewick.sources.tables import read_feed, read_log
from tests.helpers import B

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def trade(trade_id, symbol, ms, price, quantity, written=0):
    at = T0 + timedelta(milliseconds=ms)
    number = lambda x: None if x is None else Decimal(str(x))
    return (trade_id, symbol, number(price), number(quantity), B + ms, B + ms, at, at, T0 + timedelta(seconds=written))


@pytest.mark.parametrize("width", [4, 1 << 20])
def test_orders_run_across_id_ranges(spark, width):
    rows = [trade(k, "A", 10, 2 + k, 1) for k in range(2, 15)]                         # over three borders of ranges of 4
    rows += [trade(15, "A", 11, 5, 2), trade(16, "A", 11, None, 3), trade(18, "A", 11, 7, 0)]  # another time, a null price, a gap
    rows += [trade(3, "B", 10, 1, None), trade(4, "B", 10, 3, 4), trade(-1, "C", 5, 1, 1), trade(0, "C", 5, 2, 1)]
    rows += [trade(5, "A", 99, 1, 1, written=9), trade(3, "B", 10, 1, None)]           # later copies
    found = {(r["symbol"], r["first_trade_id"]): tuple(r)[3:] for r in taker_orders(spark.createDataFrame(rows, STORED_TRADE_SCHEMA), width).collect()}
    assert found == {
        ("A", 2): (13, 13, 4, 16, 10.0), ("A", 15): (2, 5, 5, None, 5.0), ("A", 18): (1, 0, 7, 7, None),
        ("B", 3): (2, 4, 1, 3, 3.0), ("C", -1): (2, 2, 1, 2, 1.5)}
    assert taker_orders(spark.createDataFrame([], STORED_TRADE_SCHEMA)).count() == 0


def candle(step, symbol, close, volume=1, count=1, extra_us=0):
    at = T0 + timedelta(seconds=5 * step, microseconds=extra_us)
    close, volume = (None if x is None else Decimal(x) for x in (close, volume))
    return (at, at + timedelta(seconds=5), symbol, close, close, close, close, volume, count, at)


@pytest.mark.parametrize("span", [9, 50, 8640])
def test_series_carry_the_last_close_over_gaps(spark, span):
    draw = random.Random(span)
    steps = sorted(draw.sample(range(300), 40)) + [900]
    rows = [candle(k, "A", None if draw.random() < 0.3 else draw.randint(1, 99), draw.choice([None, 3])) for k in steps]
    rows += [candle(7, "B", None), candle(5, "C", 1), candle(6, "C", 4, extra_us=1)]
    averages = {"short": 3, "long": 8}
    held, expected = {(r[2], (r[0] - T0) / timedelta(seconds=5)): r for r in rows}, {}
    for symbol, first, last in (("A", steps[0], 900), ("B", 7, 7), ("C", 5, 5)):
        closes = []
        for step in range(first, last + 1):
            row = held.get((symbol, step))
            closes.append(row[6] if row and row[6] is not None else closes[-1] if closes else None)
            means = [[c for c in closes[-n:] if c is not None] for n in averages.values()]
            expected[symbol, step] = (row is not None, closes[-1], row and row[7] or 0, row and row[8] or 0, *[float(sum(m)) / len(m) if m else None for m in means])
    step = ((F.unix_seconds("window_start") - int(T0.timestamp())) / 5).cast("int")
    series = candle_trend(spark.createDataFrame(rows, CANDLE_SCHEMA), 5, averages, span)
    got = {(r[0], r[1]): tuple(r)[2:] for r in series.select("symbol", step, "traded", "close_price", "total_volume", "trade_count", *averages).collect()}
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key][:4] == row[:4] and all(a == b or math.isclose(a, b) for a, b in zip(got[key][4:], row[4:])), key


def test_every_accepted_message_is_accounted_for(spark, data_dir, scratch):
    feed = read_feed(spark, f"{data_dir}/odd/feed_messages.parquet")
    rows = streams.feed_to_tables(spark, f"{data_dir}/odd/feed_messages.parquet*", scratch).collect()
    decoded = decode_wire_records(wire_records(feed).select(F.col("value").cast("binary").alias("value")), keep=())
    counts = lambda df: {r["symbol"]: r["count"] for r in df.groupBy("symbol").count().collect()}
    published, stored = counts(decoded), counts(clean_rows(decoded))
    assert {r["symbol"]: r["published"] for r in rows} == published
    for r in rows:
        counted = r["candle_trades"] + r["late_dropped"] + r["open_trades"]
        assert r["stored_trades"] == stored.get(r["symbol"], 0) <= counted <= r["published"]
    assert sum(r["open_trades"] for r in rows) and sum(r["late_dropped"] for r in rows)
