"""Backtest, correlation, price impact, forecast and price alerts, against plain Python and SQL."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from candlewick.operators.backtest import backtest
from candlewick.operators.correlation import market_correlation
from candlewick.operators.impact import price_impact
from candlewick.plans import queries, streams
from candlewick.schemas import CANDLE_SCHEMA, STORED_TRADE_SCHEMA
from candlewick.streaming.alerts import read_alerts, start_price_alerts
from tests.helpers import B, log_df, wire
from tests.test_series import candle, trade


def played(closes, fast, slow):
    """The strategy on one series of prices, step by step."""
    value, top, worst, entries, held, was_long = Fraction(1), Fraction(1), Fraction(1), 0, 0, False
    for at in range(slow - 1, len(closes) - 1):
        is_long = Fraction(sum(closes[at + 1 - fast : at + 1]), fast) > Fraction(sum(closes[at + 1 - slow : at + 1]), slow)
        entries, held, was_long = entries + (is_long and not was_long), held + is_long, is_long
        value *= Fraction(closes[at + 1], closes[at]) if is_long else 1
        top = max(top, value)
        worst = min(worst, value / top)
    return entries, held, float(value), closes[-1] / closes[slow - 1], float(worst)


@pytest.mark.parametrize("span", [7, 40, 8640])
def test_backtest_follows_the_strategy_step_by_step(spark, span):
    draw, lengths = random.Random(5), [(1, 3), (2, 3), (2, 5)]
    held = {"A": {k: draw.randint(50, 99) for k in draw.sample(range(3, 150), 90)}, "B": {k: 7 for k in range(5)}, "C": {0: 1, 1: 2, 2: 3}}
    rows = [candle(k, symbol, close) for symbol, closes in held.items() for k, close in closes.items()]
    rows += [candle(0, "A", None), candle(1, "A", -4), candle(155, "A", 0), candle(9, "D", None)]     # no prices, but steps
    expected = {}
    for symbol, last in (("A", 155), ("B", 4), ("C", 2)):
        closes = []
        for k in range(min(held[symbol]), last + 1):
            closes.append(held[symbol].get(k) or closes[-1])
        expected |= {(symbol, fast, slow): played(closes, fast, slow) for fast, slow in lengths if len(closes) > slow}
    found = {tuple(r)[:3]: r for r in backtest(spark.createDataFrame(rows, CANDLE_SCHEMA), lengths, 5, span).collect()}
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        got = [found[key][c] for c in ("entries", "long_steps", "final_value", "hold_value", "worst_fall")]
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got, row)), (key, got, row)


@pytest.mark.parametrize("groups", [1, 2, 50])
def test_correlation_does_not_depend_on_groups_and_spans(spark, groups):
    draw = random.Random(3)
    rows = [candle(12 * k + draw.randrange(12), s, draw.randint(90, 110)) for s in "ABCÄ" for k in sorted(draw.sample(range(30), 20))]
    rows += [candle(12 * k, "flat", 5) for k in range(30)] + [candle(0, "one", 5), candle(3, "none", None)]
    settled = spark.createDataFrame(rows, CANDLE_SCHEMA)
    found = {tuple(r) for r in market_correlation(settled, 6, span_minutes=7, group_symbols=groups).collect()}
    assert found == {tuple(r) for r in market_correlation(settled, 6).collect()}
    assert {(a, b) for a, b, *_ in found} == {(a, b) for a in ["A", "B", "C", "flat", "Ä"] for b in ["A", "B", "C", "flat", "Ä"] if a < b}
    assert all((correlation is None) == ("flat" in pair) for *pair, _, correlation in found)


@pytest.mark.parametrize("stretch", [60_000, 600_000])
def test_impact_looks_across_stretches(spark, stretch):
    rows = [trade(1, "A", 0, 10, 1), trade(2, "A", 0, 11, 1), trade(5, "A", 59_999, None, 1), trade(7, "A", 60_000, 13, 2),
            trade(9, "A", 500_000, 14, 1), trade(4, "B", 100, None, 1)]
    found = {tuple(r)[:2]: tuple(r)[4:] for r in price_impact(spark.createDataFrame(rows, STORED_TRADE_SCHEMA), stretch_ms=stretch).collect()}
    assert found == {("A", 1): (None, 11, 13), ("A", 5): (11, 13, 13), ("A", 7): (11, 13, 13), ("A", 9): (13, None, None), ("B", 4): (None, None, None)}


def expected_alerts(trades):
    alerts, state = [], {}
    for symbol, price, ms in trades:
        reference, newest, count = state.get(symbol, (price, ms, 0))
        if price <= 0 or ms < newest:
            continue
        if abs(price - reference) * 100 >= reference:
            count += 1
            alerts.append((symbol, count, ms, reference, price))
            reference = price
        state[symbol] = (reference, ms, count)
    return sorted(alerts)


@pytest.mark.parametrize("files", [1, 4])
def test_alerts_do_not_depend_on_batches(spark, scratch, files):
    draw, trades = random.Random(8), []
    for n in range(400):
        symbol = draw.choice("AAAB")
        step = draw.choice(["0", "0.5", "0.99", "1", "-0.99", "-1", "3"])
        trades.append((symbol, Decimal(100) + Decimal(step), B + 100 * n - draw.choice([0, 0, 0, 1000])))
    payloads = [wire(n, symbol, float(price), 1, ms) for n, (symbol, price, ms) in enumerate(trades)]
    arrival = [B + 100 * n for n in range(400)]
    for k in range(files):
        part = slice(400 * k // files, 400 * (k + 1) // files)
        log_df(spark, payloads[part], arrival[part], first_offset=part.start).coalesce(1).write.mode("append").parquet(scratch + "/log")
    log = streams.log_stream(spark, scratch + "/log", max_files_per_trigger=1)
    start_price_alerts(log, scratch + "/alerts", scratch + "/checkpoint", {"availableNow": True}).awaitTermination()
    found = read_alerts(spark, scratch + "/alerts").select("symbol", "alert_index", "trade_time_ms", "reference_price", "price").collect()
    assert found and sorted(map(tuple, found)) == expected_alerts(trades)
