"""Randomized inputs: candles equal a direct computation and never depend on
input order or partitioning."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlewick.operators import candles as cdl
from tests.helpers import B, log_df, wire

SYMBOLS = ["A", "a", " A", "龍USDX", ""]

trades = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(SYMBOLS),
              st.one_of(st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False), st.just(0.0)),
              st.floats(0, 1e4, allow_nan=False, allow_infinity=False), st.integers(0, 30_000)),
    min_size=1, max_size=40)


def direct(rows, width_ms=5000):
    groups = defaultdict(list)
    for tid, sym, price, qty, ms in rows:
        p = Decimal(repr(price)).quantize(Decimal("1e-8"), rounding=ROUND_HALF_UP)
        q = Decimal(repr(qty)).quantize(Decimal("1e-8"), rounding=ROUND_HALF_UP)
        ttm = B + ms
        groups[(sym, ttm - ttm % width_ms)].append((ttm, tid, p, q))
    out = {}
    for key, g in groups.items():
        g.sort()
        out[key] = (g[0][2], max(x[2] for x in g), min(x[2] for x in g), g[-1][2], sum(x[3] for x in g), len(g))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=trades, parts=st.integers(1, 5))
def test_candles_equal_a_direct_computation(spark, rows, parts):
    log = log_df(spark, [wire(t, s, p, q, B + ms) for t, s, p, q, ms in rows])
    got_df = cdl.candles(cdl.candle_input(log.repartition(parts, F.rand())), 5)
    got = {(r["symbol"], int(r["window_start"].timestamp() * 1000)): (
        r["open_price"], r["high_price"], r["low_price"], r["close_price"], r["total_volume"], r["trade_count"])
        for r in got_df.collect()}
    assert got == direct(rows)
