from decimal import Decimal

from pyspark.sql import functions as F

from candlewick.operators import candles as cdl
from tests.helpers import B, log_df, wire

from tests.candle_rows import SAMPLE_TRADES


def f3_trades(spark):
    return cdl.candle_input(log_df(spark, [wire(t, s, float(p), float(q), B + ms) for t, s, p, q, ms in SAMPLE_TRADES]))


def as_rows(df):
    return sorted((int(r["window_start"].timestamp() * 1000) - B, r["symbol"], r["open_price"], r["high_price"],
                   r["low_price"], r["close_price"], r["total_volume"], r["trade_count"]) for r in df.collect())


def D(x):
    return Decimal(str(x))


def test_five_second_candles(spark):
    got = as_rows(cdl.candles(f3_trades(spark), 5))
    assert [(g[0], g[1], float(g[2]), float(g[3]), float(g[4]), float(g[5]), float(g[6]), g[7]) for g in got] == [
        (0, "A", 100, 107, 99, 104, 1.5, 5), (0, "B", 7, 7, 7, 7, 2, 1),
        (5000, "A", 105, 105, 105, 105, 1, 1), (15000, "A", 110, 110, 110, 110, 1, 1)]


def test_average_price_bars(spark):
    got = {(int(r["window_start"].timestamp() * 1000) - B, r["symbol"]): r["avg_price"]
           for r in cdl.average_price_bars(f3_trades(spark), 5).collect()}
    assert abs(got[(0, "A")] - 102.2) < 1e-9 and got[(0, "B")] == 7 and got[(5000, "A")] == 105


def test_ties_on_time_and_id_use_price(spark):
    payloads = [wire(1, "A", 5.0, 1.0, B), wire(1, "A", 3.0, 1.0, B), wire(1, "A", 4.0, 1.0, B)]
    r = cdl.candles(cdl.candle_input(log_df(spark, payloads)), 5).first()
    assert (r["open_price"], r["close_price"], r["trade_count"]) == (D("3.00000000"), D("5.00000000"), 3)
    nan_tie = payloads + [b'{"trade_id": 1, "symbol": "A", "price": NaN, "quantity": 1.0, "event_time_ms": 1704067200005, "trade_time_ms": 1704067200000}']
    r = cdl.candles(cdl.candle_input(log_df(spark, nan_tie)), 5).first()
    assert r["open_price"] is None and r["close_price"] == D("5.00000000") and r["low_price"] == D("3.00000000")


def test_sliding_windows_hold_each_trade_twice(spark):
    rows = cdl.candles(f3_trades(spark), 10, 5).collect()
    assert sum(r["trade_count"] for r in rows) == 2 * len(SAMPLE_TRADES)
    first = {(int(r["window_start"].timestamp() * 1000) - B, r["symbol"]): r for r in rows}
    assert first[(-5000, "A")]["trade_count"] == 5 and first[(0, "A")]["trade_count"] == 6


def test_shuffling_the_input_changes_nothing(spark, data_dir):
    from candlewick.sources.tables import read_log
    log = read_log(spark, f"{data_dir}/sf0.001/trade_log.parquet")
    a = cdl.candles(cdl.candle_input(log), 5)
    b = cdl.candles(cdl.candle_input(log.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))), 5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_candle_laws(spark, data_dir):
    from candlewick.sources.tables import read_log
    log = read_log(spark, f"{data_dir}/sf0.01/trade_log.parquet")
    trades = cdl.candle_input(log)
    c = cdl.candles(trades, 5).cache()
    bad = c.filter((F.col("low_price") > F.col("open_price")) | (F.col("open_price") > F.col("high_price"))
                   | (F.col("low_price") > F.col("close_price")) | (F.col("close_price") > F.col("high_price")))
    assert bad.count() == 0
    totals = c.agg(F.sum("trade_count").alias("n"), F.sum("total_volume").alias("v")).first()
    direct = trades.agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("v")).first()
    assert totals["n"] == direct["n"] and totals["v"] == direct["v"]
    minute = cdl.candles(trades, 60)
    rolled = cdl.roll_up(c, 60)
    assert minute.exceptAll(rolled).count() == 0 and rolled.exceptAll(minute).count() == 0


def test_trades_are_aggregated_before_they_are_paired_with_intervals(spark):
    plan = cdl.multi_interval_candles(f3_trades(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.index("Generate explode"):]


def test_multi_interval_rows_equal_single_interval_jobs(spark, data_dir):
    from candlewick.sources.tables import read_log
    trades = cdl.candle_input(read_log(spark, f"{data_dir}/sf0.001/trade_log.parquet"))
    multi = cdl.multi_interval_candles(trades)
    for width in (5, 60, 3600):
        part = multi.filter(F.col("interval_s") == width).drop("interval_s")
        single = cdl.candles(trades, width)
        assert part.exceptAll(single).count() == 0 and single.exceptAll(part).count() == 0
