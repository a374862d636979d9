from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from candlewick.operators import serving as srv
from candlewick.operators import settle
from candlewick.schemas import CANDLE_SCHEMA, STORED_TRADE_SCHEMA
from tests.candle_rows import SAMPLE_TRADES

B = 1704067200000


def ts(ms):
    return datetime.fromtimestamp(ms / 1000, tz=timezone.utc)


def stored_trades(spark, rows=SAMPLE_TRADES, processed=B + 60000):
    data = [(t, s, Decimal(str(p)), Decimal(str(q)), B + ms + 5, B + ms, ts(B + ms + 5), ts(B + ms), ts(processed))
            for t, s, p, q, ms in rows]
    return spark.createDataFrame(data, STORED_TRADE_SCHEMA)


def test_latest_trades_order(spark):
    got = [r["trade_id"] for r in srv.latest_trades(stored_trades(spark), 4).orderBy("position").collect()]
    assert got == [7, 6, 3, 5]


def test_headline_figures(spark):
    r = srv.headline(stored_trades(spark), "A").first()
    assert (r["symbol"], r["price_text"], r["time_text"]) == ("A", "110.00", "2024-01-01 00:00:15.000000")
    r = srv.headline(stored_trades(spark, [(1, "A", 1234567.891, 1, 0)]), "A").first()
    assert r["price_text"] == "1,234,567.89"
    r = srv.headline(stored_trades(spark), "NONE").first()
    assert (r["price_text"], r["time_text"]) == ("No Data", "No Data")


def test_latest_quote_on_empty_table_is_one_null_row(spark):
    empty = spark.createDataFrame([], STORED_TRADE_SCHEMA)
    rows = srv.latest_quote(empty).collect()
    assert len(rows) == 1 and all(v is None for v in rows[0])


def test_volume_series_oldest_first(spark):
    candles = spark.createDataFrame(
        [(ts(B + s), ts(B + s + 5000), "A", Decimal(1), Decimal(1), Decimal(1), Decimal(1), Decimal(v), 1, ts(B))
         for s, v in ((0, 1.5), (5000, 1), (15000, 1))], CANDLE_SCHEMA)
    got = [(r["position"], int(r["window_start"].timestamp() * 1000) - B, float(r["total_volume"]))
           for r in srv.volume_series(candles, 2).orderBy("position").collect()]
    assert got == [(1, 5000, 1.0), (2, 15000, 1.0)]
    empty = spark.createDataFrame([], CANDLE_SCHEMA)
    assert srv.candlestick_series(empty, 100).count() == 0


def test_latest_quote_per_symbol_matches_a_window(spark, data_dir):
    from pyspark.sql import Window
    from candlewick.sources.tables import read_trades
    trades = read_trades(spark, f"{data_dir}/odd/trade_store.parquet")
    got = srv.latest_quote_per_symbol(trades)
    keys = [k for k in srv.trade_sort_keys() if "symbol" not in str(k)]
    w = Window.partitionBy("symbol").orderBy(*keys)
    brute = (trades.withColumn("rn", F.row_number().over(w)).withColumn("trade_count", F.count(F.lit(1)).over(
        Window.partitionBy("symbol"))).filter("rn = 1").select("symbol", "trade_id", "price", "trade_time", "trade_count"))
    assert got.exceptAll(brute).count() == 0 and brute.exceptAll(got).count() == 0


def test_settling_is_idempotent_and_keeps_every_key(spark, data_dir):
    from candlewick.sources.tables import read_candles, read_trades
    candles = read_candles(spark, f"{data_dir}/odd/kline_store.parquet")
    once = settle.compact_candles(candles)
    assert settle.compact_candles(once).exceptAll(once).count() == 0
    assert once.count() == candles.select("symbol", "window_start").distinct().count()
    trades = read_trades(spark, f"{data_dir}/odd/trade_store.parquet")
    d = settle.dedup_trades(trades)
    assert d.count() == trades.select("symbol", "trade_id").distinct().count()
    assert settle.dedup_trades(d).exceptAll(d).count() == 0
    assert d.exceptAll(trades).count() == 0


def test_candle_breaches(spark):
    rows = [(ts(B + 1), ts(B + 5001), "A", Decimal(5), Decimal(4), Decimal(6), None, Decimal(-1), 0, ts(B))]
    got = sorted(r["rule"] for r in settle.candle_breaches(spark.createDataFrame(rows, CANDLE_SCHEMA)).collect())
    assert got == ["count", "missing", "range", "volume", "window"]
