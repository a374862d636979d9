"""Laws of the jobs without a SQL statement, on the small tables."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlewick.operators import decode as dec
from candlewick.plans import queries, streams
from candlewick.sources.tables import read_log


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def both_ways(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_trade_store_merge_keeps_stored_rows_and_adds_first_arrivals(spark, tables):
    merged = queries.trade_store_merge(spark, tables)
    settled = queries.trade_store_dedup(spark, tables)
    assert merged.count() == merged.select("symbol", "trade_id").distinct().count()
    assert settled.select(*merged.columns).exceptAll(merged).count() == 0
    clean_keys = queries.clean_trades(spark, tables).select("symbol", "trade_id").distinct()
    expected = settled.select("symbol", "trade_id").union(clean_keys).distinct().count()
    assert merged.count() == expected


def test_kline_upsert_replaces_and_keeps(spark, tables):
    up = queries.kline_upsert(spark, tables)
    fresh = queries.candles_5s(spark, tables)
    assert up.count() == up.select("symbol", "window_start").distinct().count()
    joined = fresh.alias("f").join(up.alias("u"), ["symbol", "window_start"])
    assert joined.filter(F.col("f.trade_count") != F.col("u.trade_count")).count() == 0
    assert joined.count() == fresh.count()
    settled = queries.kline_store_compaction(spark, tables)
    untouched = settled.join(fresh.select("symbol", "window_start"), ["symbol", "window_start"], "left_anti")
    assert untouched.select(*up.columns).exceptAll(up).count() == 0


def test_reconciliation_statuses(spark, tables):
    rec = queries.candle_reconciliation(spark, tables)
    statuses = {r["status"] for r in rec.select("status").distinct().collect()}
    assert statuses <= {"only_store", "only_trades", "differs"}
    only_store = rec.filter("status = 'only_store'").filter(F.col("rebuilt_count").isNotNull()).count()
    assert only_store == 0


def test_sketches_are_within_their_bounds(spark, tables):
    complete = queries.complete_trades(spark, tables)
    exact = complete.groupBy("symbol", F.timestamp_millis(F.col("trade_time_ms") - F.pmod("trade_time_ms", F.lit(3600000)))
                             .alias("hour_start")).agg(F.count_distinct("trade_id").alias("exact"))
    approx = queries.approx_distinct_trades(spark, tables)
    j = approx.join(exact, ["symbol", "hour_start"])
    assert j.count() == approx.count()
    assert j.filter((F.abs(F.col("distinct_trades") - F.col("exact")) > 0.05 * F.col("exact"))
                    | (F.col("distinct_trades") > F.col("records"))).count() == 0
    q = queries.price_quantiles(spark, tables).collect()
    prices = complete.filter(~F.isnan("price")).select("symbol", "price")
    ranked = prices.withColumn("rank", F.row_number().over(Window.partitionBy("symbol").orderBy("price")))
    for r in q[:10]:
        n = r["trades"]
        for qv, target in ((r["p01"], 0.01), (r["p50"], 0.5), (r["p99"], 0.99)):
            ranks = [x["rank"] for x in ranked.filter((F.col("symbol") == r["symbol"]) & (F.col("price") == qv)).collect()]
            assert any(abs(k - target * n) <= max(1, 0.01 * n) + 1 for k in ranks)


def test_spelling_variants_share_a_normal_form(spark, tables):
    rows = queries.symbol_spelling_variants(spark, tables).collect()
    by_form = {}
    for r in rows:
        by_form.setdefault(r["normal_form"], set()).add(r["symbol"])
        assert r["symbol"].strip().upper() == r["normal_form"]
    assert all(len(v) >= 2 for v in by_form.values())


def test_first_copy_stream_keeps_the_earliest_arrival(spark, tables):
    got = streams.stream_dedup_trades(spark, tables).drop("processed_at")
    decoded = dec.decode_wire_records(read_log(spark, f"{tables}/trade_log.parquet"),
                                      keep=("partition", "offset", "timestamp"))
    clean = dec.trade_timestamps(dec.conform_storage_types(dec.complete_trades(decoded)))
    w = Window.partitionBy("symbol", "trade_id").orderBy("timestamp", "partition", "offset")
    first = clean.withColumn("rn", F.row_number().over(w)).filter("rn = 1").select(*got.columns)
    assert both_ways(got, first)


def test_latest_quote_stream_equals_batch_maximum(spark, tables):
    got = streams.stream_latest_quote(spark, tables)
    decoded = dec.decode_wire_records(read_log(spark, f"{tables}/trade_log.parquet"),
                                      keep=("partition", "offset", "timestamp"))
    clean = dec.conform_storage_types(dec.complete_trades(decoded))
    w = Window.partitionBy("symbol").orderBy(*[F.col(c).desc() for c in
                                               ("trade_time_ms", "trade_id", "timestamp", "partition", "offset")])
    best = clean.withColumn("rn", F.row_number().over(w)).filter("rn = 1").select(
        "symbol", "trade_id", "price", "trade_time_ms")
    assert both_ways(got, best)


def test_fan_out_counts_equal_each_job_alone(spark, tables):
    fan = {r["symbol"]: (r["stored_trades"], r["candle_trades"]) for r in streams.stream_fan_out(spark, tables).collect()}
    stored = {r["symbol"]: r["n"] for r in queries.clean_trades(spark, tables).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    emitted = {r["symbol"]: r["n"] for r in streams.stream_candles_5s(spark, tables).groupBy("symbol").agg(
        F.sum("trade_count").alias("n")).collect()}
    for sym in set(stored) | set(emitted):
        assert fan[sym] == (stored.get(sym, 0), emitted.get(sym, 0))


def test_update_mode_holds_every_closed_candle_and_open_windows(spark, tables):
    up = streams.stream_kline_upsert(spark, tables).drop("processed_at")
    closed = streams.stream_candles_5s(spark, tables).drop("processed_at")
    assert closed.exceptAll(up).count() == 0
    assert up.count() == up.select("symbol", "window_start").distinct().count()


def test_stream_bars_agree_with_stream_candles(spark, tables):
    bars = streams.stream_average_price_bars(spark, tables)
    c = streams.stream_candles_5s(spark, tables)
    j = bars.alias("b").join(c.alias("c"), ["symbol", "window_start"], "full_outer")
    assert j.filter(F.col("b.trade_count").isNull() | F.col("c.trade_count").isNull()
                    | (F.col("b.trade_count") != F.col("c.trade_count"))).count() == 0


def test_feed_stream_equals_batch_publish(spark, tables):
    a = streams.stream_normalize_feed(spark, tables)
    b = queries.publish_wire_log(spark, tables)
    assert both_ways(a.select("recv_id", "value"), b.select("recv_id", "value"))


def test_clean_trades_job_returns_what_it_wrote(spark, tables):
    out = queries.clean_trades(spark, tables)
    assert out.select("processed_at").distinct().count() == 1
    expected = dec.clean_rows(dec.decode_wire_records(read_log(spark, f"{tables}/trade_log.parquet"))).drop("processed_at")
    assert both_ways(out.drop("processed_at"), expected)


def test_snapshot_sections(spark, tables):
    snap = queries.dashboard_snapshot(spark, tables)
    counts = {r["section"]: r["n"] for r in snap.groupBy("section").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts["latest_trades"] == 50 and counts["latest_candles"] == 100 and counts["headline"] == 1
    assert counts["candlestick_series"] == counts["volume_series"] == counts["trade_count_series"] == 100


def test_late_arrival_and_quarantine_cover_the_log(spark, tables):
    log = read_log(spark, f"{tables}/trade_log.parquet")
    q = queries.quarantine_wire_records(spark, tables).count()
    assert q + queries.complete_trades(spark, tables).count() == log.count()
    summary = queries.log_partition_summary(spark, tables).agg(F.sum("records"), F.sum("incomplete")).first()
    assert summary[0] == log.count() and summary[1] == q


def test_gaps_within_and_across_id_ranges(spark):
    from candlewick.operators.quality import id_gaps
    ids = spark.createDataFrame([("A", i) for i in (1, 2, 5, 9, 10, 30, 31, 33)], "symbol string, trade_id bigint")
    got = sorted((r["gap_first"], r["gap_last"], r["missing"]) for r in id_gaps(ids, range_width=8).collect())
    assert got == [(3, 4, 2), (6, 8, 3), (11, 29, 19), (32, 32, 1)]


def test_candle_emit_delay(spark, data_dir):
    from candlewick.plans.sql_statements import CANDLE_EMIT_DELAY_EXACT
    from tests.compare import mismatch
    tables = f"{data_dir}/odd"
    got = queries.candle_emit_delay(spark, tables)
    assert mismatch(got, tables, CANDLE_EMIT_DELAY_EXACT) is None
    r = got.orderBy(F.col("candles").desc()).first()
    assert r["p50_ms"] <= r["p99_ms"] <= r["max_delay_ms"]


def test_latency_quantiles_lie_near_exact_ranks(spark, tables):
    from candlewick.operators.quality import arrival_lag_ms
    log = dec.decode_wire_records(read_log(spark, f"{tables}/trade_log.parquet"), keep=("timestamp",))
    lags = {}
    for r in dec.complete_trades(log).select("symbol", arrival_lag_ms().alias("lag")).collect():
        lags.setdefault(r["symbol"], []).append(r["lag"])
    for r in queries.ingest_latency_quantiles(spark, tables).collect():
        exact = sorted(lags[r["symbol"]])
        assert r["records"] == len(exact)
        for share, found in ((0.5, r["p50_ms"]), (0.9, r["p90_ms"]), (0.99, r["p99_ms"])):
            below, upto = sum(x < found for x in exact), sum(x <= found for x in exact)
            assert below - 1 <= share * len(exact) <= upto + 1
