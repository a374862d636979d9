import json
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from candlewick.plans import streams
from candlewick.operators import decode as dec
from candlewick.schemas import LOG_SCHEMA
from candlewick.streaming import cleaning
from candlewick.sources.tables import read_log
from candlewick.streaming.sinks import KeyedTable, read_table
from tests.helpers import B, log_rows, wire

DRAIN = {"availableNow": True}

# Watermark scenario, one list per arrival slice: (trade_id, symbol, ms after B, price), quantity 1.
SLICES = [
    [(2, "A", 2000, 12), (1, "A", 1000, 10), (3, "A", 6000, 20)],
    [(4, "A", 15000, 30)],
    [(5, "A", 3000, 8)],
    [(6, "A", 4000, 99), (7, "A", 5000, 19)],
    [(8, "B", 27000, 50)],
    [(9, "A", 1500, 77), (10, "A", 16000, 31), (11, "A", 60000, 40)],
]
# A trade is judged by the watermark of the slice before its own: trade 5 still
# counts in the slice that closes its window, trades 6 and 9 are late.
EXPECTED = {(0, "A", 10, 12, 8, 8, 3, 3), (5000, "A", 19, 20, 19, 20, 2, 2),
            (15000, "A", 30, 31, 30, 31, 2, 2), (25000, "B", 50, 50, 50, 50, 1, 1)}
ARRIVAL0 = B + 1_000_000


def slice_frame(spark, k, offset0):
    payloads = [wire(t, s, float(p), 1.0, B + ms) for t, s, ms, p in SLICES[k]]
    return spark.createDataFrame(log_rows(payloads, [ARRIVAL0 + 5000 * k + i for i in range(len(payloads))],
                                          first_offset=offset0), LOG_SCHEMA)


def drop_files(spark, src, ks):
    for k in ks:
        slice_frame(spark, k, 100 * k).coalesce(1).write.mode("append").parquet(src)


def candle_set(df):
    return {(int(r["window_start"].timestamp() * 1000) - B, r["symbol"], int(r["open_price"]), int(r["high_price"]),
             int(r["low_price"]), int(r["close_price"]), int(r["total_volume"]), r["trade_count"]) for r in df.collect()}


def test_streams_of_an_empty_log_have_no_rows(spark, scratch):
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(scratch + "/trade_log.parquet")
    for job in (streams.stream_candles_5s, streams.stream_kline_upsert, streams.stream_average_price_bars, streams.stream_clean_trades,
                streams.stream_dedup_trades, streams.stream_late_trades, streams.stream_fan_out, streams.stream_latest_quote):
        assert job(spark, scratch).count() == 0, job.__name__
    assert [r["outcome"] for r in streams.stream_batch_report(spark, scratch).collect()] == ["no data"]


def test_keyed_table_has_one_row_per_key_after_each_batch(spark, scratch):
    table = KeyedTable(scratch + "/t", ["k"])
    for batch, rows in enumerate([[(1, "a"), (2, "b")], [(2, "c")], [(3, "d")], [(3, "e")]]):
        table.upsert(spark.createDataFrame(rows, "k int, v string"), batch, "q")
    table.upsert(spark.createDataFrame([(3, "f")], "k int, v string"), 3, "q")
    assert sorted(map(tuple, table.read(spark).collect())) == [(1, "a"), (2, "c"), (3, "f")]
    assert sorted(map(tuple, KeyedTable(scratch + "/t", ["k"]).read(spark).collect())) == [(1, "a"), (2, "c"), (3, "f")]


def test_cleaning_stream_equals_batch_cleaning(spark, scratch, data_dir):
    src = f"{data_dir}/sf0.001/trade_log.parquet*"
    cleaning.start_cleaning(streams.log_stream(spark, src), scratch + "/trades", scratch + "/ck", DRAIN).awaitTermination()
    stored = read_table(spark, scratch + "/trades").drop("processed_at")
    batch = dec.clean_rows(dec.decode_wire_records(read_log(spark, f"{data_dir}/sf0.001/trade_log.parquet"))).drop(
        "processed_at")
    assert stored.exceptAll(batch).count() == 0 and batch.exceptAll(stored).count() == 0


# A direct, single-process reading of the streaming rule over a small log.

def _int64(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _dec(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    d = Decimal(repr(x)).quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 12 else "overflow"


def brute_force_stream(path, delay_ms=10000, width=5000):
    t = pq.read_table(path).to_pylist()
    slices = defaultdict(list)
    for r in t:
        ms = int(r["timestamp"].timestamp() * 1000)
        fields = {}
        try:
            obj = json.loads(r["value"].decode("utf-8", "replace")) if r["value"] is not None else None
        except ValueError:
            obj = None
        obj = obj if isinstance(obj, dict) else {}
        fields = dict(tid=_int64(obj.get("trade_id")), sym=obj.get("symbol") if isinstance(obj.get("symbol"), str) else None,
                      price=_num(obj.get("price")), qty=_num(obj.get("quantity")), ttm=_int64(obj.get("trade_time_ms")))
        ok = all(fields[k] is not None for k in fields) and 946684800000 <= fields["ttm"] < 4102444800000
        slices[ms // 5000].append((ok, fields, (r["partition"], r["offset"])))
    prior = closed = None
    kept = defaultdict(list)
    late = set()
    for s in sorted(slices):
        wmark = closed - delay_ms if closed is not None else None
        closed = prior
        for ok, f, rid in slices[s]:
            if not ok:
                continue
            p, q = _dec(f["price"]), _dec(f["qty"])
            if p == "overflow" or q == "overflow":
                continue
            ws = f["ttm"] - f["ttm"] % width
            if wmark is not None and ws + width <= wmark:
                late.add(rid)
            else:
                kept[(f["sym"], ws)].append((f["ttm"], f["tid"], p, q))
        top = max((f["ttm"] for ok, f, _ in slices[s] if ok), default=None)
        prior = top if prior is None else (prior if top is None else max(prior, top))
    final = prior - delay_ms
    out = {}
    for (sym, ws), rows in kept.items():
        if ws + width > final:
            continue
        key = lambda x: (x[0], x[1], x[2] is not None, x[2] if x[2] is not None else 0)
        rows.sort(key=key)
        prices = [x[2] for x in rows if x[2] is not None]
        vols = [x[3] for x in rows if x[3] is not None]
        out[(sym, ws)] = (rows[0][2], max(prices) if prices else None, min(prices) if prices else None,
                          rows[-1][2], sum(vols) if vols else None, len(rows))
    return out, late


def test_first_copy_stream_across_batches_and_restart(spark, scratch):
    src = scratch + "/src"

    def drop(payloads, arrivals, first_offset):
        spark.createDataFrame(log_rows(payloads, arrivals, first_offset=first_offset), LOG_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(src)

    def run():
        cleaning.start_first_copy_cleaning(streams.log_stream(spark, src, 1), scratch + "/trades", scratch + "/ck",
                                           DRAIN).awaitTermination()

    drop([wire(1, "A", 10.0, 1.0, B), wire(1, "A", 11.0, 1.0, B)], [B + 100, B + 200], 0)
    run()
    drop([wire(1, "A", 12.0, 1.0, B), wire(2, "A", 20.0, 1.0, B + 10)], [B + 300, B + 400], 10)
    run()
    rows = sorted((r["trade_id"], float(r["price"])) for r in read_table(spark, scratch + "/trades").collect())
    assert rows == [(1, 10.0), (2, 20.0)]


def test_latest_quote_stream_across_batches(spark, scratch):
    src = scratch + "/src"
    for k, payloads in enumerate([[wire(5, "A", 10.0, 1.0, B + 100), wire(1, "B", 1.0, 1.0, B)],
                                  [wire(4, "A", 9.0, 1.0, B + 50), wire(2, "B", 2.0, 1.0, B + 1)]]):
        spark.createDataFrame(log_rows(payloads, [B + 1000 * (k + 1)] * 2, first_offset=10 * k), LOG_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(src)
    cleaning.start_latest_quotes(streams.log_stream(spark, src, 1), scratch + "/q", scratch + "/ck",
                                 DRAIN).awaitTermination()
    got = sorted((r["symbol"], r["trade_id"], float(r["price"])) for r in
                 cleaning.quote_table(scratch + "/q").read(spark).collect())
    assert got == [("A", 5, 10.0), ("B", 2, 2.0)]


def test_a_cleaning_batch_that_runs_again_is_replaced(spark, scratch, data_dir):
    batch = read_log(spark, f"{data_dir}/sf0.001/trade_log.parquet")
    writer = cleaning.CleaningBatchWriter(scratch + "/trades", scratch + "/ck")
    writer(batch.limit(5), 0)
    writer(batch, 0)
    expected = dec.clean_rows(dec.decode_wire_records(batch)).drop("processed_at")
    stored = read_table(spark, scratch + "/trades").drop("processed_at")
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
