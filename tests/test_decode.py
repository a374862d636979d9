import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from candlewick.operators import decode as dec
from candlewick.schemas import TRADE_FIELDS
from tests.helpers import B, log_df, wire

BASE = wire(1, "A", 100.5, 0.25, B + 1000, B + 1005)


def decoded_rows(spark, payloads):
    df = dec.decode_wire_records(log_df(spark, payloads))
    return {r["offset"]: r for r in df.collect()}


def test_decode_keeps_every_record_and_parses_fields(spark):
    payloads = [
        BASE,
        b'{"trade_id": 1, "symbol": "A", "price": 100.5, "quantity": 0.25, "event_time_ms": 1704067201005, "trade_time_ms": 1704067201000, "x": 1}',
        b'{"trade_id": 1, "symbol": "A", "price": "100.5", "quantity": 0.25, "event_time_ms": 1, "trade_time_ms": 1704067201000}',
        b'{"trade_id": 1, "symbol": "A", "pri',
        b"",
        None,
        b"\xff\xfe",
        b'{"trade_id": 1, "symbol": "A\xffB", "price": 1.0, "quantity": 1.0, "event_time_ms": 1704067201005, "trade_time_ms": 1704067201000}',
        b'{"trade_id": 1, "symbol": "A", "price": NaN, "quantity": 1.0, "event_time_ms": 1704067201005, "trade_time_ms": 1704067201000}',
        b'{"trade_id": 1.5, "symbol": "A", "price": 1e-05, "quantity": 2, "event_time_ms": 99999999999999999999, "trade_time_ms": 1704067201000}',
        b'{"trade_id": 2, "symbol": 5, "price": "NaN", "quantity": true, "event_time_ms": 1704067201005, "trade_time_ms": "1704067201000"}',
    ]
    rows = decoded_rows(spark, payloads)
    assert len(rows) == len(payloads)
    assert rows[100]["price"] == 100.5 and rows[100]["trade_id"] == 1
    assert rows[101]["symbol"] == "A"                      # extra key ignored
    assert rows[102]["price"] is None and rows[102]["trade_id"] == 1  # quoted number is null, rest kept
    for off in (103, 104, 105, 106):                        # truncated, empty, null, FF FE
        assert all(rows[off][c] is None for c in ("trade_id", "symbol", "price", "quantity"))
    assert rows[107]["symbol"] is not None and rows[107]["symbol"].startswith("A")  # invalid byte kept
    assert math.isnan(rows[108]["price"])
    assert rows[109]["trade_id"] is None and rows[109]["event_time_ms"] is None and rows[109]["price"] == 1e-05
    # another JSON type (a number as symbol, a quoted NaN, a boolean, a quoted time) is null
    assert [rows[110][c] for c in ("trade_id", "symbol", "price", "quantity", "event_time_ms", "trade_time_ms")] == [
        2, None, None, None, 1704067201005, None]


def test_complete_and_aggregatable_filters(spark):
    payloads = [
        BASE,
        b'{"trade_id": 1, "symbol": "A", "price": 100.5, "quantity": 0.25, "trade_time_ms": 1704067201000}',
        b'{"trade_id": 1, "symbol": "A", "price": 100.5, "quantity": 0.25, "event_time_ms": null, "trade_time_ms": 1704067201000}',
        b'{"trade_id": 1, "symbol": null, "price": 100.5, "quantity": 0.25, "event_time_ms": 1, "trade_time_ms": 1704067201000}',
        wire(2, "", -1.0, 0.0, B + 1000),                   # empty symbol, negative price, zero quantity pass
        wire(3, "A", 1.0, 1.0, (B + 1000) * 1000),          # microseconds: implausible
        wire(4, "A", 1.0, 1.0, B + 1000, 5),                # implausible event time
    ]
    df = dec.decode_wire_records(log_df(spark, payloads, arrival_ms=[B] * len(payloads)))
    complete = {r["offset"] for r in dec.complete_trades(df).collect()}
    aggregatable = {r["offset"] for r in dec.aggregatable_trades(df).collect()}
    assert complete == {100, 104}
    assert aggregatable == {100, 101, 102, 104, 106}
    assert complete <= aggregatable


def test_conform_rounds_half_away_from_zero_and_sets_aside_overflow(spark):
    payloads = [wire(1, "A", 0.000000005, 1.0, B), wire(2, "A", 0.000000004, 1.0, B),
                wire(3, "A", 1e12, 1.0, B), wire(4, "A", -0.000000005, 1.0, B),
                b'{"trade_id": 5, "symbol": "A", "price": NaN, "quantity": 1.0, "event_time_ms": 1704067200005, "trade_time_ms": 1704067200000}']
    trades = dec.complete_trades(dec.decode_wire_records(log_df(spark, payloads)))
    out = {r["offset"]: r["price"] for r in dec.conform_storage_types(trades).collect()}
    assert out[100] == Decimal("0.00000001")
    assert out[101] == Decimal("0")
    assert 102 not in out
    assert out[103] == Decimal("-0.00000001")
    assert out[104] is None                                  # NaN stored as null, record kept
    assert [r["offset"] for r in dec.unstorable_trades(trades).collect()] == [102]


def test_timestamps_are_exact_instants(spark):
    trades = dec.complete_trades(dec.decode_wire_records(log_df(spark, [wire(1, "A", 1.0, 1.0, B + 15, B + 999)])))
    r = dec.trade_timestamps(trades).select(F.unix_micros("trade_time").alias("t"),
                                            F.unix_micros("event_time").alias("e")).first()
    assert r["t"] == (B + 15) * 1000 and r["e"] == (B + 999) * 1000


def test_wire_round_trip_is_lossless(spark):
    payloads = [wire(1, " a龍\t", 1.2e-05, 7.0, B), wire(2, "B", 123456789.12345678, 0.1, B),
                b'{"trade_id": 3, "symbol": "C", "price": NaN, "quantity": 1.0, "event_time_ms": 1704067200005, "trade_time_ms": 1704067200000}']
    trades = dec.complete_trades(dec.decode_wire_records(log_df(spark, payloads)))
    back = dec.decode_wire_records(dec.encode_trades(trades))
    left = {r["offset"]: r for r in trades.collect()}
    for r in back.collect():
        a = left[r["offset"]]
        for c in ("trade_id", "symbol", "quantity", "event_time_ms", "trade_time_ms"):
            assert r[c] == a[c]
        assert (math.isnan(r["price"]) and math.isnan(a["price"])) or r["price"] == a["price"]
    text = dec.encode_trades(trades).filter("offset = 102").first()["value"].decode()
    assert '"price":NaN' in text


def test_quarantine_reasons_cover_every_rejected_record(spark):
    payloads = [BASE, None, b'{"trade_id": 1}', wire(3, "A", 1.0, 1.0, B + 1000, 5), b"{"]
    log = log_df(spark, payloads, arrival_ms=[B] * 5)
    q = {r["offset"]: r["reason"] for r in dec.quarantine_records(log).collect()}
    assert q == {101: "unreadable", 102: "incomplete", 103: "bad_time", 104: "unreadable"}


def test_decode_parses_the_payload_once(spark, data_dir):
    from candlewick.sources.tables import read_log
    log = read_log(spark, f"{data_dir}/sf0.001/trade_log.parquet")
    plan = dec.complete_trades(dec.decode_wire_records(log))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("StructField(trade_id") == 1


# Made-up payloads that are not exactly one JSON object.
MALFORMED = ["{}garbage", "{}{}", "{}]", "{}] hello", "{},{}", "[{}]", "{},{\"seal\":1}]"]


@pytest.mark.parametrize("pattern", MALFORMED)
def test_text_beyond_one_json_object_is_unreadable(spark, pattern):
    good = wire(1, "A", 10.0, 1.0, B).decode()
    rows = dec.decode_wire_records(log_df(spark, [pattern.replace("{}", good).encode()], [B])).collect()
    assert all(rows[0][c] is None for c in TRADE_FIELDS)


def test_single_quotes_and_a_bare_nan_symbol_are_refused(spark):
    quoted = wire(1, "A", 10.0, 1.0, B).decode().replace('"', "'")
    bare = wire(1, "A", 10.0, 1.0, B).decode().replace('"A"', "NaN")
    first, second = dec.decode_wire_records(log_df(spark, [quoted.encode(), bare.encode()], [B, B])).orderBy("offset").collect()
    assert first["trade_id"] is None and second["symbol"] is None
