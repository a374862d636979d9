"""Connector options (no broker or database is reachable from the tests)."""

from candlewick.sources import jdbc, kafka
from candlewick.sources.logfolder import read_log_folder, write_log_folder


def test_kafka_subscribe_and_publish_options():
    opts = kafka.subscribe_options("b1:9092,b2:9092", "exch.spot.trades.v2", "earliest", maxOffsetsPerTrigger=1000)
    assert opts == {"kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "exch.spot.trades.v2",
                    "startingOffsets": "earliest", "maxOffsetsPerTrigger": "1000"}
    assert kafka.publish_options("b1:9092", "t") == {"kafka.bootstrap.servers": "b1:9092", "topic": "t"}


def test_jdbc_options_carry_table_and_properties():
    opts = jdbc._options("jdbc:postgresql://db/market", "candles_5s", {"user": "u", "driver": "org.postgresql.Driver"})
    assert opts == {"url": "jdbc:postgresql://db/market", "dbtable": "candles_5s", "user": "u",
                    "driver": "org.postgresql.Driver"}


def test_log_folder_round_trip(spark, scratch):
    rows = spark.createDataFrame([(1, '{"trade_id":1}'), (2, '{"trade_id":2,"symbol":"\\u9f8d"}')], "recv_id bigint, value string")
    write_log_folder(rows, scratch + "/log")
    back = read_log_folder(spark, scratch + "/log")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rows.collect())


def test_serving_tables_bootstrap_keeps_data(spark, scratch):
    from candlewick.schemas import CANDLE_SCHEMA, PRICE_BAR_SCHEMA, STORED_TRADE_SCHEMA
    from candlewick.sources.tables import append, ensure_serving_tables, read_trades
    from tests.helpers import B
    from datetime import datetime, timezone
    from decimal import Decimal
    paths = ensure_serving_tables(spark, scratch)
    assert spark.read.parquet(paths["candles"]).schema == CANDLE_SCHEMA
    assert spark.read.parquet(paths["price_bars"]).schema == PRICE_BAR_SCHEMA
    t = datetime.fromtimestamp(B / 1000, tz=timezone.utc)
    rows = [(i, "A", Decimal(1), Decimal(1), B, B, t, t, t) for i in range(7)]
    append(spark.createDataFrame(rows, STORED_TRADE_SCHEMA), paths["trades"])
    ensure_serving_tables(spark, scratch)
    assert read_trades(spark, paths["trades"]).count() == 7
