"""Each job with a SQL statement of its result, run on DuckDB over the same tables."""

import pytest

from candlewick.plans import queries, streams
from tests.compare import mismatch


@pytest.mark.parametrize("job, statement", [
    ("stream_candles_5s", "STREAM_CANDLES_5S_MEASURES"),
    ("stream_candles_1m", "STREAM_CANDLES_1M_MEASURES"),
    ("stream_candles_sliding", "STREAM_CANDLES_SLIDING_MEASURES"),
    ("stream_kline_upsert", "STREAM_KLINE_UPSERT_MEASURES"),
    ("stream_average_price_bars", "STREAM_AVERAGE_PRICE_BARS_MEASURES"),
])
def test_streamed_candles_match_the_rule(spark, data_dir, job, statement):
    from candlewick.plans import sql_statements
    tables = f"{data_dir}/sf0.01"
    result = getattr(streams, job)(spark, tables)
    assert mismatch(result, tables, getattr(sql_statements, statement)) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kline_upsert_matches_its_statement(spark, data_dir, folder):
    from candlewick.plans.sql_statements import KLINE_UPSERT_MEASURES
    tables = f"{data_dir}/{folder}"
    assert mismatch(queries.kline_upsert(spark, tables), tables, KLINE_UPSERT_MEASURES) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trade_store_merge_matches_its_statement(spark, data_dir, folder):
    from candlewick.plans.sql_statements import TRADE_STORE_MERGE_MEASURES
    tables = f"{data_dir}/{folder}"
    assert mismatch(queries.trade_store_merge(spark, tables), tables, TRADE_STORE_MERGE_MEASURES) is None
