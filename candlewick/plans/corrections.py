"""Correcting candles that the live stream emitted before all their trades had arrived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.timecols import bucket_start_ms
from candlewick.operators.candles import OHLCV_COLUMNS, candle_input, candles
from candlewick.operators.settle import CANDLE_KEY
from candlewick.plans.work import write_stamp
from candlewick.schemas import CANDLE_COLUMNS, CANDLE_SCHEMA, STORAGE_DECIMAL
from candlewick.streaming.sinks import KeyedTable

PRICES = [c for c in OHLCV_COLUMNS if c.endswith("_price")]


def correct_candles(spark: SparkSession, log: DataFrame, late: DataFrame, table: KeyedTable, report_path: str, interval_s: int = 5) -> DataFrame:
    """Rebuild from the log every candle that misses ``late`` trades, put it in ``table`` and report the change.

    Only trades of these windows are aggregated. Candles that are right already, as after an earlier run, are not
    written again. The report is kept at ``report_path``: the corrected candle, the trades that the stored one had
    and those it lacked, and whether any price changed.
    """
    start = F.timestamp_millis(bucket_start_ms(F.col("trade_time_ms"), interval_s * 1000)).alias("window_start")
    windows = late.groupBy("symbol", start).agg(F.count(F.lit(1)).alias("late_trades"))
    trades = candle_input(log).select("*", start).join(windows.select(*CANDLE_KEY), CANDLE_KEY, "left_semi")
    stored = table.read(spark, CANDLE_SCHEMA).select(*CANDLE_KEY, F.struct(*OHLCV_COLUMNS).alias("stored"))
    same = F.lit(True)
    for price in PRICES:
        same = same & F.col(price).eqNullSafe(F.col(f"stored.{price}"))
    rebuilt = candles(trades, interval_s).join(windows, CANDLE_KEY).join(stored, CANDLE_KEY, "left")
    rebuilt.select(
        "window_start", "window_end", "symbol", *PRICES, F.col("total_volume").cast("decimal(30,8)").alias("total_volume"), "trade_count",
        F.coalesce("stored.trade_count", F.lit(0)).alias("kept_trades"), "late_trades",
        (F.col("stored").isNull() | ~same).alias("prices_changed")).write.parquet(report_path)
    report = spark.read.parquet(report_path)
    wrong = report.filter("kept_trades != trade_count").withColumns(
        {"total_volume": F.col("total_volume").try_cast(STORAGE_DECIMAL), "processed_at": write_stamp()})
    table.upsert(wrong.select(*CANDLE_COLUMNS))
    return report
