"""Parquet tables with declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.schemas import (CANDLE_COLUMNS, CANDLE_SCHEMA, FEED_SCHEMA, LOG_SCHEMA, PRICE_BAR_SCHEMA,
                                STORED_TRADE_COLUMNS, STORED_TRADE_SCHEMA)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


#: Session setting with a number of partitions to deal log and feed scans to before
#: parsing. Unset by default; it helps where a whole table is one unsplittable block.
SCAN_PARTITIONS = "candlewick.scan.partitions"


def dealt(df: DataFrame) -> DataFrame:
    """The scan, dealt to the number of partitions that the session asks for, if any."""
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The message log with its fixed record schema."""
    return dealt(spark.read.schema(LOG_SCHEMA).parquet(path))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Raw exchange messages with their declared schema."""
    return dealt(spark.read.schema(FEED_SCHEMA).parquet(path))


def read_trades(spark: SparkSession, path: str) -> DataFrame:
    """The trades table (sink bookkeeping columns, if any, are dropped)."""
    return spark.read.schema(STORED_TRADE_SCHEMA).parquet(path).select(*STORED_TRADE_COLUMNS)


def read_candles(spark: SparkSession, path: str) -> DataFrame:
    """The candles table (sink bookkeeping columns, if any, are dropped)."""
    return spark.read.schema(CANDLE_SCHEMA).parquet(path).select(*CANDLE_COLUMNS)


def ensure_table(spark: SparkSession, path: str, schema) -> None:
    """Create an empty Parquet table at ``path`` if none exists; an existing
    table and its data are left alone."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def append(df: DataFrame, path: str, partition_by=None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ensure_serving_tables(spark: SparkSession, folder: str) -> dict:
    """Create the trades, candles and price-bars tables under ``folder`` if
    they are missing (existing tables are left alone); returns their paths."""
    schemas = {"trades": STORED_TRADE_SCHEMA, "candles": CANDLE_SCHEMA, "price_bars": PRICE_BAR_SCHEMA}
    paths = {}
    for name, schema in schemas.items():
        paths[name] = table_path(folder, name)
        ensure_table(spark, paths[name], schema)
    return paths
