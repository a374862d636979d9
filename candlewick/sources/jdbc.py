"""Serving tables in a relational database over JDBC, as the dashboard reads
them. Writes are batched inserts (``batchsize`` rows per round trip, at most
``num_partitions`` connections)."""

from pyspark.sql import DataFrame, SparkSession

# Column types for table creation where Spark's defaults do not fit every
# database (some have no unbounded TEXT).
CANDLE_COLUMN_TYPES = "symbol VARCHAR(64)"
TRADE_COLUMN_TYPES = "symbol VARCHAR(64)"


def _options(url: str, table: str, properties: dict | None) -> dict:
    opts = {"url": url, "dbtable": table}
    opts.update(properties or {})
    return opts


def ensure_table(spark: SparkSession, url: str, table: str, schema, properties: dict | None = None,
                 column_types: str | None = None) -> None:
    """Create the table if it is missing; existing data is left alone."""
    writer = spark.createDataFrame([], schema).write.format("jdbc").options(**_options(url, table, properties)).mode("ignore")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


def append(df: DataFrame, url: str, table: str, properties: dict | None = None,
           batchsize: int = 1000, num_partitions: int | None = None) -> None:
    writer = (df.write.format("jdbc").options(**_options(url, table, properties))
              .option("batchsize", str(batchsize)).mode("append"))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.save()


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.format("jdbc").options(**_options(url, table, properties)).load()


def batch_appender(url: str, table: str, properties: dict | None = None, batchsize: int = 1000,
                   num_partitions: int | None = None):
    """A ``foreachBatch`` body that appends each non-empty micro-batch to a JDBC
    table. Plain inserts are at-least-once: a batch replayed after a failure is
    inserted again, which the settling jobs (compaction, de-duplication) undo."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            append(batch, url, table, properties, batchsize, num_partitions)
    return write
