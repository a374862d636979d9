"""Replay-safe micro-batch writes.

Every streaming sink is a Parquet table partitioned by the query that wrote
(``_query``, the id Spark keeps in a stream's checkpoint) and its micro-batch
(``_batch``). A batch overwrites only its own partition, so when Spark runs it
again after a failure, the second attempt replaces the first; a query started
on a new checkpoint counts its batches from 0 again but adds to the table.
Readers drop both columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.sources.parts import PartedTables

BATCH_KEYS = ("_query", "_batch")


def query_id(batch: DataFrame) -> str:
    """Id of the stream that runs this micro-batch; the same after a restart on
    its checkpoint. Outside a stream all batches count as one query's."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def batch_writer(df: DataFrame, batch_id: int, query: str):
    keyed = df.withColumn("_query", F.lit(query)).withColumn("_batch", F.lit(int(batch_id)).cast("bigint"))
    return keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*BATCH_KEYS)


def overwrite_batch(df: DataFrame, path: str, batch_id: int, query: str = "none") -> None:
    batch_writer(df, batch_id, query).parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A streaming sink table as its readers see it. With a ``schema``, one that no batch has written to yet is empty."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    if schema is not None and not location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location):
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).drop(*BATCH_KEYS)


class KeyedTable:
    """A table with one row per key, into which each batch merges its changes.

    ``period`` is computed from the keys, for example the day of a candle: a batch then reads and writes the
    periods that it changes, not the whole table. See ``candlewick.sources.parts`` for batches that
    run again."""

    def __init__(self, path: str, keys: list[str], period: Column | None = None):
        self.tables, self.keys = PartedTables(path), keys
        self.period = F.lit(0).cast("bigint") if period is None else period

    def upsert(self, changes: DataFrame, batch_id: int = 0, query: str | None = None) -> None:
        """Merge changes in, for a batch of a stream or, without ``query``, for any other job."""
        spark, schema = changes.sparkSession, changes.schema
        # Written first: the batch is computed once and its periods are known.
        new = self.tables.write(changes, "changes", self.period)
        state, touched = self.tables.before(spark, query, batch_id), {p.period for p in new}
        if not new or state is None:
            return
        held = self.tables.load(spark, state.of("rows", touched), schema).withColumn("_new", F.lit(0))
        rows = held.unionByName(self.tables.load(spark, new, schema).withColumn("_new", F.lit(1)))
        body = [c for c in changes.columns if c not in self.keys]
        merged = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*body), "_new").alias("row"))
        parts = self.tables.write(merged.select(*self.keys, "row.*").select(*changes.columns), "rows", self.period)
        self.tables.commit(spark, state.without("rows", touched).plus(parts), query, batch_id)

    def read(self, spark: SparkSession, schema: StructType | str | None = None) -> DataFrame:
        parts = self.tables.newest(spark).of("rows")
        if schema is None and parts:
            schema = spark.read.parquet(f"{self.tables.path}/{parts[0].folder}").schema
        return self.tables.load(spark, parts, schema or StructType())
