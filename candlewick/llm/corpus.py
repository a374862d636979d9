"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.plans.work import run_folder
from candlewick.sources.tables import table_path

#: Folders written within each open block of `passing_tables`, innermost last.
BLOCKS: ContextVar[tuple[list[str], ...]] = ContextVar("passing_tables", default=())


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table `name` of a corpus folder."""
    return spark.read.parquet(table_path(folder, name))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that `saved` writes within this block once it ends, so that they don't add up."""
    folders: list[str] = []
    outer = BLOCKS.set((*BLOCKS.get(), folders))
    try:
        yield
    finally:
        BLOCKS.reset(outer)
        for folder in folders:
            location = spark._jvm.org.apache.hadoop.fs.Path(folder)
            location.getFileSystem(spark._jsc.hadoopConfiguration()).delete(location, True)


def saved(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write `df` under the shared checkpoint folder and read it back.

    Cuts the lineage: later steps start from files that outlive any executor. With `keep`, the table
    outlives the innermost block of `passing_tables`.
    """
    path = run_folder(df.sparkSession, name)
    blocks = BLOCKS.get()[:-1] if keep else BLOCKS.get()
    if blocks:
        blocks[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_file_order(df: DataFrame) -> DataFrame:
    """Rows read from one folder of Parquet part files, in partitions that follow the files and their rows.

    A plain scan takes large files first and puts small ones together. Part numbers have five digits or
    more, so a longer name is a later part.
    """
    path = F.col("_metadata.file_path")
    placed = df.select(F.struct(*df.columns).alias("row"), F.length(path).alias("digits"), path.alias("path"), F.col("_metadata.row_index").alias("nth"))
    order = ["digits", "path", "nth"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")
