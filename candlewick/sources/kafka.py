"""The message log on Kafka: subscribe for the jobs, publish for the producer.

The Kafka connector is not bundled with Spark; it must be on the classpath
(``spark.jars.packages=org.apache.spark:spark-sql-kafka-0-10_2.13:<version>``).
Records carry the same columns as ``LOG_SCHEMA``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def subscribe_options(servers: str, topic: str, starting_offsets: str = "latest", **extra) -> dict:
    """Reader options for one topic. A fresh query starts at
    ``starting_offsets``; a restarted one resumes from its checkpoint."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting_offsets}
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_trade_log_stream(spark: SparkSession, servers: str, topic: str,
                          starting_offsets: str = "latest", **extra) -> DataFrame:
    """The trade log as a stream. Kafka options pass through: ``minPartitions``
    splits topic partitions into more Spark tasks when a backlog must be
    parsed in parallel, ``maxOffsetsPerTrigger`` bounds a micro-batch."""
    return spark.readStream.format("kafka").options(**subscribe_options(servers, topic, starting_offsets, **extra)).load()


def read_trade_log(spark: SparkSession, servers: str, topic: str,
                   starting_offsets: str = "earliest", ending_offsets: str = "latest") -> DataFrame:
    """A bounded batch read of the trade log."""
    opts = subscribe_options(servers, topic, starting_offsets)
    opts["endingOffsets"] = ending_offsets
    return spark.read.format("kafka").options(**opts).load()


def publish_options(servers: str, topic: str) -> dict:
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def publish_trades(records: DataFrame, servers: str, topic: str) -> None:
    """Publish one unkeyed record per wire record (column ``value``)."""
    records.select(F.col("value").cast("binary").alias("value")).write.format("kafka").options(
        **publish_options(servers, topic)).save()
