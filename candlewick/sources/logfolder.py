"""A log folder: JSON-lines files of wire records, the file form of the
message log for places without a broker.

Each line is one log record: ``{"recv_id": ..., "value": "<wire JSON>"}``;
``value`` is the wire record exactly as it would be sent to the log. A live producer also
writes ``timestamp_ms``, the time at which the log takes the record to have arrived.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_FOLDER_SCHEMA = T.StructType([
    T.StructField("recv_id", T.LongType()),
    T.StructField("value", T.StringType()),
])

LIVE_LOG_SCHEMA = T.StructType([*LOG_FOLDER_SCHEMA.fields, T.StructField("timestamp_ms", T.LongType())])


def write_log_folder(records: DataFrame, folder: str) -> None:
    """Append wire records (recv_id, value) as JSON-lines files."""
    records.select("recv_id", "value").write.mode("append").json(folder)


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(LOG_FOLDER_SCHEMA).json(folder)


def read_log_folder_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The records of a live producer as a stream with the columns of the message log."""
    lines = spark.readStream.schema(LIVE_LOG_SCHEMA).options(**options).json(folder)
    return lines.select(
        F.lit(0).alias("partition"), F.col("recv_id").alias("offset"), F.timestamp_millis("timestamp_ms").alias("timestamp"),
        F.lit(0).alias("timestampType"), F.lit(None).cast("string").alias("topic"), F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"))
