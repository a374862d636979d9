"""Where jobs put the tables they write.

Output tables and stream checkpoints live in the shared folder the cluster
names in ``spark.checkpoint.dir``:
every executor can reach it and it survives the loss of any one machine. Each run takes a new sub-folder, so runs never
overwrite each other.
"""

import time
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (SparkContext.setCheckpointDir) to a shared folder "
                           "for job outputs and checkpoints")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/candlewick/{job}/{uuid.uuid4().hex}"


def write_stamp() -> Column:
    """One processing time for all rows of a write, as a timestamp literal
    (built from epoch microseconds, so no time zone is involved)."""
    return F.timestamp_micros(F.lit(time.time_ns() // 1000))


def use_utc(spark: SparkSession) -> SparkSession:
    """Jobs read and render instants in UTC (window bounds, time texts)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
