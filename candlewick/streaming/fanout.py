"""Cleaning and candle streams started together over one log.

Each query has its own checkpoint and sink and reads the log independently;
candles are not derived from the trades table. ``await_all`` returns when
every query has stopped and raises the first failure.
"""

from pyspark.sql import DataFrame, SparkSession

from candlewick.streaming import cleaning
from candlewick.streaming.candles import CandleSpec, start_candle_stream


def start_all(source_factory, trades_path: str, candles_path: str, checkpoint_root: str,
              spec: CandleSpec = CandleSpec(), trigger: dict | None = None, limits: DataFrame | None = None) -> list:
    """Start both jobs; ``source_factory()`` returns a fresh streaming log
    DataFrame for each query; ``limits`` serves the candle job on a backlog."""
    root = checkpoint_root.rstrip("/")
    clean_q = cleaning.start_cleaning(source_factory(), trades_path, root + "/cleaning", trigger)
    candle_q = start_candle_stream(source_factory(), candles_path, root + "/candles", spec,
                                   trigger, limits)
    return [clean_q, candle_q]


def await_all(spark: SparkSession, queries: list) -> None:
    pending = {q.id: q for q in queries}
    while pending:
        spark.streams.awaitAnyTermination()
        for qid, q in list(pending.items()):
            if not q.isActive:
                if q.exception() is not None:
                    raise q.exception()
                del pending[qid]
        spark.streams.resetTerminated()
