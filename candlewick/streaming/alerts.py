"""Price alerts: one each time a symbol's price has moved by some share since its last alert.

Whether a trade raises an alert depends on the alert before it, so each symbol's trades are read in order of arrival. Spark sorts a
micro-batch by symbol and arrival, and a task passes over its rows once, holding one Arrow batch and one symbol's reference. The references
are a table under the checkpoint: a batch that runs again starts from the same ones.
"""

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.decode import complete_trades, conform_storage_types, decode_wire_records
from candlewick.streaming.cleaning import start
from candlewick.streaming.sinks import KeyedTable, overwrite_batch, query_id, read_table

ALERTS = ("symbol string, alert_index bigint, partition int, offset bigint, trade_id bigint, trade_time_ms bigint, "
          "reference_price decimal(20,8), price decimal(20,8)")
REFERENCES = "symbol string, alert_index bigint, trade_time_ms bigint, price decimal(20,8)"
ALERT_COLUMNS = [c.split()[0] for c in ALERTS.split(", ")]
#: Trades of a symbol that are compared with its reference at once.
LOOK_AHEAD = 4096


class Reference:
    """A symbol's last alert (or first trade) and its newest trade time."""

    def __init__(self, symbol: str, alerts: int = 0, newest_ms: int | None = None, price: Decimal | None = None):
        self.symbol, self.alerts, self.newest_ms, self.price = symbol, alerts, newest_ms, price

    def take(self, rows: pa.RecordBatch, share: Decimal) -> list[dict]:
        """Goes on over the symbol's next trades and returns those that raise an alert."""
        times = rows["trade_time_ms"].to_numpy()
        newest = np.maximum.accumulate(times if self.newest_ms is None else np.maximum(times, self.newest_ms))
        rows = rows.take(pa.array(np.flatnonzero(times >= newest)))
        self.newest_ms = int(newest[-1])
        if not len(rows):
            return []
        if self.price is None:
            self.price = rows["price"][0].as_py()
        prices, alerts, at = rows["price"].cast(pa.float64()).to_numpy(), [], 0
        while at < len(prices):
            # Doubles find the trades that may have moved far enough, decimals decide.
            reference = float(self.price)
            far = np.flatnonzero(np.abs(prices[at : at + LOOK_AHEAD] - reference) >= reference * float(share) * (1 - 1e-9))
            hit = next((at + int(i) for i in far if abs(rows["price"][at + int(i)].as_py() - self.price) >= self.price * share), None)
            if hit is None:
                at += LOOK_AHEAD
                continue
            self.alerts += 1
            row = rows.slice(hit, 1).to_pylist()[0]
            alerts.append(row | {"alert_index": self.alerts, "reference_price": self.price})
            self.price, at = row["price"], hit + 1
        return alerts

    def row(self) -> dict:
        return {"symbol": self.symbol, "alert_index": self.alerts, "trade_time_ms": self.newest_ms, "price": self.price}


def scan(share: Decimal):
    """A pass over rows sorted by symbol and arrival, each symbol's reference (without ``offset``) first. Returns alerts and, again
    without ``offset``, the new references."""

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            if not len(batch):
                continue
            found, symbols = [], batch["symbol"].dictionary_encode()
            codes = symbols.indices.to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist(), len(batch)]
            for first, end in zip(bounds, bounds[1:]):
                symbol = batch["symbol"][first].as_py()
                if current is None or current.symbol != symbol:
                    found += [current.row()] if current else []
                    current = Reference(symbol)
                    if batch["offset"][first].as_py() is None:
                        held = batch.slice(first, 1).to_pylist()[0]
                        current = Reference(symbol, held["alert_index"], held["trade_time_ms"], held["price"])
                        first += 1
                if first < end:
                    found += current.take(batch.slice(first, end - first), share)
            yield pa.RecordBatch.from_pylist(found, schema=OUTPUT)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema=OUTPUT)

    return passed


PRICE = pa.decimal128(20, 8)
OUTPUT = pa.schema([("symbol", pa.string()), ("alert_index", pa.int64()), ("partition", pa.int32()), ("offset", pa.int64()), ("trade_id", pa.int64()),
                    ("trade_time_ms", pa.int64()), ("reference_price", PRICE), ("price", PRICE)])


class AlertWriter:
    """Appends each micro-batch's alerts to the alerts table and keeps the references for the next."""

    def __init__(self, alerts_path: str, checkpoint: str, share: Decimal):
        self.alerts_path, self.share = alerts_path, share
        self.references = KeyedTable(f"{checkpoint.rstrip('/')}/references", ["symbol"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, query = batch.sparkSession, query_id(batch)
        state = self.references.tables.before(spark, query, batch_id)
        if state is None:
            return
        held = self.references.tables.load(spark, state.of("rows"), REFERENCES)
        trades = conform_storage_types(complete_trades(decode_wire_records(batch, keep=("partition", "offset", "timestamp"))))
        trades = trades.filter("price > 0").select("symbol", "timestamp", "partition", "offset", "trade_id", "trade_time_ms", "price")
        rows = trades.unionByName(held, allowMissingColumns=True).repartition("symbol")
        arrived = rows.sortWithinPartitions("symbol", F.col("offset").isNotNull(), "timestamp", "partition", "offset")
        passed = arrived.mapInArrow(scan(self.share), ALERTS).persist(StorageLevel.MEMORY_AND_DISK)
        overwrite_batch(passed.filter("offset IS NOT NULL"), self.alerts_path, batch_id, query)
        self.references.upsert(passed.filter("offset IS NULL").select("symbol", "alert_index", "trade_time_ms", "price"), batch_id, query)
        passed.unpersist()


def start_price_alerts(source: DataFrame, alerts_path: str, checkpoint: str, trigger: dict | None = None, share: Decimal = Decimal("0.01")):
    """Start the alert job on a message log that delivers its records in order of arrival. Trades older than one that came before
    them raise no alert, nor do prices of 0 or less."""
    return start(source, AlertWriter(alerts_path, checkpoint, share), checkpoint, trigger, "price_alerts")


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return read_table(spark, alerts_path, ALERTS)
