"""Moving old trades from the serving table to an archive.

The trades sink only appends, so its table grows for good and every dashboard query reads more. ``TradeArchive``
keeps the newest hour in the serving table and the hours before it in the archive, each trade once. Both
tables change in one commit: a run that breaks off leaves every trade where it was.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators.serving import latest_trades
from candlewick.operators.settle import counted_trades
from candlewick.schemas import STORED_TRADE_COLUMNS, STORED_TRADE_SCHEMA
from candlewick.sources.parts import HOUR_MS, PartedTables, period_of, rows_by_period

#: Parts of the serving table (as appended, and as the last move left them) and of the archive.
NEW, SERVING, ARCHIVE = "new", "serving", "archive"
#: Files also hold how many stored rows of its trade a row stands for.
FILE_SCHEMA = T.StructType([*STORED_TRADE_SCHEMA.fields, T.StructField("copies", T.LongType())])


class TradeArchive:
    """The serving table of trades and its archive, both under ``path`` and split by hour of trade time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.tables, self.hour = spark, PartedTables(path), period_of(F.col("trade_time_ms"), HOUR_MS)

    def append(self, trades: DataFrame) -> None:
        """Add stored trades, repeated ones included, to the serving table."""
        parts = self.tables.write(trades.select(*STORED_TRADE_COLUMNS, F.lit(1).cast("long").alias("copies")), NEW, self.hour)
        self.tables.commit(self.spark, self.tables.newest(self.spark).plus(parts))

    def read(self, *names: str) -> DataFrame:
        """Rows of the named parts, ``copies`` included."""
        state = self.tables.newest(self.spark)
        return self.tables.load(self.spark, [p for name in names for p in state.of(name)], FILE_SCHEMA)

    def move(self) -> None:
        """Settle the serving table to one row per trade and archive all hours but the newest.

        Without new trades there is nothing to move. A copy that comes after its trade was archived joins the archived row;
        copies of a trade are taken to agree on the hour. Archived hours without new trades are left alone.
        """
        state = self.tables.newest(self.spark)
        new, hours = state.of(NEW), {p.period for p in state.of(NEW)}
        if not new:
            return
        held = new + state.of(SERVING) + state.of(ARCHIVE, hours)
        settled = counted_trades(self.tables.load(self.spark, held, FILE_SCHEMA), F.col("copies"))
        parts = self.tables.write(settled, ARCHIVE, self.hour, rows_by_period(held))
        newest = max(p.period for p in parts + state.of(ARCHIVE))
        parts = [replace(p, name=SERVING) if p.period == newest else p for p in parts]
        for name in (NEW, SERVING):
            state = state.without(name, {p.period for p in state.of(name)})
        self.tables.commit(self.spark, state.without(ARCHIVE, hours).plus(parts))

    def latest(self, n: int = 50) -> DataFrame:
        """The ``n`` newest trades of both tables, read from the newest hours alone."""
        return latest_trades(self.tables.newest_rows(self.spark, [NEW, SERVING, ARCHIVE], STORED_TRADE_SCHEMA, n), n)

    def report(self) -> DataFrame:
        """What every archived hour holds, and how many repeated rows settling removed from it."""
        return self.read(ARCHIVE).groupBy(F.timestamp_millis(self.hour * HOUR_MS).alias("hour_start")).agg(
            F.count(F.lit(1)).alias("trades"), F.count_distinct("symbol").alias("symbols"), F.min("trade_time_ms").alias("first_trade_ms"),
            F.max("trade_time_ms").alias("last_trade_ms"), (F.sum("copies") - F.count(F.lit(1))).alias("copies_removed"))
