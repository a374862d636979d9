"""Parquet tables kept in parts, one set of files per time period, and changed in one step.

A change writes the rows of the periods that it touches to new folders. A commit, a single small
file, then lists the folders that make up the tables from now on. Readers follow the newest commit, so they see a
change as a whole or not at all, and a job that breaks off before its commit leaves the tables as they
were. Periods that a change doesn't touch are neither read nor written.

Each batch of a stream commits under its query and number (see ``PartedTables.before``), so a batch that
runs again never repeats rows. One job at a time may change a folder's tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
#: Rows per file that merging aims for.
FILE_ROWS = 1_000_000
#: Commits whose files stay for readers that follow them, and for a batch that runs again.
KEPT_COMMITS = 3

COMMIT = "parts array<struct<name: string, period: long, folder: string, rows: long>>, batches map<string, long>"


@dataclass(frozen=True)
class Part:
    """Files of table ``name`` with rows of one period; ``folder`` is relative to the tables' path."""
    name: str
    period: int
    folder: str
    rows: int


@dataclass(frozen=True)
class Commit:
    number: int = 0
    parts: tuple[Part, ...] = ()
    #: The newest batch of each stream that the tables include.
    batches: dict[str, int] = field(default_factory=dict)

    def of(self, name: str, periods: set[int] | None = None) -> list[Part]:
        return [p for p in self.parts if p.name == name and (periods is None or p.period in periods)]

    def without(self, name: str, periods: set[int]) -> Commit:
        return replace(self, parts=tuple(p for p in self.parts if p.name != name or p.period not in periods))

    def plus(self, parts: list[Part]) -> Commit:
        return replace(self, parts=self.parts + tuple(parts))


def period_of(ms: Column, width_ms: int) -> Column:
    """Number of the epoch-aligned period that holds an epoch-millisecond time."""
    return F.floor(ms / F.lit(width_ms)).cast("bigint")


def rows_by_period(parts: list[Part]) -> dict[int, int]:
    rows = {}
    for part in parts:
        rows[part.period] = rows.get(part.period, 0) + part.rows
    return rows


def mergeable(parts: list[Part], most: int) -> list[Part]:
    """Which parts of one period to merge."""
    parts = sorted(parts, key=lambda p: p.rows)
    if len(parts) <= most or most == 1:
        return parts if len(parts) > most else []
    upto, rows = 2, parts[0].rows + parts[1].rows
    while upto < len(parts) and parts[upto].rows <= rows:
        upto, rows = upto + 1, rows + parts[upto].rows
    return parts[:upto]


class PartedTables:
    """The tables under ``path``. Only folders that this object wrote are ever removed, once no kept commit lists them."""

    def __init__(self, path: str):
        # `written` are folders of parts, `kept` the commits of this object with the folders that each lists.
        self.path, self.written, self.kept = path.rstrip("/"), set(), []

    def _files(self, spark: SparkSession, pattern: str) -> list[str]:
        location = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        found = location.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(location)
        return [status.getPath().toString() for status in found or []]

    def _commits(self, spark: SparkSession) -> Iterator[Commit]:
        """All commits that are left, newest first. A commit's only file appears when it is complete."""
        for path in sorted(self._files(spark, "commits/*/*.parquet"), reverse=True):
            row = spark.read.schema(COMMIT).parquet(path).first()
            yield Commit(int(path.split("/")[-2]), tuple(Part(*p) for p in row["parts"]), row["batches"])

    def newest(self, spark: SparkSession) -> Commit:
        return next(self._commits(spark), Commit())

    def before(self, spark: SparkSession, query: str | None, batch_id: int) -> Commit | None:
        """The commit that a stream's batch builds on: the newest, or the one before if the newest is this batch's
        first attempt, which is then replaced. None if others have built on that attempt, so that it has to stay."""
        commits = self._commits(spark)
        for _ in range(2):
            state = next(commits, Commit())
            if query is None or state.batches.get(query, -1) < batch_id:
                return state
        return None

    def write(self, df: DataFrame, name: str, period: Column, rows: dict[int, int] | None = None) -> list[Part]:
        """Write rows as new parts, which no reader sees before they are committed.

        With the number of ``rows`` in each period, its rows are gathered in files of about ``FILE_ROWS``.
        """
        spark, folder = df.sparkSession, f"parts/{uuid.uuid4().hex}"
        dated = df.withColumn("_period", period)
        if rows is not None:
            files = F.lit(1)
            large = {p: n // FILE_ROWS for p, n in rows.items() if n >= 2 * FILE_ROWS}
            if large:
                files = F.coalesce(F.create_map(*[F.lit(x) for pair in large.items() for x in pair])[F.col("_period")], F.lit(1))
            dated = dated.repartition("_period", F.pmod(F.xxhash64(*df.columns), files))
        dated.write.partitionBy("_period").parquet(f"{self.path}/{folder}")
        self.written.add(folder)
        if not self._files(spark, f"{folder}/_period=*"):
            return []
        counts = spark.read.schema("_period bigint").parquet(f"{self.path}/{folder}").groupBy("_period").count().collect()
        return [Part(name, r["_period"], f"{folder}/_period={r['_period']}", r["count"]) for r in counts]

    def commit(self, spark: SparkSession, state: Commit, query: str | None = None, batch_id: int = 0) -> None:
        """Make ``state`` what readers see."""
        number = max([int(p.split("/")[-1]) for p in self._files(spark, "commits/*")], default=0) + 1
        batches = state.batches | ({query: int(batch_id)} if query is not None else {})
        row = ([(p.name, p.period, p.folder, p.rows) for p in state.parts], batches)
        commit = f"commits/{number:012d}"
        spark.createDataFrame([row], COMMIT).coalesce(1).write.parquet(f"{self.path}/{commit}")
        self.kept.append((commit, {p.folder.rsplit("/", 1)[0] for p in state.parts}))
        while len(self.kept) > KEPT_COMMITS:
            self._remove(spark, self.kept.pop(0)[0])
            for folder in self.written - set().union(*[folders for _, folders in self.kept]):
                self._remove(spark, folder)

    def _remove(self, spark: SparkSession, folder: str) -> None:
        location = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}")
        location.getFileSystem(spark._jsc.hadoopConfiguration()).delete(location, True)
        self.written.discard(folder)

    def load(self, spark: SparkSession, parts: list[Part], schema: StructType | str) -> DataFrame:
        """The rows of some parts."""
        if not parts:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*[f"{self.path}/{p.folder}" for p in parts])

    def read(self, spark: SparkSession, name: str, schema: StructType | str) -> DataFrame:
        return self.load(spark, self.newest(spark).of(name), schema)

    def merge(self, spark: SparkSession, state: Commit, name: str, schema: StructType | str, period: Column, most: int = 1) -> Commit:
        """``state`` with parts of a table written anew as one, for every period that has more than ``most``.

        Except for a ``most`` of 1, parts larger than all smaller ones together are left for later, so a row is
        written again a few times only while its period grows."""
        chosen = [p for n in {p.period for p in state.of(name)} for p in mergeable(state.of(name, {n}), most)]
        if not chosen:
            return state
        merged = self.write(self.load(spark, chosen, schema), name, period, rows_by_period(chosen))
        return replace(state, parts=tuple(p for p in state.parts if p not in chosen)).plus(merged)

    def newest_rows(self, spark: SparkSession, names: list[str], schema: StructType | str, n: int) -> DataFrame:
        """The rows of the newest periods, as many periods as hold ``n`` rows: older ones can't have any of the ``n`` newest."""
        held, chosen = 0, []
        for part in sorted([p for p in self.newest(spark).parts if p.name in names], key=lambda p: -p.period):
            if held >= n and part.period < chosen[-1].period:
                break
            held, chosen = held + part.rows, [*chosen, part]
        return self.load(spark, chosen, schema)
