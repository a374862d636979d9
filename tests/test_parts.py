"""Tables in parts: changes in one step, replays, merging, the trade archive and what they leave unread."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from candlewick.operators.settle import dedup_trades
from candlewick.plans import archive as arc
from candlewick.plans import streams
from candlewick.schemas import LOG_SCHEMA, STORED_TRADE_SCHEMA
from candlewick.sources import parts
from candlewick.sources.parts import HOUR_MS, Part, PartedTables, mergeable, period_of
from candlewick.sources.tables import read_trades
from candlewick.streaming import cleaning
from candlewick.streaming.sinks import KeyedTable
from tests.helpers import B, log_rows, wire

ROW = "at bigint, v string"


def contents(df):
    return Counter(map(tuple, df.collect()))


def test_a_keyed_table_writes_only_the_periods_that_change(spark, scratch):
    table = KeyedTable(scratch + "/t", ["at"], period_of(F.col("at"), 10))
    table.upsert(spark.createDataFrame([(k, "a") for k in range(100)], ROW), 0, "q")
    before = table.tables.newest(spark)
    table.upsert(spark.createDataFrame([(15, "b"), (101, "c")], ROW), 1, "q")
    after = table.tables.newest(spark)
    assert {p.period for p in set(after.parts) - set(before.parts)} == {1, 10}
    assert set(before.parts) - set(after.parts) == set(before.of("rows", {1}))
    assert contents(table.read(spark)) == Counter([(k, "b" if k == 15 else "a") for k in range(100)] + [(101, "c")])


def test_a_batch_that_runs_again_keeps_what_others_built_on_it(spark, scratch):
    table = KeyedTable(scratch + "/t", ["at"])
    table.upsert(spark.createDataFrame([(1, "a")], ROW), 0, "q")
    table.upsert(spark.createDataFrame([(1, "corrected")], ROW))
    table.upsert(spark.createDataFrame([(1, "a")], ROW), 0, "q")
    assert contents(table.read(spark)) == Counter([(1, "corrected")])


def test_few_parts_are_merged_at_a_time():
    parts = [Part("t", 0, str(n), n) for n in (100, 1, 1, 2, 5)]
    assert [p.rows for p in mergeable(parts, 3)] == [1, 1, 2]
    assert [p.rows for p in mergeable(parts, 1)] == [1, 1, 2, 5, 100]
    assert mergeable(parts, 5) == mergeable(parts[:1], 1) == []


@pytest.fixture(scope="module")
def trades(spark, data_dir):
    return read_trades(spark, f"{data_dir}/odd/trade_store.parquet")


def test_archiving_moves_each_trade_once_and_then_nothing(spark, scratch, trades):
    archive = arc.TradeArchive(spark, scratch + "/a")
    archive.append(trades)
    archive.move()
    serving, archived = archive.read(arc.NEW, arc.SERVING), archive.read(arc.ARCHIVE)
    assert contents(serving.unionByName(archived).drop("copies")) == contents(dedup_trades(trades))
    hour = F.floor(F.col("trade_time_ms") / HOUR_MS)
    assert serving.select(hour).distinct().count() == 1 and serving.agg(F.min(hour)).first()[0] > archived.agg(F.max(hour)).first()[0]
    state = archive.tables.newest(spark)
    archive.move()
    assert archive.tables.newest(spark) == state
    # A late copy of an archived trade and a trade of a new hour.
    late = archived.drop("copies").orderBy("trade_id").limit(1).withColumn("processed_at", F.timestamp_millis(F.lit(4 * 10**12)))
    new = late.withColumns({"trade_id": F.lit(-1).cast("bigint"), "trade_time_ms": F.col("trade_time_ms") + 48 * HOUR_MS})
    archive.append(late.unionByName(new))
    archive.move()
    assert [r["trade_id"] for r in archive.read(arc.SERVING).collect()] == [-1]
    assert contents(archive.read(arc.ARCHIVE).drop("copies")) == contents(dedup_trades(trades))
    assert archive.report().agg(F.sum("copies_removed")).first()[0] == trades.count() - dedup_trades(trades).count() + 1


def test_a_move_that_breaks_off_changes_nothing(spark, scratch, trades, monkeypatch):
    archive = arc.TradeArchive(spark, scratch + "/a")
    archive.append(trades)
    with monkeypatch.context() as patched:
        patched.setattr(PartedTables, "commit", lambda *_: (_ for _ in ()).throw(RuntimeError("lost")))
        with pytest.raises(RuntimeError):
            archive.move()
    assert contents(archive.read(arc.NEW).drop("copies")) == contents(trades) and archive.read(arc.ARCHIVE).count() == 0
    archive.move()
    assert archive.read(arc.SERVING, arc.ARCHIVE).count() == dedup_trades(trades).count()


def test_the_newest_trades_are_read_from_the_newest_hours(spark, scratch, trades):
    archive = arc.TradeArchive(spark, scratch + "/a")
    archive.append(trades)
    archive.move()
    newest = max(p.period for p in archive.tables.newest(spark).parts)
    assert {f.split("_period=")[1].split("/")[0] for f in archive.latest(10).inputFiles()} == {str(newest)}
    assert archive.latest(100_000).count() == dedup_trades(trades).count()


def test_no_trades_at_all(spark, scratch):
    archive = arc.TradeArchive(spark, scratch + "/a")
    archive.append(spark.createDataFrame([], STORED_TRADE_SCHEMA))
    archive.move()
    assert archive.report().count() == archive.latest().count() == 0


def test_a_merged_stream_table_stays_small_and_whole(spark, scratch):
    for k in range(7):
        payloads = [wire(10 * k + i, "A", 1.0, 1.0, B + i * HOUR_MS) for i in range(2)]
        spark.createDataFrame(log_rows(payloads, [B + k] * 2, first_offset=10 * k), LOG_SCHEMA).coalesce(1).write.mode("append").parquet(scratch + "/src")
    cleaning.start_merging_cleaning(streams.log_stream(spark, scratch + "/src", 1), scratch + "/t", scratch + "/ck",
                                    {"availableNow": True}, most_parts=3).awaitTermination()
    ids = {10 * k + i for k in range(7) for i in range(2)}

    def stored():
        return sorted(r["trade_id"] for r in PartedTables(scratch + "/t").read(spark, cleaning.TRADES, STORED_TRADE_SCHEMA).collect())

    assert stored() == sorted(ids) and all(r["files"] <= 3 for r in cleaning.hourly_files(spark, scratch + "/t").collect())
    cleaning.merge_trades_table(spark, scratch + "/t")
    state = PartedTables(scratch + "/t").newest(spark)
    cleaning.merge_trades_table(spark, scratch + "/t")
    assert PartedTables(scratch + "/t").newest(spark) == state
    assert stored() == sorted(ids) and [r["files"] for r in cleaning.hourly_files(spark, scratch + "/t").collect()] == [1, 1]
    # The last batch runs again after the merge.
    (query, batch), = state.batches.items()
    rows = PartedTables(scratch + "/t").read(spark, cleaning.TRADES, STORED_TRADE_SCHEMA).limit(2)
    cleaning.MergingBatchWriter(scratch + "/t", scratch + "/ck").store(rows, batch, query)
    assert stored() == sorted(ids)


def test_a_large_batch_of_one_hour_is_written_in_several_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(parts, "FILE_ROWS", 10)
    # Else Spark puts so few rows together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    payloads = [wire(i, "A", 1.0, 1.0, B + i) for i in range(60)]
    spark.createDataFrame(log_rows(payloads, [B] * 60), LOG_SCHEMA).coalesce(1).write.parquet(scratch + "/src")
    cleaning.start_merging_cleaning(streams.log_stream(spark, scratch + "/src", 1), scratch + "/t", scratch + "/ck", {"availableNow": True}).awaitTermination()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    hour, = cleaning.hourly_files(spark, scratch + "/t").collect()
    assert hour["trades"] == 60 and 1 < hour["files"] <= 6
