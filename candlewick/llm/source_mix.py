"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents are dealt to blocks of about `block_chars` characters. With a target
weight w, a source's k-th block (from 0) is released at slot floor(k / w) and due by
ceil((k + 1) / w); at every slot, of the blocks released, the one due first comes next. Each
source is then less than one block away from its weight at any point of the mix.

Weights are whole parts of a period, so the schedule repeats after each period, and only one
period is worked out. When a source has run dry, a new schedule divides its weight among the
others, so every document has a place. A document's slot follows from its block number by
arithmetic, next to a table of one row per source and schedule.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.corpus import read_table

BLOCK_CHARS = 100_000
#: Slots after which a schedule repeats, at least four for each source.
PERIOD = 1_000
#: Without given weights, a source of n characters weighs n ** SMOOTHING, which favours small sources.
SMOOTHING = 0.7

SCHEDULE = "mixed_source string, first_block long, last_block long, first_slot long, period long, parts long, places array<int>"


def whole_parts(weights: dict[str, float], period: int) -> dict[str, int]:
    """Weights as parts of the period: at least one each, the rest by largest remainder."""
    free, total = period - len(weights), sum(weights.values())
    exact = {s: free * w / total for s, w in weights.items()}
    parts = {s: 1 + int(x) for s, x in exact.items()}
    by_rest = sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))
    for s in by_rest[: period - sum(parts.values())]:
        parts[s] += 1
    return parts


def fair_schedule(parts: dict[str, int]) -> dict[str, list[int]]:
    """The slots of each source's blocks within one period: earliest deadline first among those released."""
    period = sum(parts.values())
    released: dict[int, list[tuple[int, str]]] = {}
    for source, count in parts.items():
        for k in range(count):
            released.setdefault(k * period // count, []).append((-(-(k + 1) * period // count), source))
    slots: dict[str, list[int]] = {source: [] for source in parts}
    waiting: list[tuple[int, str]] = []
    for slot in range(period):
        for block in released.get(slot, []):
            heapq.heappush(waiting, block)
        slots[heapq.heappop(waiting)[1]].append(slot)
    return slots


def schedules(blocks: dict[str, int], weights: dict[str, float]) -> list[tuple]:
    """Rows of SCHEDULE that give every block of every source a slot of its own, from 0 without gaps."""
    rows, done, start = [], dict.fromkeys(blocks, 0), 0
    while left := {s: n - done[s] for s, n in blocks.items() if n > done[s]}:
        parts = whole_parts({s: weights[s] for s in left}, max(PERIOD, 4 * len(left)))
        places = fair_schedule(parts)
        period = sum(parts.values())
        # The schedule holds until the first block that is missing.
        end = min(n // parts[s] * period + places[s][n % parts[s]] for s, n in left.items())
        for s in left:
            taken = end // period * parts[s] + sum(p < end % period for p in places[s])
            if taken:
                rows.append((s, done[s], done[s] + taken, start, period, parts[s], places[s]))
            done[s] += taken
        start += end
    return rows


def mix(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add `block` and `slot` to documents (doc_id, text, source): the mix is read in order of slot.

    `weights` gives sources a positive weight, in any unit; those it doesn't name get the least one
    given. No document is dropped or repeated. Null sources form a source of their own, null texts
    count no characters, repeated rows may share a block, and columns named block or slot are
    replaced. One row per source is gathered; documents are dealt to blocks by a hash, which keeps the
    blocks of a source alike without ordering its documents.
    """
    docs = docs.drop("block", "slot")
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    size = F.coalesce(F.char_length("text"), F.lit(0)).cast("long")
    chars = {r["name"]: r["chars"] for r in docs.groupBy(source.alias("name")).agg(F.sum(size).alias("chars")).collect()}
    blocks = {name: max(1, round(n / block_chars)) for name, n in chars.items()}
    if weights:
        target = {name: weights.get(name[1:], min(weights.values())) for name in blocks}
    else:
        target = {name: max(1, n) ** SMOOTHING for name, n in chars.items()}

    spark = docs.sparkSession
    counts = spark.createDataFrame(list(blocks.items()), "mixed_source string, blocks long")
    schedule = spark.createDataFrame(schedules(blocks, target), SCHEDULE)
    numbered = docs.join(F.broadcast(counts), source == F.col("mixed_source")).withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), "blocks")).drop("mixed_source", "blocks")
    found = (source == F.col("mixed_source")) & (F.col("block") >= F.col("first_block")) & (F.col("block") < F.col("last_block"))
    nth = F.col("block") - F.col("first_block")
    slot = F.expr("first_slot + (block - first_block) div parts * period") + F.get("places", (nth % F.col("parts")).cast("int"))
    return numbered.join(F.broadcast(schedule), found).withColumn("slot", slot).select(*docs.columns, "block", "slot")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's block and slot in the mix of all sources."""
    return mix(read_table(spark, tables, "documents")).select("doc_id", "source", "block", "slot")
