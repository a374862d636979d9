"""Exact nearest neighbours of binary codes by multi-index hashing.

Codes are cut into four segments, each with an index of its own. A code within distance r of a
query agrees with it in at least one of m segments up to r // m bits, so looking up all
segment values within radius s finds every code closer than m * (s + 1). The search grows s
from 0 and lets a query go as soon as its k-th verified distance is below that bound.

Rows and queries are dealt into blocks of bounded size. Each pair of blocks is searched by itself, with
its index in the task's memory, and the best of all blocks are merged. So the values that are looked up never
become rows of a table, and neither the driver nor a task holds more than a block of each.

A code shared by many rows is listed with its `k` smallest ids only; a code shared by a
third of all rows costs no more than any other. Queries with equal codes are one query.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.corpus import read_table, saved

NEIGHBOURS = 10
CODE_BITS = 64
SEED = 5
SEGMENT_BITS, SEGMENTS = 16, 4
#: Rows and queries searched together; they bound a task's memory.
BLOCK_ROWS, BLOCK_QUERIES = 1 << 19, 1 << 16
#: Segment values looked up at once.
LOOKUPS_PER_STEP = 1 << 16


def binary_codes(vectors: DataFrame, name: str, vector: str) -> DataFrame:
    """`id` and 64-bit `code` of each vector: its sides of 64 random planes through the origin.

    Vectors that are null, empty or hold a null have no code and are left out; shorter ones count as padded by zeros.
    """
    planes = np.random.default_rng(SEED)
    longest = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    normals = planes.standard_normal((max(longest, 1), CODE_BITS)).astype(np.float32)
    powers = np.uint64(1) << np.arange(CODE_BITS, dtype=np.uint64)

    def encode(batches):
        for batch in batches:
            lists = batch.column(1)
            bounds = np.append(0, np.cumsum(np.asarray(lists.value_lengths(), dtype=np.int64)))
            flat = np.asarray(lists.flatten().cast(pa.float32()))
            dense = np.zeros((len(lists), len(normals)), dtype=np.float32)
            row = np.repeat(np.arange(len(lists)), np.diff(bounds))
            dense[row, np.arange(len(flat)) - bounds[row]] = flat
            codes = ((dense @ normals > 0) * powers).sum(axis=1, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes)], ["id", "code"])

    usable = vectors.filter((F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull()))
    return usable.select(F.col(name).cast("long"), vector).mapInArrow(encode, "id long, code long")


@lru_cache(maxsize=SEGMENT_BITS + 1)
def flips(radius: int) -> np.ndarray:
    """All ways to flip `radius` of a segment's bits, as masks."""
    return np.array([sum(1 << bit for bit in chosen) for chosen in combinations(range(SEGMENT_BITS), radius)], dtype=np.uint64)


def segment(codes: np.ndarray, number: int) -> np.ndarray:
    return codes >> np.uint64(SEGMENT_BITS * number) & np.uint64((1 << SEGMENT_BITS) - 1)


def best_of(query: np.ndarray, row: np.ndarray, distance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest (query, row, distance) of each query, of equally distant ones those with the lower row."""
    order = np.lexsort((row, distance, query))
    query, row, distance = query[order], row[order], distance[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], row[kept], distance[kept]


def search(queries: np.ndarray, codes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, distance) of the k nearest codes of each query, by their places in both arrays."""
    orders = [np.argsort(segment(codes, j), kind="stable") for j in range(SEGMENTS)]
    sorted_codes = [codes[order] for order in orders]
    starts = [np.searchsorted(segment(sorted_codes[j], j), np.arange((1 << SEGMENT_BITS) + 1)) for j in range(SEGMENTS)]
    found = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    # The distance at which a query has its k-th neighbour so far.
    reach, active = np.full(len(queries), CODE_BITS, dtype=np.uint8), np.arange(len(queries))
    for radius in range(SEGMENT_BITS + 1):
        masks = flips(radius)
        some = max(1, LOOKUPS_PER_STEP // len(masks))
        for at in range(0, len(active), some):
            asked, parts = active[at : at + some], [found]
            for j in range(SEGMENTS):
                values = (segment(queries[asked], j)[:, None] ^ masks).ravel().astype(np.int64)
                first, size = starts[j][values], starts[j][values + 1] - starts[j][values]
                ends = np.cumsum(size)
                # Values are taken in runs that meet about as many codes as are looked up at once.
                cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1], LOOKUPS_PER_STEP)), len(ends)))
                for a, b in zip(np.append(0, cuts), cuts):
                    n, owner = size[a:b], asked[np.arange(a, b) // len(masks)]
                    place = np.arange(n.sum()) + np.repeat(first[a:b] - np.cumsum(n) + n, n)
                    differing = np.repeat(queries[owner], n) ^ sorted_codes[j][place]
                    distance = np.bitwise_count(differing)
                    near = np.flatnonzero(distance <= np.repeat(reach[owner], n))
                    row, query = orders[j][place[near]], np.repeat(owner, n)[near]
                    distance, differing = distance[near], differing[near]
                    # Each code is taken once: by the first of the segments that differ least.
                    once = np.ones(len(near), dtype=bool)
                    for i in range(SEGMENTS):
                        if i != j:
                            once &= np.bitwise_count(segment(differing, i)) >= radius + (i < j)
                    parts.append((query[once], row[once], distance[once]))
            found = tuple(np.concatenate(column) for column in zip(*parts))
        found = best_of(*found, k)
        full = np.flatnonzero(np.bincount(found[0], minlength=len(queries)) == k)
        reach[full] = found[2][np.searchsorted(found[0], full, side="right") - 1]
        done = np.zeros(len(queries), dtype=bool)
        done[full] = reach[full] < SEGMENTS * (radius + 1)
        active = active[~done[active]]
        if not len(active):
            break
    return found


def nearest(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest codes of each query, both given as (id, code).

    Returns query_id, neighbour_id, distance (in bits) and rank from 1. Of equally distant rows the
    smaller ids come first; a query's own row, if it is in `codes`, counts as any other. With fewer
    than k rows all are returned. Null ids and codes are ignored, and a repeated (id, code) counts once.
    """
    by_id = Window.partitionBy("code").orderBy("id")
    rows = codes.filter("id IS NOT NULL AND code IS NOT NULL").select("id", "code").distinct()
    entries = saved(rows.withColumn("nth", F.row_number().over(by_id)).filter(F.col("nth") <= k).select("id", "code"), "code_entries")
    asked = queries.filter("id IS NOT NULL AND code IS NOT NULL").select(F.col("id").alias("query_id"), F.col("code").alias("query")).distinct()
    distinct = saved(asked.select("query").distinct(), "code_queries")
    row_blocks, query_blocks = -(-entries.count() // BLOCK_ROWS) or 1, -(-distinct.count() // BLOCK_QUERIES) or 1

    def blocks(number: int, name: str):
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1))).alias(name)

    def search_blocks(some: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        asked, codes = some["query"].to_numpy(), block["code"].to_numpy()
        query, row, distance = search(asked.view(np.uint64), codes.view(np.uint64), k)
        return pa.table({"query": asked[query], "id": block["id"].to_numpy()[row], "distance": distance.astype(np.int32)})

    dealt = entries.select("id", "code", F.pmod(F.xxhash64("code", "id"), F.lit(row_blocks)).cast("int").alias("rows"), blocks(query_blocks, "some"))
    spread = distinct.select("query", F.pmod(F.xxhash64("query"), F.lit(query_blocks)).cast("int").alias("some"), blocks(row_blocks, "rows"))
    found = spread.groupBy("rows", "some").cogroup(dealt.groupBy("rows", "some")).applyInArrow(search_blocks, "query long, id long, distance int")
    order = Window.partitionBy("query").orderBy("distance", "id")
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return asked.join(best, "query").select("query_id", F.col("id").alias("neighbour_id"), "distance", "rank")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest rows, by binary code, of every hundredth embedding among all embeddings."""
    codes = saved(binary_codes(read_table(spark, tables, "embeddings"), "vec_id", "embedding"), "codes")
    return nearest(codes, codes.filter(F.col("id") % 100 == 0))
