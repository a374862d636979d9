"""The manifest against trees built in plain Python. All texts are made up for the tests."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import manifest

COPIES = "doc_id long, source string, lang string, n_chars long, text string, received_text string, tree string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels_over(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k : k + 16]) for k in range(0, len(levels[-1]), 16)])
    return levels


def plain_check(rows):
    """What `checked_copies` returns, as a sorted list."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    order = lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5]))
    held = {s: sorted((r for r in rows if r[1] == s), key=order) for s in sources}
    trees = {s: levels_over([leaf(r[:5]) for r in held[s]]) for s in sources}
    top, found = levels_over([trees[s][-1][0] for s in sources]), []
    for place, source in enumerate(sources):
        for k, row in enumerate(held[source]):
            node, siblings = leaf((*row[:4], row[5])), []
            for levels, at in ((trees[source], k), (top, place)):
                for level in levels[:-1]:
                    run, own = level[at // 16 * 16 : at // 16 * 16 + 16], at % 16
                    siblings += run[:own] + run[own + 1 :]
                    node, at = digest(*run[:own], node, *run[own + 1 :]), at // 16
            found.append((str(row[0]), leaf(row[:5]), trees[source][-1][0], top[-1][0], digest(*siblings), node, node == top[-1][0]))
    return sorted(found)


def checked(spark, rows):
    copies = spark.createDataFrame([(*r, "clash") for r in rows], COPIES)
    return sorted((str(r[0]), *r[1:]) for r in manifest.checked_copies(copies).collect())


def test_odd_rows_and_sources(spark):
    rows = [(k, f"s{k % 19}", None, k, f"text {k}", f"text {k}" if k % 3 else "changed") for k in range(400)]
    rows += [(None, None, None, None, None, None), (None, "s1", "en", 1, "", None), (7, "s7", "en", 1, "é", "é")] * 2 + [(5, "", "x", 0, "a" * 100_000, "a")]
    assert checked(spark, rows) == plain_check(rows)


@pytest.mark.parametrize("rows", [0, 1, 17])
def test_few_leaves(spark, rows):
    rows = [(k, "one", "en", k, "x", "x") for k in range(rows)]
    assert checked(spark, rows) == (plain_check(rows) if rows else [])


def test_a_tree_of_several_blocks(spark):
    rows = [(k, "hot", "en", 1, "x", "x" if k % 7 else "y") for k in range(4096 * 2 + 33)]
    assert checked(spark, rows) == plain_check(rows)


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 256, 300, 5000])
def test_positions_are_those_of_an_append_log(leaves):
    log, sizes = [], manifest.level_sizes(leaves)
    for place in range(leaves):
        log.append((0, place))
        done, level = place, 0
        while level + 1 < len(sizes) and (done % 16 == 15 or done == sizes[level] - 1) and place == min((done + 1) * 16**level, leaves) - 1:
            level, done = level + 1, done // 16
            log.append((level, done))
    for level, size in enumerate(sizes):
        places = np.arange(size)
        assert [log[p] for p in manifest.position(level, places, leaves)] == [(level, p) for p in places]


def test_the_log_lists_children_before_their_parent(spark):
    leaves = spark.range(5000).select(F.lit("t").alias("tree"), F.col("id").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("digest"), F.struct("id").alias("row"))
    low, high = manifest.append_log(manifest.numbered(leaves, "test"), "test")
    log = sorted((r["position"], r["level"], r["place"]) for r in low.filter(~manifest.handed_on(0)).unionByName(high).collect())
    assert [position for position, *_ in log] == list(range(5000 + 313 + 20 + 2 + 1))
    seen = set()
    for _, level, place in log:
        assert not level or {(level - 1, k) for k in range(place * 16, min(place * 16 + 16, manifest.level_sizes(5000)[level - 1]))} <= seen
        seen.add((level, place))
