"""Near-duplicate documents by order MinHash, verified by banded alignment.

A text's five-word shingles are labelled with how often each has occurred before. For each
of `SKETCHES` hash functions the two labelled shingles with the least hash are kept in the
order in which they stand in the text, so a sketch is shared only by texts that have the
same shingles in the same order, as small edits leave them. Texts that share a sketch are
candidates; a candidate pair counts if at least `SIMILARITY` of the longer text's words
align with the other's, in order and within the band that this similarity allows.

Equal texts are one node from the start. Small buckets are compared in full. In a larger one each
text is compared with one other, which is enough for a group of copies, whose class is then
settled. If several classes are left, as among texts that share a passage, their texts are searched by
their rarest words instead: two texts that have at least a share s of the longer one's words in common
also have one in common among the 1 - s rarest of each. So all near copies meet again, while texts with no more than a
passage in common seldom do. Texts with several such words in common meet at the rarest of them. Those that meet are compared if a digest of their words shows no more differences than near
copies can have. Classes are the connected components of what was confirmed.
Two texts whose shingle sets overlap by 0.5 share no sketch with a chance of 1 in 10,000.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.corpus import passing_tables, read_table, saved
from candlewick.llm.components import connected

SHINGLE_WORDS = 5
SKETCHES = 32
SIMILARITY = 0.8
#: Longs in the bitmap of a text's words.
BITMAP_LONGS = 8
#: How many of a text's next rarer words each of its rarest words lists.
RARER_WORDS = 32
#: Buckets of so many texts are compared in full, in the first turn and how many times more with each further one.
SMALL_BUCKET, GROWTH = 6, 4
#: Bytes of text sketched at once.
BYTES_PER_STEP = 1 << 20

SEEDS = np.random.default_rng(11).integers(0, 1 << 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = x * MIX
    return x ^ (x >> np.uint64(32))


def labelled_shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of a text's shingles, each with the number of equal ones before it. Short texts are one shingle."""
    width = min(size, len(words))
    shingles = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        shingles = mixed(shingles + words[k : k + len(shingles)])
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    first = np.append(True, ranked[1:] != ranked[:-1])
    if first.all():
        return mixed(shingles)
    place = np.arange(len(ranked))
    before = np.zeros_like(shingles)
    before[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return mixed(shingles + before)


def order_sketches(shingles: np.ndarray) -> np.ndarray:
    """One value per hash function: its two least shingles, in text order."""
    if len(shingles) == 1:
        return mixed(shingles[0] * SEEDS)
    found = np.empty(SKETCHES, dtype=np.uint64)
    step = max(1, BYTES_PER_STEP // len(shingles))
    for at in range(0, SKETCHES, step):
        hashes = shingles * SEEDS[at : at + step, None]
        hashes ^= hashes >> np.uint64(29)
        hashes *= MIX
        rows = np.arange(len(hashes))
        one = hashes.argmin(axis=1)
        hashes[rows, one] = np.iinfo(np.uint64).max
        two = hashes.argmin(axis=1)
        found[at : at + step] = mixed(shingles[np.minimum(one, two)]) + shingles[np.maximum(one, two)]
    return found


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds) of the lower-case words of all texts."""
    lists = pc.utf8_split_whitespace(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")))
    words = lists.flatten()
    coded = words.dictionary_encode()
    distinct = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    real = np.asarray(pc.greater(pc.binary_length(words), 0))
    bounds = np.append(0, np.cumsum(np.asarray(pc.list_value_length(lists)), dtype=np.int64))
    hashes = distinct[np.asarray(coded.indices)][real] if len(words) else np.zeros(0, dtype=np.uint64)
    return hashes, np.append(0, np.cumsum(real, dtype=np.int64))[bounds]


def sketched(texts: DataFrame) -> DataFrame:
    """Add `words`, their number, and `sketches` to rows (node, text) and drop the text. Texts without a word have no sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(1)), 0)), dtype=np.int64)
            at = 0
            while at < len(batch):
                upto = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + BYTES_PER_STEP)))
                words, bounds = word_hashes(batch.column(1).slice(at, upto - at))
                rows = [order_sketches(labelled_shingles(words[a:b])).view(np.int64) if b > a else [] for a, b in zip(bounds[:-1], bounds[1:])]
                columns = [batch.column(0).slice(at, upto - at), pa.array(np.diff(bounds)), pa.array(rows, type=pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["node", "words", "sketches"])
                at = upto

    return texts.select("node", "text").mapInArrow(sketch, "node string, words long, sketches array<long>")


def aligned_share(a: str, b: str, least: float = SIMILARITY) -> float:
    """Share of the longer text's words that align with the other's within the band; 0 where it can't reach `least`."""
    left, right = a.lower().split(), b.lower().split()
    longest = max(len(left), len(right))
    if not longest:
        return 1.0
    if min(len(left), len(right)) < least * longest or (Counter(left) & Counter(right)).total() < least * longest:
        return 0.0
    # Bit-parallel longest common subsequence over matches at most `band` places apart.
    places: dict[str, int] = {}
    for k, word in enumerate(left):
        places[word] = places.get(word, 0) | 1 << k
    band = int((1 - least) * longest) + 1
    window, every = (1 << 2 * band + 1) - 1, (1 << len(left)) - 1
    row = every
    for k, word in enumerate(right):
        if met := places.get(word, 0):
            met &= row & (window << k - band if k >= band else window >> band - k)
            row = (row + met | row - met) & every
    return (len(left) - row.bit_count()) / longest


def texts_of(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts (node, text) that come up in `rows`, each once."""
    return texts.join(rows.select("node").distinct().hint("merge"), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))


def confirmed(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The candidate pairs (a, b) whose texts (node, text) align. Each text is listed once."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, left, right = (batch.column(k) for k in range(4))
            keep = [aligned_share(x.as_py(), y.as_py(), similarity) >= similarity for x, y in zip(left, right)]
            yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(keep, type=pa.bool_()))

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("right"))
    joined = pairs.join(left.hint("merge"), "a").join(right.hint("merge"), "b").select("a", "b", "left", "right")
    return joined.mapInArrow(align, "a string, b string")


def by_sketch(sketches: DataFrame) -> DataFrame:
    """Every text (node, words) once for each of its sketches that another text has as well, as `bucket`."""
    keys = F.transform("sketches", lambda sketch, at: F.xxhash64(at, sketch))
    rows = sketches.filter(F.size("sketches") > 0).select("node", "words", F.explode(keys).alias("bucket"))
    repeated = rows.groupBy("bucket").agg(F.count("*").alias("texts")).filter("texts > 1").select("bucket")
    return rows.join(repeated.hint("merge"), "bucket")


def word_bitmap(words: np.ndarray) -> np.ndarray:
    """A bitmap in which each labelled word sets one bit."""
    bits = np.zeros(64 * BITMAP_LONGS, dtype=bool)
    bits[words % np.uint64(len(bits))] = True
    return np.packbits(bits).view(np.int64)


def by_rare_word(texts: DataFrame, similarity: float) -> DataFrame:
    """Every text (node, words, bitmap) once for each of its rarest words, as `bucket`, with the word's `place` among the text's own.

    `rarer` are the next words after it, which tell whether two texts also meet at a rarer one. Equal words of a text
    are told apart by their number. Any two texts that have at least `similarity` of the longer one's words in common
    have a bucket in common.
    """

    def labelled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                words, _ = word_hashes(batch.column(1).slice(at, 1))
                found = labelled_shingles(words, 1)
                columns = [pa.array([batch.column(0)[at].as_py()]), pa.array([word_bitmap(found)]), pa.array([found.view(np.int64)])]
                yield pa.RecordBatch.from_arrays(columns, ["node", "bitmap", "found"])

    labelled = saved(texts.mapInArrow(labelled_words, "node string, bitmap array<long>, found array<long>"), "labelled_words")
    rows = labelled.select("node", F.size("found").cast("long").alias("words"), F.explode("found").alias("bucket"))
    repeated = rows.groupBy("bucket").agg(F.count("*").alias("texts")).filter("texts > 1")
    # Words of a single text come last in this order and lead to no other text.
    order = Window.partitionBy("node").orderBy(F.desc("texts"), "bucket")
    common = rows.join(repeated.hint("merge"), "bucket").withColumn("place", F.row_number().over(order))
    rarest = common.filter(F.col("place") >= F.ceil(F.col("words") * similarity - 1e-6))
    rarest = rarest.select("node", "words", "bucket", "place", F.collect_list("bucket").over(order.rowsBetween(1, RARER_WORDS)).alias("rarer"))
    return rarest.join(labelled.select("node", "bitmap").hint("merge"), "node")


def missing(a: str, b: str) -> Column:
    """The least number of words of one text that the other lacks, from their bitmaps; null without them."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y)))), F.lit(0), lambda total, n: total + n)


def candidates(buckets: DataFrame, turn: int, in_full: int, similarity: float) -> DataFrame:
    """Pairs (a, b) to compare in buckets of several classes: all of up to `in_full` texts, else each with one chosen by a hash.

    A pair may come up in several buckets of sketches, but in few of rare words.
    The hash doesn't depend on the bucket, so a group of copies that shares many has one text to be compared with.
    """
    text = ["node", "words", "root", "place", "bitmap", "rarer"]
    chosen = buckets.filter(F.col("size") > in_full).groupBy("bucket").agg(F.min(F.struct(F.xxhash64("node", F.lit(turn)), *text)).alias("one"))
    ones = chosen.select("bucket", *(f"one.{c}" for c in text))
    # Two classes differ in at least one from the main one, so its texts needn't stand on this side.
    ones = ones.unionByName(buckets.filter((F.col("size") <= in_full) & (F.col("root") != F.col("main"))).select(*ones.columns))
    ones = ones.select("bucket", F.struct(*text).alias("one"))
    shared = similarity * F.greatest("words", "one.words") - 1e-6
    alike = F.least("words", "one.words") >= shared
    # In the bucket of their rarest common word, all others that two texts have in common stand before it.
    alike &= F.coalesce(F.least("place", "one.place") >= shared, F.lit(True))
    alike &= F.coalesce((F.col("words") - missing("bitmap", "one.bitmap") >= shared) & (F.col("one.words") - missing("one.bitmap", "bitmap") >= shared), F.lit(True))
    once = (F.col("root") == F.col("main")) | (F.col("node") > F.col("one.node"))
    # Texts that also meet at a rarer word are compared there, in this turn or another.
    once = (F.col("size") > in_full) | once & ~F.coalesce(F.arrays_overlap("rarer", "one.rarer"), F.lit(False))
    met = buckets.join(ones.hint("merge"), "bucket").filter((F.col("root") != F.col("one.root")) & once & alike)
    return met.select(F.greatest("node", "one.node").alias("a"), F.least("node", "one.node").alias("b"))


def open_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of buckets that hold several classes, with their class (root), the bucket's size and its main class."""
    rows = saved(members.join(roots.hint("merge"), "node", "left").withColumn("root", F.coalesce("root", "node")), "buckets")
    # A text chosen by a hash is most likely one of the largest class.
    classes = rows.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("root").alias("least"), F.max("root").alias("last"), F.min_by("root", F.xxhash64("node")).alias("main")
    )
    several = classes.filter("least != last").select("bucket", "size", "main")
    return saved(rows.join(several.hint("merge"), "bucket"), "open_buckets")


def linked_classes(sketches: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Each linked text (node) with the least name of its class (root).

    The first turn's buckets are sketches. Texts in large ones with several classes are then searched by their
    rarest words. The number of texts compared in full grows with each turn, until no bucket is left over.
    """
    roots = sketches.select("node", F.col("node").alias("root")).limit(0)
    members = by_sketch(sketches).withColumns({"place": F.lit(None).cast("int"), **{c: F.lit(None).cast("array<long>") for c in ("bitmap", "rarer")}})
    compared, turn = None, 0
    while True:
        in_full = SMALL_BUCKET * GROWTH**turn
        with passing_tables(sketches.sparkSession):
            buckets = open_buckets(members, roots)
            if turn == 0:
                # The whole table is searched for texts only here: later turns compare some of these.
                texts = saved(texts_of(buckets, texts), "open_texts", keep=True)
            pairs = candidates(buckets, turn, in_full, similarity).distinct()
            pairs = saved(pairs if compared is None else pairs.join(compared.hint("merge"), ["a", "b"], "left_anti"), "pairs", keep=True)
            compared = pairs if compared is None else compared.unionByName(pairs)
            links = pairs if pairs.isEmpty() else saved(confirmed(pairs, texts, similarity), "links")
            roots = merged_classes(roots, links)
            large = buckets.filter(F.col("size") > in_full).select(*members.columns)
            if turn == 0:
                # Texts whose large buckets have each become one class are settled.
                large = open_buckets(large, roots)
            if large.isEmpty():
                return roots
            if turn == 0:
                texts = saved(texts_of(large, texts), "open_texts", keep=True)
            members = saved(by_rare_word(texts, similarity) if turn == 0 else large, "members", keep=True)
        turn += 1


def merged_classes(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Classes (node, root) after further links (a, b) between texts."""
    if links.isEmpty():
        return roots
    # Only the classes that the links join are worked on: after the first turn, they are few.
    ends = [roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in ("a", "b")]
    between = links.join(ends[0].hint("merge"), "a", "left").join(ends[1].hint("merge"), "b", "left").select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b"))
    joined = connected(between)
    higher = joined.select(F.col("node").alias("root"), F.col("root").alias("top"))
    moved = roots.join(higher.hint("merge"), "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    # Texts that had no link before.
    return saved(moved.unionByName(joined.join(roots.hint("merge"), "node", "left_anti")), "classes", keep=True)


def near_copy_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of equal and nearly equal documents (doc_id, text).

    Returns one row per document: doc_id, `node` (a digest of its text), `root` (the least digest of
    its class) and `class_id`, the least doc_id of its class. Documents like no other are a class of their own. Null and empty texts are
    copies of each other, repeated rows are returned as often as they occur, rows without doc_id keep
    a null one and join classes all the same, and other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("node", F.md5("text"))
    with passing_tables(docs.sparkSession):
        sketches = saved(sketched(texts), "sketches").groupBy("node").agg(F.first("words").alias("words"), F.first("sketches").alias("sketches"))
        roots = saved(linked_classes(saved(sketches, "sketches"), texts, similarity), "classes", keep=True)
    placed = docs.select("doc_id", F.md5(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("node"))
    placed = placed.join(roots.hint("merge"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return placed.join(least.hint("merge"), "root").select("doc_id", "node", "root", "class_id")


def without_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one document of each class: that with the least doc_id, null ids last; of equal ids, one text.

    Returns the documents' columns. A row repeated with the same id and text is kept once.
    """
    classes = near_copy_classes(docs, similarity)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "node")
    kept = classes.groupBy("root").agg(F.min(order).alias("first")).select(F.struct("first.doc_id", "first.node").alias("kept_key"))
    node = F.md5(F.coalesce(F.col("text").cast("string"), F.lit("")))
    # The row as one column, so that no name of its own can clash.
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", node.alias("node")).alias("key"))
    return rows.join(kept.hint("merge"), F.col("key") == F.col("kept_key"), "left_semi").dropDuplicates(["key"]).select("row.*")


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the class of near copies that it belongs to."""
    return near_copy_classes(read_table(spark, tables, "documents")).select("doc_id", "class_id")
