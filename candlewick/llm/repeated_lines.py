"""Removal of passages that repeat line by line across documents.

The corpus is read as one sequence of line ids per document. Prefix doubling sorts its
suffixes into classes that share their first 1, 2, 4, ... lines: the class of a suffix at
one length, with the class of the suffix that many lines on, gives its class at twice the
length. Each class is an interval of the corpus's suffix array with that longest common
prefix. Classes are named by their first member, since their order among themselves does
not matter, and a suffix that is alone in its class drops out.

A repeated run is deleted where it comes up again if it has at least `MIN_WORDS` words. Two
overlapping classes, one at either end, identify a run of any length; so it is enough to look
at the shortest long-enough run from each line forwards and backwards, whose union is every
repeated run. The first copy, by document id, always stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.corpus import passing_tables, read_table, saved

MIN_WORDS = 50

DOCUMENT = ["doc", "digest"]
#: Documents without an id are ordered before all others.
NO_ID = -(1 << 63)


def place() -> Column:
    """Where a line stands in the corpus."""
    return F.struct(*DOCUMENT, "seq")


def document_key() -> list[Column]:
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("digest")]


def text_lines(docs: DataFrame) -> DataFrame:
    """All lines with a word: their document, line number, id and number of words."""
    exploded = docs.select(*document_key(), F.posexplode(F.split("text", "\n")).alias("line", "content"))
    words = F.regexp_count(F.col("content"), F.lit(r"\S+"))
    lines = exploded.select(*DOCUMENT, "line", F.xxhash64("content").alias("id"), F.xxhash64(F.lit(1), "content").alias("check"), words.alias("words"))
    # A row repeated with the same id and text is one document here.
    return lines.filter("words > 0").repartition(*DOCUMENT).dropDuplicates([*DOCUMENT, "line"])


def with_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """Number each document's lines and add the shortest runs of `min_words` words that start and end there.

    `ahead` and `back` are their lengths in lines, null where the document is too short. A line has a
    word at least, so a run has `min_words` lines at most.
    """
    order = Window.partitionBy(*DOCUMENT).orderBy("line")
    numbered = lines.withColumns({
        "seq": F.row_number().over(order), "upto": F.sum("words").over(order),
        "doc_words": F.sum("words").over(Window.partitionBy(*DOCUMENT)),
    })

    def shortest(frame, count) -> Column:
        return F.when(F.size(frame) > count, count + 1)

    following, preceding = order.rowsBetween(0, min_words - 1), order.rowsBetween(1 - min_words, 0)
    framed = numbered.withColumns({
        "ends": F.collect_list("upto").over(following),
        "begins": F.collect_list(F.col("upto") - F.col("words")).over(preceding),
    })
    short_ahead = F.size(F.filter("ends", lambda end: end < F.col("upto") - F.col("words") + min_words))
    short_back = F.size(F.filter("begins", lambda begin: begin > F.col("upto") - min_words))
    return framed.select(
        *DOCUMENT, "line", "seq", "id", "check", "words", "doc_words",
        shortest(F.col("ends"), short_ahead).alias("ahead"), shortest(F.col("begins"), short_back).alias("back"),
    )


def shared(members: DataFrame, key: list[str]) -> DataFrame:
    """Members of classes with more than one, the first of which names the class."""
    classes = members.groupBy(*key).agg(F.min(place()).alias("name"), F.count("*").alias("size")).filter("size > 1")
    return members.join(classes.drop("size").hint("merge"), key)


def later_runs(lines: DataFrame) -> DataFrame:
    """Runs (document, seq, length) of which the corpus has an earlier copy, from its repeated lines.

    `first` is the document with the first copy; `again` says whether the run comes up earlier in its own document.
    """
    level = lines
    forwards = lines.filter("ahead IS NOT NULL").select(*DOCUMENT, "seq", F.col("ahead").alias("length"))
    backwards = lines.filter("back IS NOT NULL").select(*DOCUMENT, (F.col("seq") - F.col("back") + 1).alias("seq"), F.col("back").alias("length"))
    runs = saved(forwards.unionByName(backwards).distinct(), "runs")
    longest = runs.agg(F.max("length")).first()[0] or 0

    found, width = [], 1
    while width <= longest:
        classes = level.select(*DOCUMENT, "seq", "name")
        end = classes.withColumn("seq", F.col("seq") + width).withColumnRenamed("name", "end_name")
        fitting = runs.filter(F.col("length").between(width, 2 * width - 1))
        placed = (
            fitting.join(classes.hint("merge"), [*DOCUMENT, "seq"])
            .withColumn("end", F.col("seq") + F.col("length")).withColumnRenamed("name", "start_name")
            .join(end.withColumnRenamed("seq", "end").hint("merge"), [*DOCUMENT, "end"])
        )
        run = ["length", "start_name", "end_name"]
        again = F.col("seq") > F.min("seq").over(Window.partitionBy(*run, *DOCUMENT))
        copies = shared(placed, run).withColumns({"again": again, "first": F.struct(*(f"name.{c}" for c in DOCUMENT))})
        found.append(saved(copies.filter(place() > F.col("name")).select(*DOCUMENT, "seq", "length", "first", "again"), "later_runs"))
        if 2 * width > longest:
            break
        # The class `width` lines on, of suffixes that still share theirs.
        on = Window.partitionBy(*DOCUMENT).orderBy("seq").rangeBetween(width, width)
        doubled = classes.withColumn("next_name", F.max("name").over(on)).filter("next_name IS NOT NULL").withColumnRenamed("name", "first_name")
        level = saved(shared(doubled, ["first_name", "next_name"]).select(*DOCUMENT, "seq", "name"), "repeated_runs")
        width *= 2
    empty = runs.filter(F.lit(False)).select("*", F.struct(*DOCUMENT).alias("first"), F.lit(False).alias("again"))
    return reduce(DataFrame.unionByName, found, empty)


def likely_copies(docs: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """Pairs of a document and `first`, one that has the first copy of a run of it, which may have `similarity` of the longer one's words in common."""
    pairs = runs.filter("NOT again").select(F.struct(*DOCUMENT).alias("later"), "first").distinct()
    split = F.split(F.lower("text"), r"\s+")
    words = docs.select(F.struct(*document_key()).alias("key"), F.size(split).alias("n"), F.array_distinct(F.transform(split, lambda word: F.hash(word))).alias("words"))
    words = words.dropDuplicates(["key"])
    for end in ("later", "first"):
        own = words.select(F.col("key").alias(end), F.struct("n", "words").alias(f"{end}_text"))
        pairs = pairs.join(own.hint("merge"), end)
    shared = similarity * F.greatest("later_text.n", "first_text.n")
    for one, other in (("later_text", "first_text"), ("first_text", "later_text")):
        pairs = pairs.filter(F.col(f"{one}.n") - F.size(F.array_except(f"{one}.words", f"{other}.words")) >= shared)
    return pairs.select("later", "first")


def without_likely_copies(docs: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """The runs to delete while near copies are still among the documents.

    What a likely copy shares with its original stays, or it could not be recognised any more. So does what others share with a
    likely copy, as that may go whole.
    """
    copies = saved(likely_copies(docs, runs, similarity), "likely_copies")
    runs = runs.withColumn("later", F.struct(*DOCUMENT))
    own = runs.filter("again").select(*DOCUMENT, "seq", "length")
    others = runs.filter("NOT again").join(copies.hint("merge"), ["later", "first"], "left_anti")
    others = others.join(copies.select(F.col("later").alias("first")).distinct().hint("merge"), "first", "left_anti")
    return own.unionByName(others.select(*own.columns))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, spare_copies: float | None = None) -> DataFrame:
    """The lines to delete (their numbers, as `gone`) of each document that has any, and their share of its words."""
    lines = saved(with_runs(text_lines(docs), min_words), "lines")
    repeated = saved(shared(lines, ["id", "check"]).drop("id", "check"), "repeated_lines")
    runs = later_runs(repeated)
    if spare_copies is not None:
        runs = without_likely_copies(docs, runs, spare_copies)
    covered = runs.select(*DOCUMENT, F.explode(F.expr("sequence(seq, seq + length - 1)")).alias("seq")).distinct()
    return covered.join(repeated.hint("merge"), [*DOCUMENT, "seq"]).groupBy(*DOCUMENT).agg(
        F.sort_array(F.collect_list("line")).alias("gone"), (F.sum("words") / F.max("doc_words")).alias("share")
    )


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS, copies_from: float | None = None, spare_copies: float | None = None) -> DataFrame:
    """Delete from documents (doc_id, text) the passages that an earlier document, or an earlier part of the same, has.

    Returns the documents' columns with the shortened `text` and `removed_lines`. With `copies_from`,
    a document of which at least this share of the words would go is left whole, as a copy to be judged as
    such. With `spare_copies`, passages stay that a document shares with one that may have this share of its words, so that near
    copies can still be found; call this again without it once they are gone. Null texts stay null, blank lines are kept and neither make nor break a run, a document that
    repeats others entirely keeps its blank lines alone, and rows equal in doc_id and text are treated
    alike, as one document. Documents without doc_id come first.
    """
    with passing_tables(docs.sparkSession):
        found = saved(repeated_lines(docs, min_words, spare_copies), "gone_lines", keep=True)
    if copies_from is not None:
        found = found.filter(F.col("share") < copies_from)
    # For each line up to the last that goes: whether it goes.
    marks = F.flatten(F.transform("gone", lambda line, k: F.concat(
        F.array_repeat(F.lit(False), line - F.coalesce(F.get("gone", k - 1), F.lit(-1)) - 1), F.array(F.lit(True))
    )))
    found = found.select(*DOCUMENT, marks.alias("marks"), F.size("gone").alias("removed"))
    found = found.select(F.struct(*DOCUMENT).alias("found_key"), "marks", "removed")
    kept = F.filter(F.split("text", "\n"), lambda line, k: ~F.coalesce(F.get("marks", k), F.lit(False)))
    shortened = F.when(F.col("marks").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = [shortened.alias("text") if c == "text" else docs[c] for c in docs.columns if c != "removed_lines"]
    return docs.join(found.hint("merge"), F.struct(*document_key()) == F.col("found_key"), "left").select(
        *columns, F.coalesce("removed", F.lit(0)).alias("removed_lines")
    )


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages of 50 words or more that repeat earlier ones."""
    return without_repeats(read_table(spark, tables, "documents").select("doc_id", "text"))
