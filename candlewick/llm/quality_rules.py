"""Quality rules for documents, kept as a ledger of measurements and failure bits.

Texts are read once: `ledger` measures every document and evaluates every rule of `RULES`, whose place in
the list is its bit in `failed`. What is kept is decided later, from the ledger alone: a policy is a
set of rules, so a document is rejected if `failed` and the policy's bits meet. `ablation` counts the
documents by the bits that they fail and tells from those few counts what each rule of a policy costs.

Words are runs of characters other than space and the control characters 9 to 13. A document without text
has no words. Documents with null or repeated ids each have a row of their own; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.corpus import read_table, saved

#: Name and failing condition of each rule. New rules go at the end: a rule keeps its bit for good.
RULES = [
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("capitals", "n_capitals > n_small_letters"),
    ("word_length", "word_chars < 3 * n_words OR word_chars > 15 * n_words"),
]

#: Rules of each version of the policy. Published versions stay as they are.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "1": ["few_words", "repeated_words", "many_symbols", "repeated_lines", "capitals", "word_length"],
}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_small_letters"]

#: Bytes of text measured at once, which bounds the memory of the arrays involved.
SLICE_BYTES = 4 << 20
#: Words in a window that counts as repeated.
WINDOW = 3


def marked(characters: bytes) -> np.ndarray:
    """A table that tells for each byte whether it is one of `characters`."""
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


SPACES = marked(b"\t\n\v\f\r ")
SYMBOLS = marked(b"#*$%&|<>")
CAPITALS = marked(bytes(range(ord("A"), ord("Z") + 1)))
SMALL_LETTERS = marked(bytes(range(ord("a"), ord("z") + 1)))


def codes(values: pa.Array | np.ndarray) -> np.ndarray:
    """A number for each value, the same for equal values."""
    return np.asarray(pc.dictionary_encode(pa.array(values)).indices).astype(np.int64)


def strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The byte strings that lie between consecutive bounds."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The `MEASURES` of each text of a large_string array without nulls."""
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    count, filled = len(texts), np.diff(bounds) > 0

    def per_text(chosen: np.ndarray) -> np.ndarray:
        totals = np.zeros(count, dtype=np.int64)
        if filled.any():
            totals[filled] = np.add.reduceat(chosen, bounds[:-1][filled], dtype=np.int64)
        return totals

    spaces = SPACES[data]
    begins = ~spaces
    begins[1:] &= spaces[:-1]
    starts = bounds[:-1][filled]
    begins[starts] = ~spaces[starts]
    n_words = per_text(begins)
    word_at = np.flatnonzero(begins)
    text_of_word = np.repeat(np.arange(count), n_words)

    # Bytes of words only, so that each word ends where the next one begins.
    letters = data[~spaces]
    before = np.cumsum(spaces)[word_at] if len(word_at) else word_at
    words = codes(strings(letters, np.append(word_at - before, len(letters))))
    windows = words
    for step in range(1, WINDOW):
        windows = codes(windows[:-1] << 32 | words[step:])
    inside = np.flatnonzero(text_of_word[: len(windows)] == text_of_word[WINDOW - 1 :])
    found = codes(text_of_word[inside] << 32 | windows[inside])
    again = inside[np.bincount(found)[found] > 1] if len(found) else inside
    covered = np.zeros(len(words), dtype=bool)
    for step in range(WINDOW):
        covered[again + step] = True

    breaks = np.flatnonzero(data == ord("\n"))
    line_at = np.sort(np.append(bounds[:-1], breaks + 1))
    text_of_line = np.repeat(np.arange(count), per_text(data == ord("\n")) + 1)
    lines = codes(strings(data[data != ord("\n")], np.append(line_at - np.searchsorted(breaks, line_at), len(data) - len(breaks))))
    worded = np.diff(np.append(np.searchsorted(word_at, line_at), len(word_at))) > 0
    n_lines = np.bincount(text_of_line[worded], minlength=count)
    different = np.unique(text_of_line[worded] << 32 | lines[worded]) >> 32
    return {
        "n_words": n_words,
        "word_chars": per_text(~spaces & (data & 0xC0 != 0x80)),
        "n_symbols": per_text(SYMBOLS[data]),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(different, minlength=count),
        "n_repeat_words": np.bincount(text_of_word[covered], minlength=count),
        "n_capitals": per_text(CAPITALS[data]),
        "n_small_letters": per_text(SMALL_LETTERS[data]),
    }


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in runs of about `SLICE_BYTES`, a longer text on its own; nulls become empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    sizes, at = np.cumsum(np.asarray(pc.binary_length(texts))), 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, side="right")))
        yield texts.slice(at, upto - at)
        at = upto


def measured(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key` and the `MEASURES` of every document."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                values = [pa.array(v, pa.int64()) for v in measure(texts).values()]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *values], ["key", *MEASURES])
                at += len(texts)

    schema = rows.select("key").schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    return rows.mapInArrow(read, schema).withColumnRenamed("key", key)


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: `key`, its measurements, and the bits of the rules that it fails."""
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, (_, condition) in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured(docs, key, text).withColumn("failed", failed.cast("long"))


def policy_bits(version: str) -> int:
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def rejected(version: str) -> Column:
    """Whether a ledger row fails any rule of a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_bits(version))) != 0


def ablation(entries: DataFrame, version: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects and that would stay without it.

    Documents are counted by the bits that they fail, so no more than one row per combination is left to compare.
    """
    fails = entries.groupBy(F.col("failed").bitwiseAND(F.lit(policy_bits(version))).alias("bits")).agg(F.count("*").alias("documents"))
    names = [name for name, _ in RULES]
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).alias("bit")) for rule in POLICIES[version]])
    pairs = fails.select("bits", "documents", F.inline(rules))
    failing = F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("documents")).otherwise(0))
    alone = F.sum(F.when(F.col("bits") == F.col("bit"), F.col("documents")).otherwise(0))
    return pairs.groupBy("rule").agg(failing.alias("failing"), alone.alias("only_by_it"))


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base policy and of the newest one."""
    entries = saved(ledger(read_table(spark, tables, "documents")), "quality_ledger")
    verdicts = {"base_failed": rejected("base"), "kept": ~rejected("base") & ~rejected(list(POLICIES)[-1])}
    return entries.withColumns(verdicts)
