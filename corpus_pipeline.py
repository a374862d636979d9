"""Documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables) whose result is written as Parquet and
read back as the next one's documents. All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import language, near_copies, packing, repeated_lines, source_mix
from candlewick.llm.corpus import in_file_order, read_table, saved
from candlewick.llm.tokens import tokenizer_path

#: Documents whose language is less certain than this are rejected.
LEAST_SCORE = 0.4
#: Documents that may have this share of their words in common are left for the search for near copies, which asks for more.
LIKELY_COPY = near_copies.SIMILARITY - 0.2


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents in no recognisable language; name the language of those that had none."""
    predicted = language.predict(docs, language.learn(docs))
    certain = predicted.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
    return certain.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_passages(docs: DataFrame, spare_copies: float | None = None) -> DataFrame:
    """Delete passages that come up earlier, in the same document or in any; documents with nothing left go."""
    shortened = repeated_lines.without_repeats(docs, spare_copies=spare_copies)
    left = shortened.filter("removed_lines = 0 OR text RLIKE '\\\\S'")
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Delete passages that come up earlier, but for those that a document shares with one it may be a near copy of.

    Without them, a copy would no longer be found as one, and its changed lines would be left over.
    """
    return without_passages(docs, spare_copies=LIKELY_COPY)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the least id of each class of near copies, then delete the passages spared for finding them."""
    return without_passages(saved(near_copies.without_near_copies(docs), "single_copies"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Lay the documents down in the order of the mix: part files and their rows follow it."""
    mixed = source_mix.mix(docs)
    return mixed.repartitionByRange("slot", "doc_id").sortWithinPartitions("slot", "doc_id").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents, in the order of the mix, into training sequences."""
    return packing.pack(in_file_order(docs), tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("repeated_lines", remove_repeated_lines),
    ("near_copies", keep_one_copy),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name)
    return docs
