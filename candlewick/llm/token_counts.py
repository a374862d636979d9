"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Documents arrive in batches of changes: an `insert` or a `revise` gives a document's current
text, a `delete` withdraws it. A batch is committed in two steps. First its documents are
tokenized and set against the ledger, which holds each live document's count; the signed
differences are summed into one small delta per group. Then ledger and delta are written to
folders of their own, and a marker names the batch as committed. Totals are the sum of the
committed deltas.

A batch that was committed before is skipped, and one that broke off midway left no marker,
so committing it again replaces what it wrote. No total is ever counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.tokens import encoded

CHANGES = ("insert", "revise", "delete")
GROUP = ["source", "lang", "tokenizer"]
LEDGER = "doc_id long, source string, lang string, tokenizer string, tokens long, batch long, live boolean"
DELTA = "source string, lang string, tokenizer string, documents long, tokens long, batch long"
COMMITS = "batch long, rows long"


def with_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add `tokens`, the number of tokens of `text`, and drop the text. Null texts have none."""
    kept = [c for c in docs.columns if c not in ("text", "tokens")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [np.diff(bounds) for _, _, bounds in encoded(tokenizer, batch.column(len(kept)))]
            tokens = np.concatenate(lengths) if lengths else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(tokens, type=pa.int64())], [*kept, "tokens"])

    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select(*kept, F.col("text").cast("string").alias("text")).mapInArrow(count, f"{types}, tokens long")


class TokenRollup:
    """Totals under one folder for one tokenizer version."""

    def __init__(self, spark: SparkSession, folder: str, tokenizer: str, version: str):
        self.spark, self.folder, self.tokenizer, self.version = spark, folder, tokenizer, version
        for name, schema in (("ledger", LEDGER), ("deltas", DELTA), ("commits", COMMITS)):
            spark.createDataFrame([], schema).write.partitionBy("batch").mode("ignore").parquet(f"{folder}/{name}")

    def committed(self) -> DataFrame:
        return self.spark.read.schema(COMMITS).parquet(f"{self.folder}/commits")

    def read(self, name: str, schema: str) -> DataFrame:
        """Rows that committed batches wrote."""
        rows = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        return rows.join(F.broadcast(self.committed().select("batch")), "batch", "left_semi")

    def replace(self, df: DataFrame, name: str, batch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={batch}")

    def commit(self, batch: int, changes: DataFrame) -> bool:
        """Apply a batch of changes (change, doc_id, source, lang, text); False if it had been committed.

        Batches are committed in ascending order: one older than the newest is refused, as it would undo later changes.

        A document that a batch names more than once takes a row with a text before a withdrawal,
        and of several the one that sorts last by change, source, language and token count.
        Inserting a live document revises it; revising an absent one inserts it; deleting an absent
        one changes nothing. Null texts count no token, null sources and languages form groups of
        their own, rows without doc_id or with another change are ignored.
        """
        known, newest = self.committed().agg(F.max(F.col("batch") == batch), F.max("batch")).first()
        if known:
            return False
        if newest is not None and batch < newest:
            raise ValueError(f"batch {batch} is older than batch {newest}, which is committed")
        rows = changes.filter(F.col("doc_id").isNotNull() & F.col("change").isin(*CHANGES)).select(
            "doc_id", "change", "source", "lang", F.when(F.col("change") != "delete", F.col("text")).alias("text")
        )
        last = F.max(F.struct(F.col("change") != "delete", "change", "source", "lang", "tokens")).alias("row")
        now = with_token_counts(rows, self.tokenizer).groupBy("doc_id").agg(last).select(
            "doc_id", F.col("row.source").alias("source"), F.col("row.lang").alias("lang"),
            F.lit(self.version).alias("tokenizer"), F.col("row.tokens").alias("tokens"), (F.col("row.change") != "delete").alias("live"),
        )
        self.replace(now, "ledger", batch)

        written = self.spark.read.schema(LEDGER).parquet(f"{self.folder}/ledger/batch={batch}").drop("batch")
        newest = F.max_by(F.struct("source", "lang", "tokenizer", "tokens", "live"), "batch").alias("row")
        known = self.read("ledger", LEDGER).join(written.select("doc_id"), "doc_id", "left_semi")
        before = known.groupBy("doc_id").agg(newest).select("doc_id", "row.*")
        signed = written.withColumn("sign", F.lit(1)).unionByName(before.withColumn("sign", F.lit(-1))).filter("live")
        delta = signed.groupBy(*GROUP).agg(F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
        self.replace(delta.filter("documents != 0 OR tokens != 0"), "deltas", batch)
        self.replace(written.agg(F.count("*").alias("rows")), "commits", batch)
        return True

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents and tokens of all live documents."""
        sums = self.read("deltas", DELTA).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.filter("documents != 0 OR tokens != 0")
