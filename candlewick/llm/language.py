"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of character bigrams and trigrams, hashed into `BUCKETS`,
with all non-letters read as a space; a text's weights sum to one. Document frequencies
come from every training text. The regression is fitted by follow-the-regularised-leader
with elastic-net penalties on a bounded sample, and a temperature, chosen on sampled
texts left out of the fit, calibrates its probabilities. Prediction sees only the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from candlewick.llm.corpus import read_table

BUCKETS = 1 << 16
#: Labelled texts per language that the regression is fitted on, about.
SAMPLE_PER_LANGUAGE = 1_500
#: Every fifth sampled text sets the temperature instead.
CALIBRATION_SHARE = 5
#: Characters whose n-grams are held at once.
CHARS_PER_STEP = 1 << 18
#: The answer for texts without a letter.
UNDETERMINED = "und"

#: Feature weights are scaled so that typical texts have a norm near one.
FEATURE_SCALE = 20.0
LEARNING_RATE, SMOOTHING, L1, L2, PASSES = 0.5, 1.0, 0.002, 0.01, 4


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray  # by bucket
    weights: np.ndarray  # by bucket and language
    temperature: float


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """By code point: the lower-case letter, or 0 for what is no letter."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)], dtype=np.uint32)


def text_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(letters, starts) of all texts in a row, two spaces after each."""
    texts = texts.cast(pa.large_string()).fill_null("")
    lengths = np.asarray(pc.utf8_length(texts)).astype(np.int64) + 2
    flat = "".join(f"{t}\0\0" for t in texts.to_pylist()).encode("utf-32-le")
    return letters()[np.frombuffer(flat, dtype="<u4")], np.append(0, np.cumsum(lengths))


def ngram_buckets(chars: np.ndarray) -> np.ndarray:
    """Buckets of the bigram and the trigram that start at each but the last two characters; spaces alone give 0."""
    one, two, three = chars[:-2], chars[1:-1], chars[2:]
    pairs = one * np.uint32(0x9E3779B1) + two * np.uint32(0x85EBCA77)
    triples = one * np.uint32(0xC2B2AE3D) + two * np.uint32(0x27D4EB2F) + three * np.uint32(0x165667B1)
    hashed = np.stack([pairs, triples])
    hashed ^= hashed >> np.uint32(15)
    return (hashed * np.uint32(0x2C1B3C6D)) >> np.uint32(16)


def slices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, pa.Array]]:
    """The text column in runs of rows with about `CHARS_PER_STEP` bytes."""
    texts = batch.column(column)
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0)), dtype=np.int64)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + CHARS_PER_STEP, side="right")))
        yield at, texts.slice(at, upto - at)
        at = upto


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and the number of texts. Tasks send one count per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(BUCKETS + 1, dtype=np.int64), np.zeros(BUCKETS, dtype=np.uint8)
        for batch in batches:
            for _, some in slices(batch, 0):
                chars, starts = text_letters(some)
                for a, b in zip(starts[:-1], starts[1:]):
                    for at in range(a, b - 2, CHARS_PER_STEP):
                        seen[ngram_buckets(chars[at : min(at + CHARS_PER_STEP, b - 2) + 2]).ravel()] = 1
                    total[:BUCKETS] += seen
                    seen[:] = 0
                total[BUCKETS] += len(some)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(BUCKETS + 1, dtype=np.int64)
    frequencies[counts["bucket"].to_numpy(dtype=np.int64)] = counts["n"].to_numpy(dtype=np.int64)
    return frequencies[:BUCKETS], int(frequencies[BUCKETS])


def sampled_features(labelled: DataFrame, per_language: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """(language, buckets, counts) of about `per_language` texts of each language."""
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return []
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))))
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30) < shares[F.col("lang")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, some in slices(batch, 1):
                chars, starts = text_letters(some)
                found = [np.unique(ngram_buckets(chars[a:b]), return_counts=True) for a, b in zip(starts[:-1], starts[1:])]
                columns = [
                    batch.column(0).slice(row, len(some)),
                    pa.array([f[0].astype("<i4").tobytes() for f in found], type=pa.binary()),
                    pa.array([f[1].astype("<i4").tobytes() for f in found], type=pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "buckets", "counts"])

    sample = labelled.filter(drawn).select("lang", "text").mapInArrow(extract, "lang string, buckets binary, counts binary")
    rows = sample.limit(2 * per_language * len(sizes)).collect()
    return [(r["lang"], np.frombuffer(r["buckets"], "<i4"), np.frombuffer(r["counts"], "<i4")) for r in rows]


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def leader_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weights that minimise the regularised loss so far; L1 leaves the weak ones at zero."""
    step = (SMOOTHING + np.sqrt(n)) / LEARNING_RATE + L2
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / step)


def fit(examples: list[tuple[int, np.ndarray, np.ndarray]], languages: int) -> np.ndarray:
    """Follow-the-regularised-leader over (language, buckets, weights), in a fixed random order."""
    z, n = np.zeros((BUCKETS, languages)), np.zeros((BUCKETS, languages))
    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for k in order.permutation(len(examples)):
            label, at, x = examples[k]
            w = leader_weights(z[at], n[at])
            error = softmax(x @ w)
            error[label] -= 1
            gradient = np.outer(x, error)
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / LEARNING_RATE * w
            n[at] = grown
    return leader_weights(z, n)


def calibrate(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which the probabilities of held-back labels are most likely."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.25, 20, 121)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def learn(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on labelled documents (doc_id, text, lang).

    Rows with a null text or language are left out. `per_language` bounds the sample that the
    regression is fitted on; document frequencies cover every row. Without rows the model knows
    no language and finds every text undetermined.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    frequencies, texts = document_frequencies(labelled)
    idf = (np.log((1 + texts) / (1 + frequencies)) + 1).astype(np.float32)
    idf[0] = 0
    sample = sampled_features(labelled, per_language)
    languages = tuple(sorted({lang for lang, _, _ in sample}))
    examples = []
    for lang, buckets, counts in sample:
        x = counts * idf[buckets]
        if x.sum() > 0:
            examples.append((languages.index(lang), buckets, FEATURE_SCALE * x / x.sum()))
    held = examples[::CALIBRATION_SHARE]
    weights = fit([e for k, e in enumerate(examples) if k % CALIBRATION_SHARE], len(languages))
    logits = np.array([x @ weights[at] for _, at, x in held]).reshape(len(held), len(languages))
    temperature = calibrate(logits, np.array([label for label, _, _ in held], dtype=int))
    return LanguageModel(languages, idf, weights.astype(np.float32), temperature)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score, the calibrated probability, to documents with a `text`.

    Null texts and texts without a letter are `und` with score 0. Columns named lang_pred or
    score are replaced; repeated rows get the same answer, and ties go to the first language
    in alphabetical order.
    """
    names = [*model.languages, UNDETERMINED]
    table = np.column_stack([model.weights * model.idf[:, None], model.idf]).astype(np.float32)

    def totals(texts: pa.Array) -> np.ndarray:
        chars, starts = text_letters(texts)
        sums = np.zeros((len(texts), table.shape[1]))
        for at in range(0, len(chars) - 2, CHARS_PER_STEP):
            some = ngram_buckets(chars[at : at + CHARS_PER_STEP + 2])
            inside = starts[np.searchsorted(starts, at, side="right") : np.searchsorted(starts, at + some.shape[1])]
            edges = np.append(at, inside)
            owner = np.searchsorted(starts, edges, side="right") - 1
            for buckets in some:
                np.add.at(sums, owner, np.add.reduceat(table[buckets], edges - at))
        return sums

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            sums = np.concatenate([totals(some) for _, some in slices(batch, batch.schema.get_field_index("text"))])
            best, score = np.full(len(sums), len(names) - 1), np.zeros(len(sums))
            known = np.flatnonzero(sums[:, -1] > 0) if model.languages else np.zeros(0, dtype=int)
            chances = softmax(FEATURE_SCALE * sums[known, :-1] / sums[known, -1:] / model.temperature) if len(known) else np.zeros((0, 1))
            best[known], score[known] = chances.argmax(axis=1), chances.max(axis=1)
            columns = [*batch.columns, pa.array(names).take(pa.array(best)), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(answer, schema)


def held_out(doc_id: Column) -> Column:
    """One document in four, by a checksum of its id, is kept from training."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, learned from the documents not held out."""
    docs = read_table(spark, tables, "documents")
    model = learn(docs.filter(~held_out(F.col("doc_id"))))
    return predict(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")
