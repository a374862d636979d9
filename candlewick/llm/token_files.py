"""Token-id files: one zstandard frame per document and a trailing seek table.

A file is a row of independent zstandard frames, each holding token ids as
little-endian unsigned 32-bit integers; any zstandard decoder reads the whole file as
one stream of ids. Two skippable frames follow, which decoders pass over: the documents'
ids with their number of frames, and a seek table in the public seekable-zstandard
layout (compressed size, plain size and the low 32 bits of the XXH64 checksum of each
frame, then a 9-byte footer). A reader fetches the tables from the file's end and then
only the frames of the documents it wants.

Files are written by tasks over ranges of doc_id. Each attempt writes a file of its own,
and the manifest, itself a Parquet table, names those of the attempts that succeeded; a
task that runs again after an executor was lost leaves an unnamed file at worst.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.corpus import read_table
from candlewick.llm.tokens import encoded, tokenizer_path
from candlewick.plans.work import run_folder

END_ID = 2
#: Ids in one frame; longer documents take several.
FRAME_IDS = 1 << 24
#: Documents without an id are stored under this one and read back as null.
NO_ID = -(1 << 63)

DOCUMENTS_MAGIC, SEEK_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80

MANIFEST = "path string, first_doc long, last_doc long, documents long, tokens long"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path in it for a local path or a URI (file, hdfs, s3, gs)."""
    if path.startswith("file:"):
        path = "/" + path[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(path)


class TokenFileWriter:
    """Writes documents' ids to one file, frame by frame."""

    def __init__(self, path: str):
        store, inner = open_store(path)
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        self.out = store.open_output_stream(inner, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames, self.documents = bytearray(), bytearray()

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        count = max(1, -(-len(ids) // FRAME_IDS))
        for at in range(count):
            data = ids[at * FRAME_IDS : (at + 1) * FRAME_IDS].astype("<u4").tobytes()
            frame = self.compressor.compress(data)
            self.out.write(frame)
            self.frames += struct.pack("<III", len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF)
        self.documents += struct.pack("<qI", doc_id, count)

    def close(self) -> None:
        self.out.write(struct.pack("<II", DOCUMENTS_MAGIC, len(self.documents)) + self.documents)
        footer = struct.pack("<IBI", len(self.frames) // 12, WITH_CHECKSUMS, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SEEK_MAGIC, len(self.frames) + len(footer)) + self.frames + footer)
        self.out.close()


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        store, inner = open_store(path)
        self.file = store.open_input_file(inner)
        size = self.file.size()
        count, flags, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC or flags != WITH_CHECKSUMS:
            raise ValueError(f"{path} has no seek table")
        table = size - 9 - 12 * count
        frames = np.frombuffer(self.file.read_at(12 * count, table), dtype="<u4").reshape(-1, 3)
        self.sizes, self.checks = frames[:, 1].astype(np.int64), frames[:, 2]
        self.at = np.append(0, np.cumsum(frames[:, 0], dtype=np.int64))
        start = int(self.at[-1]) + 8
        listed = np.frombuffer(self.file.read_at(table - 8 - start, start), dtype=[("doc", "<i8"), ("frames", "<u4")])
        self.doc_ids = listed["doc"]
        self.first_frame = np.append(0, np.cumsum(listed["frames"], dtype=np.int64))
        self.decompressor = zstandard.ZstdDecompressor()

    def ids(self, place: int) -> bytes:
        """The ids of the document at `place` in the file, as bytes; checks each frame."""
        parts = []
        for k in range(self.first_frame[place], self.first_frame[place + 1]):
            frame = self.file.read_at(int(self.at[k + 1] - self.at[k]), int(self.at[k]))
            data = self.decompressor.decompress(frame, max_output_size=int(self.sizes[k]))
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.checks[k]:
                raise ValueError(f"frame {k} is damaged")
            parts.append(data)
        return b"".join(parts)

    def places(self, doc_id: int) -> range:
        """Places of a document's rows: none, one, or more where its id was repeated."""
        return range(*np.searchsorted(self.doc_ids, [doc_id, doc_id + 1]))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode documents (doc_id, text) and write them in ascending doc_id order.

    Returns the manifest: path, first_doc, last_doc, documents and tokens of each file.
    Null texts count as empty, and every document ends with `end_id`. Null doc_ids come
    first; rows with the same doc_id are all kept, in order of their text. Other columns are ignored.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, writer, documents, tokens = TaskContext.get(), None, 0, 0
        path = f"{folder}/files/tokens-{task.partitionId():06d}-{task.taskAttemptId()}.zst"
        for batch in batches:
            names = np.asarray(batch.column(0))
            for row, ids, bounds in encoded(tokenizer, batch.column(1), end_id):
                if writer is None:
                    writer, first = TokenFileWriter(path), int(names[0])
                for k in range(len(bounds) - 1):
                    writer.add(int(names[row + k]), ids[bounds[k] : bounds[k + 1]])
                documents, tokens, last = documents + len(bounds) - 1, tokens + len(ids), int(names[row + len(bounds) - 2])
        if writer is not None:
            writer.close()
            columns = [[path], [first], [last], [documents], [tokens]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in MANIFEST.split(", ")])

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """All documents of the files: doc_id, `start` (ids of all documents before it) and its `ids`."""
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"), "first_doc")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file, size, rows = TokenFile(path), 0, []
                for place, doc_id in enumerate(file.doc_ids.tolist()):
                    ids = file.ids(place)
                    rows.append((None if doc_id == NO_ID else doc_id, start, ids))
                    start, size = start + len(ids) // 4, size + len(ids)
                    if size > 8 << 20:
                        yield document_batch(rows)
                        size, rows = 0, []
                yield document_batch(rows)

    return files.repartitionByRange(max(1, manifest.count()), "first_doc").mapInArrow(read, "doc_id long, start long, ids binary")


def document_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], type=t) for k, (_, t) in enumerate(types)], [n for n, _ in types])


def read_requested(manifest: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ids of the documents that `wanted` (doc_id) names; only their frames are read.

    Each wanted id is matched to the files whose range covers it. Ids that no file holds give no row.
    """
    covers = F.col("doc_id").between(F.col("first_doc"), F.col("last_doc"))
    places = wanted.select("doc_id").distinct().join(manifest.select("path", "first_doc", "last_doc"), covers)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            for doc_id, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if at != path:
                    path, file = at, TokenFile(at)
                for place in file.places(doc_id):
                    yield pa.RecordBatch.from_arrays([pa.array([doc_id]), pa.array([file.ids(place)], type=pa.binary())], ["doc_id", "ids"])

    return places.select("doc_id", "path").repartition("path").sortWithinPartitions("path", "doc_id").mapInArrow(read, "doc_id long, ids binary")


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's ids to token files, read them back, and list where each lies with its checksum."""
    docs = read_table(spark, tables, "documents")
    manifest = write_token_files(docs, run_folder(spark, "token_files"), tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(manifest).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
