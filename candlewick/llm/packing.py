"""Cost-balanced packing of documents into training sequences.

A sequence costs its tokens times a linear term plus, for each document piece in
it, a quadratic attention term. Documents are taken in descending length, and each
goes to the cheapest sequence that still has room for it. Only a document that fits
nowhere is cut.

Each task packs the rows of its own input partition in groups of `GROUP_SEQUENCES`
sequences, so no text is shuffled, and the order of the partitions carries over to
the sequences. Files are not read in their order: where it matters (as after a source
mix), `corpus.in_file_order` restores it first. A group's sequences hold exactly its
tokens: all are full but a last few, whose lengths are powers of two, which need no
padding either.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.corpus import read_table
from candlewick.llm.tokens import encoded, tokenizer_path

#: Sequences packed together; bounds a task's memory.
GROUP_SEQUENCES = 512
#: Attention cost of a token pair relative to the cost of one token in the linear
#: layers, for a model about 4,096 wide.
PAIR_COST = 1 / (6 * 4096)
#: Appended to each document.
END_ID = 2

SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def capacities(tokens: int, length: int) -> np.ndarray:
    """Sequence lengths that hold `tokens` without padding: full ones, then powers of two."""
    full, rest = divmod(tokens, length)
    powers = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
    return np.array([length] * full + powers, dtype=np.int64)


def assign(lengths: np.ndarray, length: int, pair_cost: float = PAIR_COST) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) for documents of the given lengths."""
    room = capacities(int(lengths.sum()), length)
    size, cost = room.copy(), np.zeros(len(room))
    waiting = [(-min(int(n) - at, length), doc, at) for doc, n in enumerate(lengths) for at in range(0, int(n), length)]
    heapq.heapify(waiting)
    pieces = []
    while waiting:
        negative, doc, start = heapq.heappop(waiting)
        n = -negative
        fits = np.where(room >= n, cost, np.inf)
        to = int(np.argmin(fits))
        if fits[to] == np.inf:
            to = int(np.argmax(room))
            heapq.heappush(waiting, (int(room[to]) - n, doc, start + int(room[to])))
            n = int(room[to])
        pieces.append((doc, start, n, to, int(size[to] - room[to])))
        room[to] -= n
        cost[to] += n + pair_cost * n * n
    return pieces


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = END_ID) -> DataFrame:
    """Pack documents (doc_id, text) into sequences of at most `length` tokens.

    Returns one row per piece: doc_id; `start`, the document's tokens before the piece;
    its `length`; `doc_tokens`, with the end id; `sequence_id`; `offset` in the sequence;
    and `ids`, its token ids as little-endian unsigned 32-bit integers. Each token lies in
    exactly one piece. Null and empty texts consist of the end id. Repeated rows are packed
    as often as they occur, null ids stay null, other columns are ignored, and an empty table gives no row.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def packed(ids: list[np.ndarray], names: list, first: int) -> tuple[pa.RecordBatch, int]:
        lengths = np.array([len(x) for x in ids])
        pieces = sorted(assign(lengths, length), key=lambda p: (p[3], p[4]))
        doc, start, n, sequence, offset = map(np.array, zip(*pieces))
        columns = [
            pa.concat_arrays(names).take(pa.array(doc)),
            pa.array(start), pa.array(n), pa.array(lengths[doc]), pa.array(first + sequence), pa.array(offset),
            pa.array([ids[d][s : s + k].tobytes() for d, s, k in zip(doc, start, n)], type=pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", *(c.split()[0] for c in SCHEMA.split(", "))]), int(sequence[-1]) + 1

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        ids, names, tokens = [], [], 0
        for batch in batches:
            for row, found, bounds in encoded(tokenizer, batch.column(1), end_id):
                at = 0
                while at < len(bounds) - 1:
                    room = length * GROUP_SEQUENCES - tokens
                    upto = min(len(bounds) - 1, max(at + 1, int(np.searchsorted(bounds, bounds[at] + room))))
                    ids += [found[bounds[i] : bounds[i + 1]].astype("<u4") for i in range(at, upto)]
                    names.append(batch.column(0).slice(row + at, upto - at))
                    tokens += int(bounds[upto] - bounds[at])
                    at = upto
                    if tokens >= length * GROUP_SEQUENCES:
                        result, used = packed(ids, names, first)
                        yield result
                        first, ids, names, tokens = first + used, [], [], 0
        if ids:
            yield packed(ids, names, first)[0]

    return docs.mapInArrow(tasks, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SCHEMA}")


def packed_documents(spark, tables: str) -> DataFrame:
    """Every document of the corpus packed into 4,096-token sequences, with a checksum per piece."""
    pieces = pack(read_table(spark, tables, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
