"""Token ids of whole text columns, with the `tokenizers` library and a word cache.

A tokenizer spends nearly all its time on words it has met before. `TokenEncoder`
therefore cuts an Arrow string array where every supported tokenizer cuts as well
(before a space or around a line break that follows a visible character), gives
each distinct piece to the library once, and gathers the ids back per text. The
result equals `Tokenizer.encode(text, add_special_tokens=False).ids`.

Supported are tokenizers whose pre-tokenizer ends a word at white space, as
byte-level and word-end BPE do. Null texts count as empty.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Pieces kept per worker process; the cache starts anew beyond it.
CACHED_PIECES = 600_000
#: Seconds without work after which a worker process gives up its encoders, as Spark keeps it for other tasks.
IDLE_SECONDS = 1.5
#: Pieces given to the library in one call.
PIECES_PER_CALL = 2_000
#: Keeps joined pieces apart.
MARKER = " 0"
#: Bytes of text encoded at once, which bounds the memory of the arrays involved.
BYTES_PER_SLICE = 16 << 20

BREAKS = np.zeros(256, dtype=bool)
BREAKS[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Byte positions at which a new piece may begin without changing any token."""
    visible = ~BREAKS[data]
    wide = np.flatnonzero(data >= 0x80)
    # Unicode white space takes two bytes (C2 85, C2 A0) or three (E1, E2 or E3 first).
    second, third = data[np.maximum(wide - 1, 0)], data[np.maximum(wide - 2, 0)]
    visible[wide[(second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3))]] = False
    begins = np.zeros(len(data) + 1, dtype=bool)
    spaces = np.flatnonzero(data[1:] == 32) + 1
    begins[spaces[visible[spaces - 1]]] = True
    lines = np.flatnonzero(data[1:-1] == 10) + 1
    plain = (data[lines + 1] > 32) & (data[lines + 1] < 0x7F)
    lines = lines[visible[lines - 1] & plain]
    begins[lines] = True
    begins[lines + 1] = True
    begins[text_starts] = True
    return np.flatnonzero(begins[:-1])


class TokenEncoder:
    """Encodes Arrow string arrays; one instance per worker process and tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        marker = self.tokenizer.encode(MARKER, add_special_tokens=False).ids
        self.marker_id = marker[0] if len(marker) == 1 else None
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool = np.zeros(1 << 16, dtype=np.uint32)
        self.used = 0
        self.starts = np.zeros(1 << 14, dtype=np.int64)
        self.lengths = np.zeros(1 << 14, dtype=np.int64)

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces. A call with one long text costs about half of one with many short texts, so pieces that begin
        with a space are joined by ``MARKER``, a word of one id that no such piece has."""
        joinable = [p for p in pieces if p[:1] == " " and "0" not in p] if self.marker_id is not None else []
        for at in range(0, len(joinable), PIECES_PER_CALL):
            some = joinable[at : at + PIECES_PER_CALL]
            ids = np.array(self.tokenizer.encode_batch_fast([MARKER.join(some)], add_special_tokens=False)[0].ids, dtype=np.uint32)
            marks = np.flatnonzero(ids == self.marker_id)
            self.keep(some, ids[ids != self.marker_id], np.diff(marks, prepend=-1, append=len(ids)) - 1)
        alone = [p for p in pieces if p not in self.known] if joinable else pieces
        for at in range(0, len(alone), PIECES_PER_CALL):
            some = alone[at : at + PIECES_PER_CALL]
            ids = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
            self.keep(some, np.fromiter(chain.from_iterable(ids), dtype=np.uint32, count=lengths.sum()), lengths)

    def keep(self, pieces: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        first, last = len(self.known), len(self.known) + len(pieces)
        self.pool = grown(self.pool, self.used + len(ids))
        self.pool[self.used : self.used + len(ids)] = ids
        self.starts, self.lengths = grown(self.starts, last), grown(self.lengths, last)
        self.lengths[first:last] = lengths
        self.starts[first:last] = self.used + np.cumsum(lengths) - lengths
        self.used += len(ids)
        self.known.update(zip(pieces, range(first, last)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): text i has ids[bounds[i]:bounds[i + 1]], as unsigned 32-bit integers."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if not len(texts) or offsets[-1] == offsets[0]:
            return np.zeros(0, dtype=np.uint32), np.zeros(len(texts) + 1, dtype=np.int64)
        data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        starts = piece_starts(data, offsets[:-1][offsets[:-1] < len(data)])
        bounds = np.append(starts, len(data))
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > CACHED_PIECES:
            self.forget()
        if new := [p for p in distinct if p not in self.known]:
            self.learn(new)
        place = np.fromiter(map(self.known.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        place = place[np.asarray(coded.indices)]
        lengths = self.lengths[place]
        ends = np.cumsum(lengths)
        source = np.repeat(self.starts[place] - (ends - lengths), lengths)
        source += np.arange(len(source))
        first_piece = np.searchsorted(starts, offsets)
        return self.pool[source], np.append(0, ends)[first_piece]


def encoded(path: str, texts: pa.Array, end_id: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Encode a text column slice by slice: yields (first row, ids, bounds).

    With `end_id`, every text is followed by that id.
    """
    idle.cancel()
    try:
        yield from encoded_slices(encoder(path), texts, end_id)
    finally:
        forget_when_idle()


def encoded_slices(tokenizer: TokenEncoder, texts: pa.Array, end_id: int | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    texts = texts.cast(pa.large_string()).fill_null("")
    sizes = np.cumsum(np.asarray(pc.binary_length(texts)))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(sizes, before + BYTES_PER_SLICE, side="right")))
        ids, bounds = tokenizer.encode(texts.slice(at, upto - at))
        if end_id is not None:
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
        yield at, ids, bounds
        at = upto


def grown(array: np.ndarray, size: int) -> np.ndarray:
    """The array with room for `size` items."""
    if size <= len(array):
        return array
    return np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), dtype=array.dtype)])


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """The worker process's encoder for a tokenizer file."""
    return TokenEncoder(path)


idle = Timer(IDLE_SECONDS, encoder.cache_clear)


def forget_when_idle() -> None:
    """Start to wait for further work. An encoder still in use stays with its user."""
    global idle
    idle.cancel()
    idle = Timer(IDLE_SECONDS, encoder.cache_clear)
    idle.daemon = True
    idle.start()
