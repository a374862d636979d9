"""Context-triggered piecewise fingerprints of documents.

A hash rolls over the last seven bytes of a text and ends a chunk wherever its low bits
are all ones, so chunk borders depend on nearby text alone and survive edits elsewhere.
Each chunk leaves two signature characters. A fingerprint holds the signatures at three
successive block sizes (average chunk lengths, each twice the one before), the smallest
being the finest that yields at most `LONGEST_SIGNATURE` chunks:

    <block size>:<signature>:<signature at twice the size>:<signature at four times>

Two fingerprints are compared at the finest block size they share, by the edit distance
of their signatures. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

WINDOW = 7
LONGEST_SIGNATURE = 64
LEVELS = 3
#: Bytes hashed at once; chunks may span steps.
BYTES_PER_STEP = 1 << 20
SYMBOLS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)


def window_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the last seven bytes at each position (fewer at the start)."""
    last = data.astype(np.uint64)
    filled, pairs = last.copy(), 1
    while pairs < WINDOW:
        step = min(pairs, WINDOW - pairs)
        filled[step:] = filled[step:] | (filled[:-step] << np.uint64(8 * step)) if len(filled) > step else filled[step:]
        pairs += step
    filled &= np.uint64((1 << 8 * WINDOW) - 1)
    filled = (filled + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    filled ^= filled >> np.uint64(32)
    return filled * np.uint64(0xD6E8FEB86659FD93)


def fingerprint_text(text: str | None) -> str:
    """The fingerprint of one text; a null text counts as empty."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    # Level by position: how many low bits of the trigger are ones, so larger blocks' borders are among the smaller ones'.
    levels, sums, ends = [], [], []
    lowest, total = 0, np.uint64(0)
    for at in range(0, len(data), BYTES_PER_STEP):
        from_ = max(0, at - WINDOW + 1)
        hashes = window_hashes(data[from_ : at + BYTES_PER_STEP])[at - from_ :]
        trigger = (hashes >> np.uint64(32)).astype(np.uint32)
        borders = np.flatnonzero((trigger & np.uint32((1 << lowest) - 1)) == np.uint32((1 << lowest) - 1))
        running = np.cumsum(hashes, dtype=np.uint64) + total
        total = running[-1]
        ones = ~trigger[borders]
        levels.append(np.where(ones == 0, 32, np.log2((ones & (~ones + np.uint32(1))).astype(np.float64) + (ones == 0))).astype(np.int64))
        sums.append(running[borders])
        ends.append(borders + at)
        # Once too many borders have been seen at a level, it can't be the finest one.
        seen = np.concatenate(levels)
        while lowest < 32 and (seen >= lowest).sum() >= LONGEST_SIGNATURE:
            lowest += 1
        keep = seen >= lowest
        levels, sums, ends = [seen[keep]], [np.concatenate(sums)[keep]], [np.concatenate(ends)[keep]]
    if not len(data):
        return "1" + ":" * LEVELS
    level, mark, end = levels[0], sums[0], ends[0]
    signatures = []
    for bits in range(lowest, lowest + LEVELS):
        at = level >= bits
        closed = mark[at]
        if not at.any() or end[at][-1] != len(data) - 1:
            closed = np.append(closed, total)
        chunk = np.diff(closed, prepend=np.uint64(0))
        chunk ^= chunk >> np.uint64(29)
        chunk = (chunk * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(52)
        signatures.append(np.column_stack([SYMBOLS[chunk >> np.uint64(6)], SYMBOLS[chunk & np.uint64(63)]]).tobytes().decode())
    return ":".join([str(1 << lowest), *signatures])


def signature_likeness(a: str, b: str) -> float:
    """1 less the share of chunks to insert or delete to turn one signature into the other."""
    left, right = [a[k : k + 2] for k in range(0, len(a), 2)], [b[k : k + 2] for k in range(0, len(b), 2)]
    if not left or not right:
        return float(left == right)
    places: dict[str, int] = {}
    for k, chunk in enumerate(left):
        places[chunk] = places.get(chunk, 0) | 1 << k
    # Bit-parallel longest common subsequence: zeros of `row` mark its steps.
    every = row = (1 << len(left)) - 1
    for chunk in right:
        met = row & places.get(chunk, 0)
        row = (row + met | row - met) & every
    common = len(left) - row.bit_count()
    return 2 * common / (len(left) + len(right))


def fingerprint_likeness(a: str, b: str) -> float:
    """Likeness of two fingerprints from 0 to 1; 0 where their block sizes are too far apart."""
    if a == b:
        return 1.0
    (size_a, *left), (size_b, *right) = a.split(":"), b.split(":")
    shift = int(size_a).bit_length() - int(size_b).bit_length()
    if abs(shift) >= LEVELS:
        return 0.0
    return signature_likeness(left[max(0, -shift)], right[max(0, shift)])


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column. Null and empty texts have the same one; equal texts always do."""

    def each(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint_text)

    return F.pandas_udf(each, StringType())(F.coalesce(text.cast("string"), F.lit("")))


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprint columns, from 0 (nothing shared) to 1 (equal); null where either is null."""

    def each(left: pd.Series, right: pd.Series) -> pd.Series:
        found = [None if x is None or y is None else fingerprint_likeness(x, y) for x, y in zip(left, right)]
        return pd.Series(found, dtype="float64")

    return F.pandas_udf(each, DoubleType())(a, b)
