"""Epoch-millisecond time bucketing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.schemas import MAX_PLAUSIBLE_MS, MIN_PLAUSIBLE_MS


def plausible_ms(ms: Column) -> Column:
    """True for an epoch-millisecond value in [2000-01-01, 2100-01-01) UTC."""
    return (ms >= F.lit(MIN_PLAUSIBLE_MS)) & (ms < F.lit(MAX_PLAUSIBLE_MS))


def bucket_start_ms(ms: Column, width_ms: int) -> Column:
    """Start of the epoch-aligned bucket of width ``width_ms`` holding ``ms``."""
    return ms - F.pmod(ms, F.lit(width_ms))
