"""Conversion of in-flight doubles to the stored fixed-point type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.schemas import STORAGE_DECIMAL


def to_storage_decimal(x: Column) -> Column:
    """DECIMAL(20,8) of a double: its decimal form rounded half away from zero
    to 8 places. NaN, infinities and magnitudes of 10^12 or more (after
    rounding) give null."""
    return x.try_cast(STORAGE_DECIMAL)


def storable(x: Column) -> Column:
    """True when a double is null, NaN or fits DECIMAL(20,8); false for
    infinities and values too large to store."""
    return x.isNull() | F.isnan(x) | x.try_cast(STORAGE_DECIMAL).isNotNull()
