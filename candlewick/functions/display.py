"""Display formatting for the dashboard's headline figures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_DATA = "No Data"
TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def price_text(price: Column) -> Column:
    """Price rounded to two decimals (half to even on the double's exact value)
    with thousands separators, e.g. 1,234,567.89."""
    return F.format_number(price.cast("double"), 2)


def time_text(ts: Column) -> Column:
    """Timestamp as UTC text with six fraction digits."""
    return F.date_format(ts, TIME_TEXT_FORMAT)
