"""Strict reading of raw exchange trade messages.

A trade message is a JSON object with the case-sensitive keys ``t`` (trade
id), ``s`` (symbol), ``p`` (price), ``q`` (quantity), ``E`` (event time, ms)
and ``T`` (trade time, ms); ``t`` and ``T`` are different keys. The text is
parsed once into a VARIANT, which keeps key case and the JSON type of every
value, so a quoted number can be told from a bare one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw key of each trade field, in trade field order.
FEED_KEYS = [("trade_id", "t"), ("symbol", "s"), ("price", "p"), ("quantity", "q"),
             ("event_time_ms", "E"), ("trade_time_ms", "T")]
INTEGER_KEYS = ["t", "E", "T"]
NUMBER_KEYS = ["p", "q"]

# A string holding a decimal number, with optional exponent and surrounding
# white space, or NaN / Infinity in any letter case.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
NON_FINITE_TEXT = r"(?i)^\s*[+-]?(nan|infinity)\s*$"
INTEGER_TEXT = r"^-?[0-9]+\z"


def parse_message(value: Column) -> Column:
    """VARIANT holding the message when it is exactly one strict JSON value,
    else null. The text is parsed as an array's first element, followed by its
    own checksum; whatever ends the value or the array early loses that."""
    seal = F.xxhash64(value)
    sealed = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), seal, F.lit("]")))
    single = F.try_variant_get(sealed, "$[1]", "bigint") == seal
    return F.when(single & F.variant_get(sealed, "$[2]", "variant").isNull(), F.variant_get(sealed, "$[0]", "variant"))


def is_object(v: Column) -> Column:
    return v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")


def field(v: Column, key: str) -> Column:
    """The variant value under a top-level key: SQL null when the key is
    absent, a variant null when the key holds JSON null."""
    return F.variant_get(v, f"$['{key}']", "variant")


def json_type(x: Column) -> Column:
    return F.schema_of_variant(x)


# How each trade field is read, in trade field order.
FEED_KINDS = ["integer", "string", "number", "number", "integer", "integer"]


def typed_value(kind: str, raw: Column, jtype: Column, text: Column) -> Column:
    """The typed value of one raw field given its variant value, its JSON type
    and its text form; null when the value is not usable.

    integer: a JSON integer, or a string of an optional minus sign and digits,
    fitting 64 bits (fractions, exponents and overflow are rejected).
    number: a JSON number, or a string that wholly reads as a decimal number
    (exponent and surrounding white space allowed) or NaN / Infinity in any
    letter case.
    string: a JSON string, exactly as sent.
    """
    if kind == "integer":
        return (F.when(jtype == "BIGINT", F.variant_get(raw, "$", "bigint"))
                 .when((jtype == "STRING") & text.rlike(INTEGER_TEXT), text.try_cast("bigint")))
    if kind == "number":
        numeric_json = (jtype == "BIGINT") | (jtype == "DOUBLE") | jtype.startswith("DECIMAL")
        text_ok = text.rlike(DECIMAL_TEXT) | text.rlike(NON_FINITE_TEXT)
        return (F.when(numeric_json, F.try_variant_get(raw, "$", "double"))
                 .when((jtype == "STRING") & text_ok, F.trim(text).try_cast("double")))
    return F.when(jtype == "STRING", text)
