"""The wire record: one UTF-8 JSON object per trade on the message log."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.schemas import TRADE_FIELDS, TRADE_SCHEMA


#: The payload as the first of two elements, of which the second holds its checksum.
SEALED_SCHEMA = T.ArrayType(T.StructType([*TRADE_SCHEMA.fields, T.StructField("seal", T.LongType())]))


def parse_wire(value: Column) -> Column:
    """Parse a binary or string wire payload into a struct of the six trade
    fields. Permissive: a missing key, a JSON null or a value of the wrong
    JSON type gives a null field; an unparseable payload gives all six fields
    null. The bytes are read as UTF-8 with invalid sequences replaced, so a bad
    byte inside the symbol does not void the record.

    Spark's reader is lenient in two rare cases, which ``checked_trade``
    corrects: it reads the strings "NaN" and "Infinity" as numbers, and
    returns the JSON text of a non-string symbol."""
    text = value.cast("string")
    seal = F.xxhash64(text)
    sealed = F.concat(F.lit("["), text, F.lit(',{"seal":'), seal, F.lit("}]"))
    parsed = F.from_json(sealed, SEALED_SCHEMA, {"allowSingleQuotes": "false"})
    # One value and its seal: anything after the value, or a bracket that closes the array early, spoils that.
    whole = F.filter(F.array(parsed), lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1))["seal"] == seal))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


# JSON types of the values that need a second look.
RECHECK_SCHEMA = "symbol VARIANT, price VARIANT, quantity VARIANT"
# Text Spark returns for a symbol that was a number, boolean, object or array.
JSON_LITERAL_TEXT = r'^(-?[0-9]|true$|false$|[{\["]|[+-]?(NaN|INF|Infinity)$)'


def _is_json_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin("BIGINT", "DOUBLE") | t.startswith("DECIMAL")


def checked_trade(parsed: Column, text: Column) -> Column:
    """The parsed fields with the JSON type enforced where Spark's reader is
    lenient: a non-finite price or quantity must have been a bare JSON number,
    and a symbol that reads like a JSON literal must have been a JSON string.
    Only such rare values are parsed again (as VARIANT, which keeps the JSON
    type); every other value passes through."""
    again = F.from_json(text, RECHECK_SCHEMA)

    def number(name):
        c = parsed[name]
        odd = F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
        return F.when(odd & ~_is_json_number(again[name]), F.lit(None).cast("double")).otherwise(c).alias(name)

    symbol = parsed["symbol"]
    odd_symbol = symbol.rlike(JSON_LITERAL_TEXT)
    symbol = (F.when(odd_symbol & ~F.coalesce(F.schema_of_variant(again["symbol"]) == "STRING", F.lit(False)), F.lit(None).cast("string"))
              .otherwise(symbol).alias("symbol"))
    return F.struct(parsed["trade_id"].alias("trade_id"), symbol, number("price"), number("quantity"),
                    parsed["event_time_ms"].alias("event_time_ms"), parsed["trade_time_ms"].alias("trade_time_ms"))


def _bare_non_finite(json_text: Column) -> Column:
    # Spark writes non-finite doubles as the strings "NaN" / "Infinity";
    # the wire format carries them as bare JSON tokens.
    return F.regexp_replace(
        json_text, r'"(price|quantity)":"(NaN|Infinity|-Infinity)"', "\"$1\":$2")


def encode_wire() -> Column:
    """JSON text of the six trade fields of the current row (nulls kept as null)."""
    payload = F.to_json(F.struct(*[F.col(c) for c in TRADE_FIELDS]), {"ignoreNullFields": "false"})
    return _bare_non_finite(payload)
