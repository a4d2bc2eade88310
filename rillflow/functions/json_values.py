"""Column expressions that read fields out of JSON message text.

Messages arrive as JSON text whose numbers are sometimes quoted.  Parsing
to VARIANT keeps each value's JSON type, so an integer field can accept a
JSON integer and, where a rule allows it, a string of digits, while
rejecting decimals, blanks and other text.  Everything here stays a
JVM-side expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as an integer: unsigned digits, or digits with an optional sign.
UNSIGNED_DIGITS = r"^[0-9]+\z"
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# A plain decimal number written as text.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


# Epoch milliseconds of the years 1 to 9999, the range of SQL timestamps.
FIRST_MS, LAST_MS = -62135596800000, 253402300799999


def epoch_in_range(ms: Column) -> Column:
    """The epoch milliseconds, or null where no timestamp can hold them."""
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def parse_in_array(text: Column) -> Column:
    """VARIANT array of the text's JSON value and a zero, for ``only_value``.

    The parser stops after the first value it reads.  Inside an array, whatever
    follows breaks the array or changes its length.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))


def only_value(wrapped: Column) -> Column:
    """The text's JSON value, or null if anything else followed it."""
    alone = (F.try_variant_get(wrapped, "$[1]", "int") == 0) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_whole_json(text: Column) -> Column:
    """VARIANT of the text, or null when it is not one valid JSON value."""
    return only_value(parse_in_array(text))


# Everything up to the next number outside a string, then that number.  The
# quantifiers never backtrack, so long texts need no deep recursion.
NEXT_NUMBER = (r'(?s)\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
               r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,}\]])')


def quote_numbers(text: Column) -> Column:
    """JSON text with every number turned into a string, spelled as it was.

    Parsers normalise numbers (``42.00`` becomes ``42``); as strings they keep
    their spelling.  Text that is not valid JSON does not become valid.
    """
    return F.regexp_replace(text, NEXT_NUMBER, '$1"$2"')


def json_type(doc: Column, path: str) -> Column:
    """JSON type name of one field ('BIGINT', 'STRING', 'OBJECT<...>', ...)."""
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def is_object(doc: Column, path: str = "$") -> Column:
    return F.coalesce(json_type(doc, path).startswith("OBJECT"), F.lit(False))


def integer_value(value: Column, signed_text: bool = False) -> Column:
    """A 64-bit integer given as a JSON integer or as digit text.

    ``signed_text`` also accepts a leading ``+`` or ``-`` in quoted digits.
    Anything else (decimals, blanks, words, null, missing) gives null.
    """
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    pattern = SIGNED_DIGITS if signed_text else UNSIGNED_DIGITS
    return (F.when(kind == "BIGINT", F.try_variant_get(value, "$", "bigint"))
            .when((kind == "STRING") & text.rlike(pattern), text.try_cast("bigint")))


def json_text(doc: Column, path: str) -> Column:
    """A text field; JSON null or a missing field gives null."""
    return F.try_variant_get(doc, path, "string")


def json_number(value: Column) -> Column:
    """Double of a VARIANT value that is a JSON number or plain decimal text."""
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    numeric = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return (F.when(numeric, F.try_variant_get(value, "$", "double"))
            .when((kind == "STRING") & text.rlike(PLAIN_DECIMAL), text.try_cast("double")))


def json_raw_text(value: Column) -> Column:
    """A VARIANT value as text: strings unquoted, numbers as JSON, null as null."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
            .when(kind != "VOID", F.to_json(value)))
