"""Text forms of ticks on the wire and JSON shape checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: JSON as its standard has it: no single quotes, no NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: str | Column, fields: str) -> Column:
    """An array with the one JSON object that the text is, or with null.

    The text is parsed once, as the element of an array, so that anything before
    or after the object makes it invalid.
    """
    parsed = F.from_json(F.concat(F.lit("["), _col(text), F.lit("]")), f"array<{fields}>", STRICT_JSON)
    return F.transform(F.array(parsed), lambda found: F.when(F.size(found) == 1, found[0]))


def json_text(value: str | Column) -> Column:
    """The text that a variant holds if it is a JSON string, else null."""
    v = _col(value)
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


# How numbers, booleans, arrays and objects look once they were read as text.
_NOT_TEXT = r"^(-?\d+(\.\d+)?([eE][+-]?\d+)?|true|false|[\[{].*)$"


def text_field(field: str | Column, name: str, text: str | Column) -> Column:
    """``field``, read as a string from the JSON object ``text``, if it is a JSON string there, else null.

    Only values that could be something else are looked up again with their type.
    """
    read = _col(field)
    return F.when(read.rlike(_NOT_TEXT), json_text(json_object(text, f"struct<{name}:variant>")[0][name])).otherwise(read)


def is_json_object(text: str | Column) -> Column:
    """True when the text is one complete JSON object and nothing else."""
    return json_object(text, "map<string,string>")[0].isNotNull()


def iso_millis_text(ts: str | Column) -> Column:
    """Coin-feed time text: ISO-8601 with milliseconds and '+00:00'."""
    return F.concat(F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("+00:00"))


def fx_time_text(ts: str | Column) -> Column:
    """FX-feed time text: 'yyyy-MM-dd HH:mm:ss+00:00', with sub-second digits
    (trailing zeros removed) after a dot only when the instant has any."""
    t = _col(ts)
    whole = F.date_format(t, "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.date_format(t, "SSSSSS"), "0+$", "")
    return F.concat(whole, F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
                    F.lit("+00:00"))
