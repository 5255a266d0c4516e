"""Numeric expressions: decimal text, exact rounding and 32-bit floats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text as exchanges send prices: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?\d+(\.\d+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(text: str | Column) -> Column:
    """The decimal value of plain decimal text, or null (e.g. for '-').

    Digits after the 18th place are cut off, which leaves rounding to fewer places exact.
    """
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), F.regexp_extract(t, r"^[+-]?\d+(\.\d{1,18})?", 0).try_cast("decimal(38,18)"))


def decimal_double(text: str | Column) -> Column:
    """The double nearest to plain decimal text, or null."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def round_half_away(dec: str | Column, places: int) -> Column:
    """Round an exact decimal half away from zero and return a double.

    Rounding the decimal (not its binary double) keeps 0.0625 -> 0.063 and
    2.6745 -> 2.675, as a person reading the text would round.
    """
    return F.round(_col(dec), places).cast("double")


def to_float32(x: str | Column) -> Column:
    """Round a double to the nearest 32-bit float."""
    return _col(x).cast("float")


def positive(x: str | Column) -> Column:
    """True for a finite number above 0."""
    return (_col(x) > 0) & (_col(x) < float("inf")) & ~F.isnan(_col(x))
