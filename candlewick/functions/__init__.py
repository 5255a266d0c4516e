"""Column expressions shared by the operators. All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from candlewick.functions.numeric import decimal_text, round_half_away, to_float32
from candlewick.functions.text import fx_time_text, iso_millis_text, is_json_object
from candlewick.functions.time import (
    epoch_micros,
    parse_instant,
    utc_date,
    window_end,
    window_start,
)

__all__ = [
    "decimal_text", "round_half_away", "to_float32",
    "fx_time_text", "iso_millis_text", "is_json_object",
    "epoch_micros", "parse_instant", "utc_date", "window_start", "window_end",
]
