"""Column expressions shared by the jobs: field splitting, strict number
parsing, whitespace stripping, time bucketing and title decoding."""

from quadrant.functions.sketches import approx_distinct
from quadrant.functions.text import (
    digits_to_long,
    field,
    percent_decode_nfc,
    strip_c0,
    strip_trailing_cr,
)
from quadrant.functions.time import floor_to_seconds, minute_start

__all__ = [
    "approx_distinct",
    "digits_to_long", "field", "percent_decode_nfc", "strip_c0", "strip_trailing_cr",
    "floor_to_seconds", "minute_start",
]
