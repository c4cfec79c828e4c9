"""Column-expression helpers shared by the operators (all JVM-side)."""

from eventide.functions.numbers import is_numeric_text, parse_number, strip_space
from eventide.functions.times import epoch_ms, iso_to_epoch_ms, utc_day, utc_iso_text

__all__ = [
    "epoch_ms",
    "is_numeric_text",
    "iso_to_epoch_ms",
    "parse_number",
    "strip_space",
    "utc_day",
    "utc_iso_text",
]
