"""Column expressions used by the operators. All of them stay JVM-side."""

from domstat.functions.missing import MISSING_TOKENS, missing_to_null
from domstat.functions.numbers import parse_decimal, to_double, to_int
from domstat.functions.tsv import escape_text, format_double, unescape_field

__all__ = [
    "MISSING_TOKENS",
    "missing_to_null",
    "parse_decimal",
    "to_double",
    "to_int",
    "escape_text",
    "format_double",
    "unescape_field",
]
