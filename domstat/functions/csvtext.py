"""Helpers for CSV record text (comma-separated, double-quoted fields)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field that opens with a quote, after white space at most, with doubled
# quotes inside; quotes further on in a field are text. Possessive quantifiers
# keep the regex engine from recursing on long quoted descriptions.
QUOTED_SECTION = r'(?<=^|,)[ \t]*"[^"]*+(?:""[^"]*+)*+"'

# Options that make Spark's CSV parser read registry records: quoted fields
# with doubled quotes, white space before a field (including a tab before an
# opening quote) skipped, trailing white space kept, empty fields NULL.
CSV_RECORD_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def csv_field_count(text: Column) -> Column:
    """Number of comma-separated fields in one CSV record's text."""
    return F.size(F.split(F.regexp_replace(text, QUOTED_SECTION, ""), ",", -1))
