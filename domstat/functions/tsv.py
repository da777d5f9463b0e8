"""Escaped tab-separated text, the bulk-load interchange format.

One line per row, fields joined by tabs, NULL written as ``\\N``. In text,
backslash, tab, LF and CR are written ``\\\\``, ``\\t``, ``\\n``, ``\\r``, so a
line never holds a raw tab inside a field or any line break.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARK = "\\N"

# Escape table, applied in this order; the backslash must come first.
ESCAPES = (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def escape_text(col: Column) -> Column:
    """Escaped text; values without any character to escape are passed through."""
    out = col
    for raw, escaped in ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    needs = F.lit(False)
    for raw, _ in ESCAPES:
        needs = needs | col.contains(raw)
    return F.when(needs, out).otherwise(col)


def unescape_field(col: Column) -> Column:
    """Decode one field: exactly ``\\N`` is NULL, escapes are undone.

    The field is split on escaped backslashes first, so ``\\\\n`` decodes to a
    backslash followed by 'n' rather than to a line feed. Any other backslash
    is kept as it is. Fields without a backslash (the common case) skip the
    decoding work.
    """
    pieces = F.split(col, r"\\\\", -1)

    def undo(piece: Column) -> Column:
        for raw, escaped in ESCAPES[1:]:
            piece = F.replace(piece, F.lit(escaped), F.lit(raw))
        return piece

    decoded = F.when(col.contains("\\"), F.array_join(F.transform(pieces, undo), "\\")).otherwise(col)
    return F.when(col != F.lit(NULL_MARK), decoded)


def format_double(col: Column) -> Column:
    """Shortest round-tripping decimal text of a double, in the usual float style.

    Plain notation with at least one fractional digit (2661.1, 60.0, -12.5)
    for magnitudes in [1e-4, 1e16); exponent form otherwise (1e+16, 2.5e-05).
    Built from Spark's own double-to-string cast, rearranged with string
    functions. That cast can give digits too many for very large and very
    small values, so there the first of 15, 16 and 17 significant digits that
    reads back as the same double is taken.
    """
    s = col.cast("string")
    size = F.abs(col)
    for places in (16, 15, 14):
        digits = F.format_string(f"%.{places}E", col)
        s = F.when(((size >= 1e16) | (size < 1e-290)) & (size > 0) & (size < float("inf")) & (digits.try_cast("double") == col), digits).otherwise(s)
    sci = s.contains("E")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).try_cast("int")
    sign = F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    # In exponent form the mantissa starts with a non-zero digit, so trimming
    # trailing zeros leaves at least one digit.
    raw_digits = F.replace(F.replace(mantissa, F.lit("-"), F.lit("")), F.lit("."), F.lit(""))
    digits = F.rtrim(raw_digits, F.lit("0"))
    n = F.length(digits)
    int_len = exponent + 1
    big_plain = F.when(
        n <= int_len,
        F.concat(sign, digits, F.repeat(F.lit("0"), int_len - n), F.lit(".0")),
    ).otherwise(
        F.concat(sign, F.substr(digits, F.lit(1), int_len), F.lit("."), F.substr(digits, int_len + 1, n))
    )
    small_plain = F.concat(sign, F.lit("0.000"), digits)
    magnitude = F.abs(exponent).cast("string")
    exp_text = F.concat(
        F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exponent) < 10, F.concat(F.lit("0"), magnitude)).otherwise(magnitude),
    )
    sci_text = F.concat(
        sign,
        F.substr(digits, F.lit(1), F.lit(1)),
        F.when(n > 1, F.concat(F.lit("."), F.substr(digits, F.lit(2), n))).otherwise(F.lit("")),
        F.lit("e"),
        exp_text,
    )
    return (
        F.when(~sci, s)
        .when((exponent >= 7) & (exponent < 16), big_plain)
        .when(exponent == -4, small_plain)
        .otherwise(sci_text)
    )
