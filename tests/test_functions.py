import random
import struct

import pytest
from pyspark.sql import functions as F

from domstat.functions.csvtext import csv_field_count
from domstat.functions.missing import MISSING_TOKENS, missing_to_null
from domstat.functions.numbers import parse_decimal, to_double, to_int
from domstat.functions.tsv import escape_text, format_double, unescape_field
from domstat.operators.cleaning import decade_bucket


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_missing_tokens_exact(spark):
    vals = list(MISSING_TOKENS) + ["-", "н/д", " nan", "Nan", None, "x"]
    got = [r[0] for r in one_col(spark, vals).select(missing_to_null(F.col("v"))).collect()]
    assert got == [None] * len(MISSING_TOKENS) + ["-", "н/д", " nan", "Nan", None, "x"]


def test_to_int_truncates_and_rejects_junk(spark):
    vals = ["1953", "1953.0", " 1953", "1953.9", "-3.7", "1e3", "abc", "н/д", "—", "3000000000", "1.5d", "0x1p3",
            "NaN", "12 ", "+5", None, "2147483647.9", "-2147483648.5"]
    got = [r[0] for r in one_col(spark, vals).select(to_int(F.col("v"))).collect()]
    assert got == [1953, 1953, 1953, 1953, -3, 1000, None, None, None, None, None, None,
                   None, 12, 5, None, 2147483647, -2147483648]


def test_to_double_rejects_nan_and_infinity(spark):
    vals = ["44.706720000000004", "NaN", "Infinity", "1e400", "-0.5", ".5", "5.", "1,5", "\t7\t"]
    got = [r[0] for r in one_col(spark, vals).select(to_double(F.col("v"))).collect()]
    assert got == [44.706720000000004, None, None, None, -0.5, 0.5, 5.0, None, 7.0]


def test_parse_decimal_locale_forms(spark):
    vals = ["2 661.10", "2 661,10", "1 234 567,8", "1,234.50", "—", "NaN", "1 234,5", "60.00", "0", "-12.5", "1e3"]
    got = [r[0] for r in one_col(spark, vals).select(parse_decimal(F.col("v"))).collect()]
    assert got == [2661.1, 2661.1, 1234567.8, None, None, None, None, 60.0, 0.0, -12.5, 1000.0]


def test_decade_bucket(spark):
    got = [r[0] for r in one_col(spark, [1949, 1950, 1959, None, -3], "int").select(decade_bucket(F.col("v"))).collect()]
    assert got == [1940, 1950, 1950, None, -10]


def test_escape_round_trip_adversarial(spark):
    # Made-up strings covering every escape and their combinations.
    pieces = ["\\", "\t", "\n", "\r", "\\N", "N", "n", "t", "\\\\", "\r\n", "a", "ё", '"', " "]
    rnd = random.Random(7)
    vals = ["", "\\N", None] + ["".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 8))) for _ in range(400)]
    df = one_col(spark, vals)
    enc = df.select("v", F.coalesce(escape_text(F.col("v")), F.lit("\\N")).alias("e"))
    rows = enc.select("v", "e", unescape_field(F.col("e")).alias("d")).collect()
    for r in rows:
        assert "\t" not in r.e and "\n" not in r.e and "\r" not in r.e
        assert r.d == r.v


def test_format_double_matches_shortest_repr(spark):
    rnd = random.Random(11)
    vals = [2661.1, 60.0, -12.5, 1e16, 2.5e-05, 1e-4, 0.001, 1e7, 12345678.5, 9999999999999998.0, 0.0, -0.0,
            44.706720000000004, 1.5e300, 5e-324, 123456789012345.6, 0.00012345]
    for _ in range(3000):
        bits = rnd.getrandbits(64)
        v = struct.unpack("d", struct.pack("Q", bits))[0]
        if v == v and abs(v) != float("inf"):
            vals.append(v)
    vals += [rnd.uniform(-1e9, 1e9) for _ in range(2000)] + [round(rnd.uniform(0, 10000), 2) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(format_double(F.col("v"))).collect()]
    wrong = [(v, g) for v, g in zip(vals, got) if g != repr(v)]
    # Every output must read back as the same double.
    assert all(float(g) == v for v, g in zip(vals, got))
    # Shortest digits come from the JVM's double-to-text; allow only rare non-shortest outputs.
    assert len(wrong) <= len(vals) * 0.001, wrong[:5]
    assert all(len(g) > len(repr(v)) for v, g in wrong)


@pytest.mark.parametrize("text,count", [
    ("a,b,c", 3), ("", 1), ('a,"b,c",d', 3), ('"x ""y"", z",1', 2), (',,', 3), ('a,\t"q,w",e', 3),
])
def test_csv_field_count(spark, text, count):
    assert one_col(spark, [text]).select(csv_field_count(F.col("v"))).first()[0] == count
