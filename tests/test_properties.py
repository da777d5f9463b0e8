"""Property checks: lenient number parsing against a Python statement of the rule, and report invariants."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from domstat.functions.numbers import parse_decimal, to_double, to_int
from domstat.plans import queries

RULE = re.compile(r"[ \t\n\x0b\f\r]*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)[ \t\n\x0b\f\r]*", re.ASCII)


def ref_double(text):
    if text is None:
        return None
    m = RULE.fullmatch(text)
    if not m:
        return None
    v = float(m.group(1))
    return v if math.isfinite(v) else None


def ref_int(text):
    v = ref_double(text)
    if v is None:
        return None
    t = math.trunc(v)
    return t if -(2**31) <= t < 2**31 else None


texts = st.lists(
    st.one_of(
        st.none(),
        st.text(alphabet="0123456789+-.eE ,\tNaIfdx", max_size=12),
        st.from_regex(r"\A ?[+-]?[0-9]{1,12}(\.[0-9]{0,6})?([eE][+-]?[0-9]{1,3})? ?\Z"),
    ),
    min_size=50, max_size=200,
)


@settings(max_examples=8, deadline=None)
@given(texts)
def test_numbers_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(to_double(F.col("v")).alias("d"), to_int(F.col("v")).alias("i"),
                     parse_decimal(F.col("v")).alias("s")).collect()
    for v, r in zip(values, rows):
        assert r.d == ref_double(v), v
        assert r.i == ref_int(v), v
        s = None if v is None else ref_double(v.replace(" ", "").replace(",", "."))
        assert r.s == s, v


def test_decade_counts_sum_to_rows(spark, sf001):
    total = queries.count_rows(spark, sf001).first()[0]
    assert queries.count_by_decade(spark, sf001).agg(F.sum("count")).first()[0] == total
    per_region = queries.decade_counts_by_region(spark, sf001).groupBy("region").agg(F.sum("count").alias("n"))
    houses = queries.region_profile(spark, sf001).select("region", "houses")
    assert per_region.join(houses, per_region["region"].eqNullSafe(houses["region"])).filter("n != houses").count() == 0


def test_profile_counts_sum_to_rows(spark, sf001):
    total = queries.count_rows(spark, sf001).first()[0]
    for r in queries.column_missing_profile(spark, sf001).collect():
        assert r.null_values + r.token_values + r.unparsable_values + r.present_values == total
