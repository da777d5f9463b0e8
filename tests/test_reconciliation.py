"""The comparison of a loaded table with its source against plain Python."""

from collections import Counter, defaultdict

import pytest

from domstat.operators.reconciliation import load_differences
from domstat.plans import queries
from domstat.schema import HOUSE_COLUMNS


def differences(registry, table):
    sides = [defaultdict(Counter), defaultdict(Counter)]
    for side, rows in zip(sides, (registry, table), strict=True):
        for row in rows:
            side[row[0]][tuple(row)] += 1
    found = {}
    for key in sides[0].keys() | sides[1].keys():
        a, b = sides[0][key], sides[1][key]
        if a != b:
            changed = [c for i, c in enumerate(HOUSE_COLUMNS) if {r[i] for r in a} != {r[i] for r in b}] if a and b else []
            found[key] = (a.total(), b.total(), changed)
    return found


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_differences_equal_plain_python(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    table = queries.scan_escaped_tsv(spark, folder).select(*HOUSE_COLUMNS).collect()
    expected = differences(queries.houses(spark, folder).collect(), table)
    got = queries.load_reconciliation(spark, folder).collect()
    assert len(got) == len(expected) > 0
    assert {r[0]: tuple(r[1:]) for r in got} == expected


def test_repeats_count_and_equal_rows_are_absent(spark):
    schema = "house_id string, region string, square double"
    columns = ["house_id", "region", "square"]
    registry = spark.createDataFrame([("1", "a", 1.0), ("1", "a", 1.0), ("2", None, 2.0), (None, "a", 3.0), ("4", "a", 0.0)], schema)
    table = spark.createDataFrame([("1", "a", 1.0), ("2", "", 2.0), (None, "a", 3.0), ("5", "a", 0.0)], schema)
    got = {r[0]: tuple(r[1:]) for r in load_differences(registry, table, columns=columns).collect()}
    assert got == {"1": (2, 1, []), "2": (1, 1, ["region"]), "4": (1, 0, []), "5": (0, 1, [])}
    assert load_differences(registry, registry, columns=columns).isEmpty()
