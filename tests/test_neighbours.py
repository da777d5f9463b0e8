"""Neighbour search and merged buildings against plain Python, on buildings made up for the tests."""

import math
import random
from collections import Counter, defaultdict

from domstat.operators import components, duplicates, geography
from domstat.schema import HOUSE_COLUMNS, HOUSES
from pyspark.sql import functions as F


def building(number, latitude, longitude, locality=None, address="a", **more):
    values = {"house_id": str(number), "latitude": latitude, "longitude": longitude, "locality_name": locality, "address": address, **more}
    return tuple(values.get(c) for c in HOUSE_COLUMNS)


def metres(a, b):
    (p, q), (r, s) = ([math.radians(x) for x in point] for point in (a, b))
    return math.floor(2 * 6371 * math.asin(math.sqrt(min(1, math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))) * 1000)


def suggestion(point, places):
    found = sorted((metres(point, place), name) for place, name in places)[:5]
    votes, nearest = Counter(name for _, name in found), {}
    for m, name in found:
        nearest.setdefault(name, m)
    best = min(votes, key=lambda name: (-votes[name], nearest[name], name))
    return best, votes[best], found[0][0]


def test_suggested_localities(spark):
    r = random.Random(4)
    spots = [(r.gauss(55, 0.01), r.gauss(37, 0.01)) for _ in range(150)] + [(r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(40)]
    spots += [(10.0, 179.99), (10.0, -179.99), (90.0, 5.0), (-90.0, -180.0), (0.0, 180.0)]
    places = [(spot, r.choice("ABCD")) for spot in spots] + [((55.0, 37.0), "E")] * 7
    open_ = r.sample(spots, 60) + [(10.0, -180.0), (10.0, 180.0), (89.9, -170.0), (0.0, 0.0), (55.0, 37.0)]
    rows = [building(i, *spot, name) for i, (spot, name) in enumerate(places)] + [building(1000 + i, *spot) for i, spot in enumerate(open_)]
    rows += [building(2000, None, 1.0), building(2001, 91.0, 1.0), building(2002, 91.0, 1.0, "far"), building(1000, *open_[0])]
    houses = spark.createDataFrame(rows, HOUSES)
    got = geography.suggested_localities(houses).collect()
    assert len(got) == len(open_) + 3
    for row in got:
        number = int(row.house_id)
        want = suggestion(open_[number - 1000], places) if number < 2000 else (None,) * 3
        assert (row.suggested_locality, row.votes, row.nearest_m) == want
    alone = geography.suggested_localities(houses.filter("locality_name IS NULL")).collect()
    assert len(alone) == len(got) and {r.votes for r in alone} == {None}


def test_crowded_places_are_told_apart_by_smaller_cells(spark, monkeypatch):
    r = random.Random(5)
    places = [((55 + r.random() / 200, 37 + r.random() / 200), r.choice("ABCD")) for _ in range(3000)]
    open_ = [(55 + r.random() / 200, 37 + r.random() / 200) for _ in range(100)]
    compared, distance = spark.sparkContext.accumulator(0), geography.distance_km

    def counted(south, west, north, east):
        if str(north) == "Column<'_lat'>":
            south = F.udf(lambda x: (compared.add(1), x)[1], "double")(south)
        return distance(south, west, north, east)

    monkeypatch.setattr(geography, "distance_km", counted)
    frame = spark.createDataFrame([(*spot, name, 1) for spot, name in places], "latitude double, longitude double, name string, n long")
    near = geography.nearest_places(spark.createDataFrame(open_, "latitude double, longitude double"), frame).collect()
    assert 500 <= compared.value <= 100 * 300
    for point in open_:
        want = sorted((metres(point, place), name) for place, name in places)[:5]
        assert sorted((x.metres, x.name) for x in near if (x.latitude, x.longitude) == point for _ in range(x.n)) == want


def test_merged_buildings(spark):
    r = random.Random(6)
    rows = [building(r.randrange(40), r.choice([1.0, 2.0, None]), r.choice([1.0, 2.0]), r.choice(["A", None]), r.choice("abcdefgh"),
                     square=r.choice([None, 5.0]), population=r.choice([None, 3]), region=r.choice([None, "R"])) for _ in range(120)]
    rows += rows[:15] + [building("x", 1.0, 1.0)] + [(None, *rows[0][1:])]
    houses = spark.createDataFrame(rows, HOUSES)
    groups = components.same_building_groups(houses)
    group = {g.house_id: g.group_id for g in groups.collect()}
    members = defaultdict(list)
    for row in rows:
        if row[0] is not None:
            members[group[row[0]]].append(row)
    order = lambda row: (sum(v is None for v in row), [(v is None, 0 if v is None else v) for v in row])
    want = {}
    for building_id, found in members.items():
        found = sorted(found, key=order)
        first = list(found[0])
        if None not in first[1:3]:
            same = [row for row in found if row[1:3] == found[0][1:3]]
            first = [next((row[i] for row in same if row[i] is not None), None) for i in range(12)]
        want[building_id] = (*first, len(found), len({row[0] for row in found}))
    got = {row.building_id: tuple(row)[1:] for row in duplicates.merged_buildings(houses, groups).collect()}
    assert got == want
