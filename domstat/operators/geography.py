"""Buildings on the map: density grids, buildings far from their locality, and nearest neighbours.

All start from buildings with valid coordinates. Groups are aggregated by map
cell first, so that what one task holds depends on the map, not on how many
buildings a region or locality has.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domstat.workspace import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180
#: The neighbour search goes down from one cell of 512 degrees by 4 x 4 cells a step, at most to cells of 1/32768 degree (about 3 m).
FINEST_CELLS, STEPS = 1 << 15, 12
#: A level's cells are looked up in every task up to this number, else joined.
BROADCAST_ROWS = 200_000
#: Cells this fine (about 2 m) hold few distinct coordinates of one locality.
CELLS_PER_DEGREE = 1 << 16


def located(rows: DataFrame) -> DataFrame:
    """Rows with a latitude of -90 to 90 and a longitude of -180 to 180."""
    return rows.filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def density_cells(rows: DataFrame, deepest: int = 10, width: int = 16) -> DataFrame:
    """Count, total area and mean year per cell of square grids at zoom levels 0 to ``deepest``.

    Cells are ``width`` degrees wide at level 0 and half as wide at each
    further one. Rows are read and grouped once, at the deepest level; coarser
    cells add up finer ones.
    """
    finest = 2 ** deepest / width
    cells = located(rows).groupBy(
        F.floor(F.col("latitude") * finest).alias("_row"), F.floor(F.col("longitude") * finest).alias("_column"),
    ).agg(
        F.count(F.lit(1)).alias("_buildings"), F.sum("square").alias("_area"),
        F.sum("maintenance_year").alias("_years"), F.count("maintenance_year").alias("_dated"),
    )
    side = F.lit(float(width)) / F.pow(F.lit(2.0), F.col("zoom"))

    def edge(index: str) -> Column:
        return F.floor(F.col(index) / F.pow(F.lit(2.0), F.lit(deepest) - F.col("zoom"))) * side

    return (
        cells.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
        .groupBy("zoom", edge("_row").alias("south"), edge("_column").alias("west"))
        .agg(F.sum("_buildings").alias("buildings"), F.sum("_area").alias("total_area"),
             F.try_divide(F.sum("_years"), F.sum("_dated")).alias("mean_year"))
    )


def lower_medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact lower median of ``value`` (in degrees) for each group.

    Counts per small cell tell which cell holds the median; only the distinct
    values of that cell are then put in order.
    """
    counted = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_cell", F.floor(F.col(value) * CELLS_PER_DEGREE))
    group = Window.partitionBy(*keys)
    running = group.orderBy("_cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = (
        counted.groupBy(*keys, "_cell").agg(F.sum("_n").alias("_n"))
        .withColumns({"_upto": F.sum("_n").over(running), "_rank": F.ceil(F.sum("_n").over(group) / 2)})
        .filter((F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_n") < F.col("_rank")))
        .select(*keys, "_cell", (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank"))
    )
    inside = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        counted.join(middle, [*keys, "_cell"]).withColumn("_upto", F.sum("_n").over(inside))
        .filter(F.col("_upto") >= F.col("_rank")).groupBy(*keys).agg(F.min(value).alias(value))
    )


def distance_km(south: Column, west: Column, north: Column, east: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    a, b = F.radians(south), F.radians(north)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(east - west) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def misplaced(rows: DataFrame, farther_than_km: float = 50) -> DataFrame:
    """Buildings far from their locality's centre, the median latitude and longitude of its buildings."""
    place = ["region", "locality_name"]
    known = located(rows).filter(F.col("region").isNotNull() & F.col("locality_name").isNotNull()).select(
        "house_id", *place, "latitude", "longitude")
    axes = known.select(*place, F.explode(F.create_map(
        F.lit("latitude"), "latitude", F.lit("longitude"), "longitude")).alias("_axis", "_degrees"))
    centres = lower_medians(axes, [*place, "_axis"], "_degrees").groupBy(*place).agg(*[
        F.max(F.when(F.col("_axis") == c, F.col("_degrees"))).alias(f"_{c}") for c in ("latitude", "longitude")])
    away = distance_km(F.col("latitude"), F.col("longitude"), F.col("_latitude"), F.col("_longitude"))
    return (
        known.join(centres, place).withColumn("distance_km", away).filter(F.col("distance_km") > farther_than_km)
        .select("house_id", *place, "latitude", "longitude", "distance_km")
    )


def nearest_places(points: DataFrame, places: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` places nearest to each point, by whole metres, ties to the smaller name.

    ``points`` holds distinct latitude and longitude, ``places`` latitude,
    longitude, name and n, how often the place is there. Returns latitude,
    longitude, name, metres and n, the places' share of the ``k``.

    Places are counted in a grid of nested cells. A point starts at the cell
    that holds the whole map and goes down level by level. At each, the counts
    and the farthest corners of its cells say within which distance ``k`` places
    lie for certain; cells wholly beyond that are left behind. So a point meets
    few cells on each level, however far or crowded its neighbourhood is, and
    compares itself only with the places of the last few. The search ends at the
    level where a place shares its cell with fewer than ``k`` others on average,
    so that a denser map means smaller cells, not more places to compare.
    """
    ensure_checkpoint_dir(points.sparkSession)
    cell = lambda column, shift: F.floor((F.col(column) + shift) * FINEST_CELLS)
    held = places.select(
        "name", "n", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
        cell("latitude", 90).alias("row"), cell("longitude", 180).alias("column")).checkpoint()
    finest = held.groupBy("row", "column").agg(F.least(F.sum("n"), F.lit(k)).alias("count"), F.count(F.lit(1)).alias("places")).checkpoint()
    point = Window.partitionBy("latitude", "longitude")

    found = points.select("latitude", "longitude", F.lit(0).cast("long").alias("row"), F.lit(0).cast("long").alias("column"))
    for step in range(1, STEPS + 1):
        up = 2 * (STEPS - step)
        at = [F.shiftright(c, up).alias(c) for c in ("row", "column")]
        cells = finest.groupBy(*at).agg(F.least(F.sum("count"), F.lit(k)).alias("count"), F.sum("places").alias("places")).withColumns(
            {"_row": F.shiftright("row", 2), "_column": F.shiftright("column", 2)})
        width = 2 ** up / FINEST_CELLS
        together = F.sum(F.col("places").cast("double") * F.col("places")) / F.sum("places")
        number, crowd = cells.agg(F.count(F.lit(1)), together).first()
        if number <= BROADCAST_ROWS:
            cells = F.broadcast(cells)
        middle = [(F.col("row") + 0.5) * width - 90, (F.col("column") + 0.5) * width - 180]
        # From the middle along its parallel and then north or south: no place in the cell is farther.
        reach = KM_PER_DEGREE * width / 2 * (1 + F.greatest(F.cos(F.radians(middle[0])), F.lit(0.0)))
        away = distance_km(F.col("latitude"), F.col("longitude"), *middle)
        inside = F.sum("count").over(point.orderBy("farthest", "row", "column"))
        found = (
            found.withColumnsRenamed({"row": "_row", "column": "_column"}).join(cells, ["_row", "_column"])
            .select("latitude", "longitude", "row", "column", "count", (away - reach).alias("nearest"), (away + reach).alias("farthest"))
            .withColumn("enough", F.when(inside >= k, F.col("farthest")))
            .withColumn("enough", F.min("enough").over(point))
            # A metre more, as places in the same metre are ordered by name.
            .filter(F.col("enough").isNull() | (F.col("nearest") <= F.col("enough") + 0.002))
            .select("latitude", "longitude", "row", "column")
        )
        if (crowd or 0) <= k:
            break
    held = held.withColumns({c: F.shiftright(c, up) for c in ("row", "column")})
    metres = F.floor(distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")) * 1000)
    near = found.join(held, ["row", "column"]).groupBy("latitude", "longitude", "name", metres.alias("metres")).agg(F.sum("n").alias("n"))
    before = F.sum("n").over(point.orderBy("metres", "name")) - F.col("n")
    return near.withColumn("before", before).filter(F.col("before") < k).select(
        "latitude", "longitude", "name", "metres", F.least("n", k - F.col("before")).alias("n"))


def suggested_localities(rows: DataFrame, k: int = 5) -> DataFrame:
    """For each building without a locality the one that most of its ``k`` nearest neighbours with one have.

    Ties go to the locality with the nearest neighbour, then to the smaller
    name. Returns house_id, region, latitude, longitude, address,
    suggested_locality, votes and nearest_m; the last three are NULL without
    valid coordinates or neighbours.
    """
    open_ = rows.filter(F.col("locality_name").isNull()).select("house_id", "region", "latitude", "longitude", "address")
    places = located(rows).filter(F.col("locality_name").isNotNull()).groupBy(
        "latitude", "longitude", F.col("locality_name").alias("name")).agg(F.least(F.count(F.lit(1)), F.lit(k)).alias("n"))
    near = nearest_places(located(open_).select("latitude", "longitude").distinct(), places, k)
    best = (
        near.groupBy("latitude", "longitude", "name").agg(F.sum("n").alias("votes"), F.min("metres").alias("metres"))
        .groupBy("latitude", "longitude").agg(
            F.min(F.struct((-F.col("votes")).alias("less"), "metres", "name", "votes")).alias("best"), F.min("metres").alias("nearest_m"))
    )
    return open_.join(best, ["latitude", "longitude"], "left").select(
        *open_.columns, F.col("best.name").alias("suggested_locality"), F.col("best.votes").cast("int").alias("votes"), F.col("nearest_m").cast("long").alias("nearest_m"))
