"""The managed building table: create, fully reload, store sorted."""

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from domstat.operators.cleaning import conform
from domstat.operators.quality import required_null_flag
from domstat.schema import HOUSES_DDL, REQUIRED_COLUMNS, SORT_KEY


class RequiredColumnError(ValueError):
    """Rows with NULL in a required column were found in strict mode."""


TABLE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def create_table(spark: SparkSession, name: str, location: str, ddl: str = HOUSES_DDL) -> None:
    """Create the typed Parquet table at ``location`` if it does not exist."""
    if not TABLE_NAME.match(name):
        raise ValueError(f"not a table name: {name!r}")
    where = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION '{where}'")


def sorted_by_key(df: DataFrame, keys=SORT_KEY) -> DataFrame:
    """Range-partition and sort by ``keys`` so files are stored in key order.

    The id is part of the range key, so one dominant region is split over
    several partitions instead of one.
    """
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_sorted(df: DataFrame, path: str, keys=SORT_KEY) -> None:
    """Store rows as Parquet ordered by ``keys`` (text order for text keys)."""
    sorted_by_key(conform(df), keys).write.mode("overwrite").parquet(path)


def count_required_nulls(df: DataFrame, required=REQUIRED_COLUMNS) -> int:
    return df.agg(F.count_if(required_null_flag(required))).first()[0]


def reload_table(df: DataFrame, name: str, strict: bool = False, sort: bool = True) -> int:
    """Full refresh: replace the table's rows with ``df``, by column position.

    Returns the number of rows with NULL in a required column; they are kept
    and counted during the write itself. With ``strict`` they are counted
    first and, if any, nothing is written and an error is raised. Running it
    twice leaves one copy of the rows.
    """
    rows = conform(df)
    if strict:
        bad = count_required_nulls(rows)
        if bad:
            raise RequiredColumnError(f"{bad} rows have NULL in a required column {REQUIRED_COLUMNS}")
    if sort:
        rows = sorted_by_key(rows)
    # Observed above the range partitioning, whose sampling job would
    # otherwise count the rows a second time.
    observation = Observation("reload")
    rows = rows.observe(observation, F.count_if(required_null_flag(REQUIRED_COLUMNS)).alias("required_null_rows"))
    rows.write.insertInto(name, overwrite=True)
    return observation.get["required_null_rows"]


def reload_by_place(df: DataFrame, name: str, strips: int = 4, tiles: int = 4, seed: int = 1) -> int:
    """Full refresh as ``reload_table``, with near buildings in one file, so that a map window reads few files.

    The located rows are cut into ``strips`` of latitude and each strip into
    ``tiles`` of longitude, all of about equal row counts; each tile is one
    file. Rows on a cut, such as many at one spot, are spread over the tiles
    that meet there. Rows without a valid position go to files of their own.
    """
    rows = conform(df)
    located = F.coalesce(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180), F.lit(False))
    row = F.struct(*rows.columns)
    spots = rows.select(row.alias("row"), "latitude", "longitude", located.alias("located"), F.rand(seed).alias("u"), F.rand(seed + 1).alias("v"))

    def cuts(column: str, parts: int):
        return F.percentile_approx(F.when(F.col("located"), F.col(column)), [i / parts for i in range(1, parts)], 100_000).alias("cuts")

    def part(column: str, found, spread: str):
        below = F.size(F.filter(found, lambda c: c < F.col(column)))
        upto = F.size(F.filter(found, lambda c: c <= F.col(column)))
        return (below + F.floor(F.col(spread) * (upto - below + 1))).cast("int")

    whole = spots.agg(F.count_if("located").alias("located"), F.count_if(~F.col("located")).alias("others"), cuts("latitude", strips)).first()
    in_strips = spots.withColumn("strip", F.when(F.col("located"), part("latitude", F.lit(whole["cuts"] or [0.0]), "u")))
    by_strip = {r["strip"]: r["cuts"] for r in in_strips.filter("located").groupBy("strip").agg(cuts("longitude", tiles)).collect()}
    # Files of rows without a position get no larger than the others.
    rest = max(1, min(strips * tiles, -(-whole["others"] * strips * tiles // max(whole["located"], 1))))
    strip_cuts = F.element_at(F.lit([by_strip.get(i) or [0.0] for i in range(strips)]), F.col("strip") + 1)
    tile = F.when(F.col("located"), F.col("strip") * tiles + part("longitude", strip_cuts, "v")).otherwise(
        strips * tiles + F.floor(F.col("u") * rest).cast("int"))
    placed = in_strips.withColumn("tile", tile).repartitionById(strips * tiles + rest, "tile").select("row.*")
    return reload_table(placed.sortWithinPartitions("latitude", "longitude"), name, sort=False)
