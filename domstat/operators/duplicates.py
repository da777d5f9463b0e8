"""Repeated records and repeated ids.

Both checks aggregate in two steps: first by the whole record (collapsing
exact copies map-side), then by id. A hot id or a hot record therefore never
lands whole in one task; only its partial counts are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domstat.operators.cleaning import normalize_missing
from domstat.schema import HOUSE_COLUMNS


def exact_duplicate_rows(raw: DataFrame, columns=HOUSE_COLUMNS) -> DataFrame:
    """Distinct records occurring at least twice (NULL equals NULL), with their copies."""
    return (
        raw.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def duplicate_house_ids(raw: DataFrame, key: str = "house_id", columns=HOUSE_COLUMNS) -> DataFrame:
    """Ids in two or more records, with the number of distinct versions among them.

    Records are compared after the missing-token rule, all columns as text.
    """
    norm = normalize_missing(raw.select(*columns)).filter(F.col(key).isNotNull())
    # A missing field is left out of the JSON text, so it differs from any text.
    version = F.sha2(F.to_json(F.struct(*columns)), 256)
    return (
        norm.select(key, version.alias("_version")).groupBy(key, "_version")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(key)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("rows") >= 2)
    )


def merged_buildings(houses: DataFrame, groups: DataFrame) -> DataFrame:
    """One record for each real building, from all records of the ids that describe it.

    ``groups`` says which ids belong together, as from ``same_building_groups``.
    A building takes its record with the most known columns, ties to the
    smaller values in table order, NULL last. What that record lacks comes from
    the next ones at the same coordinates. Returns building_id, the twelve
    columns, merged_rows and merged_ids.

    Equal records are merged before the building's own are compared, and all
    comparisons are partial aggregations, so very many records of one building
    do not land in one task.
    """
    known = sum(F.col(c).isNotNull().cast("int") for c in HOUSE_COLUMNS)
    order = F.struct((-known).alias("fewer"), *[part for c in HOUSE_COLUMNS for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    records = (
        houses.filter(F.col("house_id").isNotNull()).groupBy(*HOUSE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .join(groups.select("house_id", F.col("group_id").alias("building_id")), "house_id")
        .select("building_id", "copies", order.alias("record"))
    )
    place = ["latitude", "longitude"]
    # Of each place of a building the value of every column in the first record that has one.
    by_place = records.groupBy("building_id", *[F.col(f"record.{c}").alias(c) for c in place]).agg(
        F.min("record").alias("first"), F.sum("copies").alias("copies"),
        *[F.expr(f"min_by(record.{c}, record) FILTER (WHERE record.{c} IS NOT NULL)").alias(f"any_{c}") for c in HOUSE_COLUMNS if c not in place])
    filled = F.struct("first", *[F.col(f"any_{c}") for c in HOUSE_COLUMNS if c not in place])
    ids = groups.select(F.col("group_id").alias("building_id"), F.col("group_size").alias("merged_ids")).distinct()
    best = by_place.groupBy("building_id").agg(F.min(filled).alias("best"), F.sum("copies").alias("merged_rows"))
    located = F.col("best.first.latitude").isNotNull() & F.col("best.first.longitude").isNotNull()

    def value(c):
        own = F.col(f"best.first.{c}")
        return own if c in place else F.coalesce(own, F.when(located, F.col(f"best.any_{c}")))

    return best.join(ids, "building_id").select(
        "building_id", *[value(c).alias(c) for c in HOUSE_COLUMNS], "merged_rows", "merged_ids")
