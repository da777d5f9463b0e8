"""Comparison of a loaded table with the rows it was loaded from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domstat.schema import HOUSE_COLUMNS


def load_differences(registry: DataFrame, table: DataFrame, key: str = "house_id", columns=HOUSE_COLUMNS) -> DataFrame:
    """Ids whose rows differ between the two sides, repeats counted; NULL is one id.

    ``changed_columns`` names the columns whose distinct values differ, and is
    empty where one side lacks the id. Rows are compared by a hash of each
    column and counted before each shuffle, so an id with very many rows costs
    no single task.
    """
    hashes = F.array(*[F.xxhash64(F.col(c).isNull(), F.col(c)) for c in columns])

    def side(rows: DataFrame, registry_rows: int) -> DataFrame:
        return rows.select(key, hashes.alias("_hashes"), F.lit(registry_rows).alias("_registry"), F.lit(1 - registry_rows).alias("_table"))

    counts = [F.sum("_registry").alias("_registry"), F.sum("_table").alias("_table")]
    versions = side(registry, 1).unionByName(side(table, 0)).groupBy(key, "_hashes").agg(*counts)
    values = (
        versions.select(key, "_registry", "_table", (F.col("_registry") != F.col("_table")).alias("_differs"),
                        F.posexplode("_hashes").alias("_position", "_hash"))
        .groupBy(key, "_position", "_hash").agg(*counts, F.max("_differs").alias("_differs"))
    )
    one_sided = (F.col("_registry") == 0) != (F.col("_table") == 0)
    names = F.array(*[F.lit(c) for c in columns])
    changed = F.transform(F.array_sort("_changed"), lambda i: F.get(names, i))
    both = (F.col("registry_rows") > 0) & (F.col("table_rows") > 0)
    return (
        values.groupBy(key, "_position").agg(*counts, F.max("_differs").alias("_differs"), F.max(one_sided).alias("_one_sided"))
        .groupBy(key).agg(
            F.max("_registry").alias("registry_rows"), F.max("_table").alias("table_rows"), F.max("_differs").alias("_differs"),
            F.collect_list(F.when(F.col("_one_sided"), F.col("_position"))).alias("_changed"))
        .filter("_differs")
        .select(key, "registry_rows", "table_rows", F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    )
