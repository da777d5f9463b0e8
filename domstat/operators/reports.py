"""Statistics and rankings over the cleaned building table.

Group keys compare exactly as text and NULL forms its own group. Every
ranking breaks ties deterministically, so results do not depend on
partitioning. Aggregations use Spark's partial (map-side) aggregation, and
per-group top-k uses a row_number filter, which Spark turns into a
WindowGroupLimit before the shuffle, so a dominant region costs no skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from domstat.functions.missing import missing_to_null
from domstat.operators.cleaning import decade_bucket
from domstat.operators.quality import invalid_year_flag
from domstat.schema import TOP_HOUSES_COLUMNS

EXTREME_COLUMNS = ("region", "locality_name", "square", "maintenance_year")
EXTREME_TIES = ("house_id", "locality_name", "maintenance_year")


def mean_of(df: DataFrame, col: str = "maintenance_year", scale: int = 2, name: str = "avg_year") -> DataFrame:
    """Mean of the non-NULL values, rounded half up; NULL when there are none."""
    return df.agg(F.round(F.avg(col), scale).alias(name))


def exact_median(col: str) -> F.Column:
    """Lower median: the smallest value with at least half the values at or below it.

    ``percentile_disc`` keeps a value-to-count map per group, so its memory
    grows with the distinct values, not with the rows.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)")


def median_of(df: DataFrame, col: str = "maintenance_year", exact: bool = True, accuracy: int = 10000,
              name: str = "median_year") -> DataFrame:
    """Median as an observed value, never interpolated.

    ``exact=False`` uses the mergeable quantile sketch of ``percentile_approx``
    (one pass, bounded memory, rank error at most 1/accuracy).
    """
    value = exact_median(col) if exact else F.percentile_approx(col, 0.5, accuracy)
    return df.agg(value.cast(df.schema[col].dataType).alias(name))


def histogram(df: DataFrame, col: str = "maintenance_year", width: int = 10, name: str = "decade") -> DataFrame:
    """Rows per bucket of ``width``, ascending with the NULL bucket first."""
    return (
        df.select(decade_bucket(F.col(col), width).alias(name))
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col(name).asc_nulls_first())
    )


def top_groups(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` groups with most rows; ties go to the smaller key, NULL last."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col(key).asc_nulls_last())
        .limit(k)
    )


def top_k_per_group(df: DataFrame, group, order, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a list of Columns)."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def extreme_per_group(df: DataFrame, group: str = "region", measure: str = "square", largest: bool = True,
                      ties=EXTREME_TIES, columns=EXTREME_COLUMNS) -> DataFrame:
    """One row per group: the row with the largest (or smallest) ``measure``.

    Rows without a measure are dropped first, so a group with none is absent.
    Ties go to the smaller tie columns, NULL last. Ordered by group.
    """
    m = F.col(measure)
    order = [m.desc() if largest else m.asc()] + [F.col(t).asc_nulls_last() for t in ties]
    return (
        top_k_per_group(df.filter(m.isNotNull()), group, order, 1, "_rank")
        .select(*columns)
        .orderBy(F.col(group).asc_nulls_first())
    )


def first_n(df: DataFrame, order_by, n: int = 20) -> DataFrame:
    """First ``n`` rows of an ordered report (a display cap)."""
    return df.orderBy(*order_by).limit(n)


# The 25 largest houses above the threshold. Ties are broken by every output
# column so that the answer is unique.
TOP_HOUSES_QUERY = """
SELECT house_id, region, locality_name, address, square, maintenance_year, population
FROM {houses}
WHERE square > :min_square
ORDER BY square DESC, house_id ASC NULLS LAST, region ASC NULLS LAST, locality_name ASC NULLS LAST,
         address ASC NULLS LAST, maintenance_year ASC NULLS LAST, population ASC NULLS LAST
LIMIT {k}
"""


def top_houses(spark: SparkSession, houses: DataFrame, min_square: float = 60, k: int = 25) -> DataFrame:
    """SQL report: the ``k`` largest houses with area strictly above ``min_square``."""
    return spark.sql(
        TOP_HOUSES_QUERY, args={"min_square": float(min_square)}, houses=houses.select(*TOP_HOUSES_COLUMNS),
        k=int(k),
    )


def top_houses_per_region(houses: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest houses of each region, ranked 1..k."""
    order = [F.col("square").desc(), F.col("house_id").asc_nulls_last(), F.col("locality_name").asc_nulls_last()]
    return (
        top_k_per_group(houses.filter(F.col("square").isNotNull()), "region", order, k)
        .select("region", F.col("rank").cast("int"), "house_id", "locality_name", "square")
    )


def top_localities_per_region(houses: DataFrame, k: int = 10) -> DataFrame:
    counts = houses.groupBy("region", "locality_name").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("locality_name").asc_nulls_last()]
    return top_k_per_group(counts, "region", order, k).select(
        "region", F.col("rank").cast("int"), "locality_name", "count"
    )


def year_stats_by_region(houses: DataFrame) -> DataFrame:
    y = F.col("maintenance_year")
    return houses.groupBy("region").agg(
        F.count(F.lit(1)).alias("houses"),
        F.round(F.avg(y), 2).alias("avg_year"),
        exact_median("maintenance_year").cast("int").alias("median_year"),
        F.count_if(invalid_year_flag(y)).alias("invalid_years"),
    )


def decade_counts_by_region(houses: DataFrame, width: int = 10) -> DataFrame:
    return (
        houses.select("region", decade_bucket(F.col("maintenance_year"), width).alias("decade"))
        .groupBy("region", "decade")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def region_profile(houses: DataFrame) -> DataFrame:
    s, y = F.col("square"), F.col("maintenance_year")
    return houses.groupBy("region").agg(
        F.count(F.lit(1)).alias("houses"),
        F.count(s).alias("with_area"),
        F.sum(s).alias("total_area"),
        F.min(s).alias("min_area"),
        F.max(s).alias("max_area"),
        F.avg(s).alias("mean_area"),
        F.min(y).alias("min_year"),
        F.max(y).alias("max_year"),
    )


def area_quantiles_by_region(houses: DataFrame, quantiles=(0.25, 0.5, 0.75, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate area quantiles per region from a mergeable sketch.

    Each value is an observed area whose rank is within n/accuracy of the
    exact rank; the sketch is merged across partitions, never gathered.
    """
    q = F.percentile_approx("square", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (
        houses.filter(F.col("square").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("n_areas"), q.alias("_q"))
        .select("region", "n_areas", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
    )


def distinct_localities_by_region(houses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct locality names per region."""
    return houses.groupBy("region").agg(F.approx_count_distinct("locality_name", rsd).alias("localities"))


def shared_coordinates(houses: DataFrame) -> DataFrame:
    """Exact coordinate pairs held by two or more distinct house ids."""
    return (
        houses.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("house_id").isNotNull())
        .groupBy("latitude", "longitude")
        .agg(F.count_distinct("house_id").alias("houses"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("houses") >= 2)
    )


def top_management_companies(houses: DataFrame, k: int = 10) -> DataFrame:
    return (
        houses.filter(F.col("communal_service_id").isNotNull())
        .groupBy("communal_service_id")
        .agg(F.count(F.lit(1)).alias("count"), F.count_distinct("region").alias("regions"))
        .orderBy(F.col("count").desc(), F.col("communal_service_id").asc())
        .limit(k)
    )


def spelling_variants(raw: DataFrame, column: str, key_name: str) -> DataFrame:
    """Names that differ only in case or surrounding white space.

    The key is the name trimmed of white space (Unicode) and lower-cased.
    One row per key with two or more raw spellings: spellings, rows, and the
    spelling with most rows (ties to the smaller text). Counts per raw
    spelling are aggregated first, so the second step works on one row per
    spelling.
    """
    name = missing_to_null(F.col(column))
    per_spelling = (
        raw.select(name.alias("name"))
        .filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn(key_name, F.lower(F.regexp_replace("name", r"(?U)^\s+|\s+$", "")))
    )
    return (
        per_spelling.groupBy(key_name)
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("n").alias("rows"),
            F.min(F.struct((-F.col("n")).alias("neg"), F.col("name").alias("r"))).alias("_main"),
        )
        .filter(F.col("spellings") >= 2)
        .select(key_name, "spellings", "rows", F.col("_main.r").alias("main_spelling"))
    )


def region_spelling_variants(raw: DataFrame) -> DataFrame:
    """Region names written in several ways that differ only in case or white space."""
    return spelling_variants(raw, "region", "region_key")


def locality_spelling_variants(raw: DataFrame) -> DataFrame:
    """Locality names written in several ways that differ only in case or white space.

    Localities are compared across regions, as the name alone is what the
    locality rankings group by.
    """
    return spelling_variants(raw, "locality_name", "locality_key")


# A description states the construction year as four digits followed by this phrase.
STATED_YEAR_PATTERN = r"(\d{4}) года постройки"


def description_year_mismatch(houses: DataFrame) -> DataFrame:
    """Rows whose description states a year other than the year column (or it is missing)."""
    stated = F.regexp_extract("description", STATED_YEAR_PATTERN, 1)
    y = F.col("maintenance_year")
    return (
        houses.select("house_id", "maintenance_year", F.when(stated != "", stated.cast("int")).alias("stated_year"))
        .filter(F.col("stated_year").isNotNull() & (y.isNull() | (y != F.col("stated_year"))))
    )


#: How descriptions name the company that manages a building.
COMPANY_PATTERN = r"(?s)под управлением (.*?»)"


def company_names(houses: DataFrame) -> DataFrame:
    """Per management-company id the name that most of its buildings' descriptions state.

    Returns communal_service_id, company_name (ties to the smaller name, NULL if
    none is stated), stating_rows, names (how many different ones are stated)
    and rows. Rows are first counted by id and name, so that a company with very
    many buildings is no hot spot.
    """
    stated = F.regexp_extract("description", COMPANY_PATTERN, 1)
    counted = (
        houses.filter(F.col("communal_service_id").isNotNull())
        .groupBy("communal_service_id", F.when(stated != "", stated).alias("name")).agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("less"), "name")))
    return counted.groupBy("communal_service_id").agg(
        best.alias("best"), F.count("name").alias("names"), F.sum("n").alias("rows")
    ).select(
        "communal_service_id", F.col("best.name").alias("company_name"),
        F.coalesce(-F.col("best.less"), F.lit(0)).cast("long").alias("stating_rows"), "names", "rows")
