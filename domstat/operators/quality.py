"""Data-quality checks over the raw and cleaned building table.

Each check is one aggregation pass; checks that are reported together are
computed in a single pass over the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domstat.functions.missing import MISSING_TOKENS, missing_to_null
from domstat.operators.cleaning import clean_columns
from domstat.schema import HOUSE_COLUMNS, REQUIRED_COLUMNS, TEXT_COLUMNS

EMPTY_ROW_COLUMNS = ("house_id", "latitude", "longitude")


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def _all_null(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNull()
    return cond


def _any_null(cols) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | c.isNull()
    return cond


def count_empty(raw: DataFrame, cols=EMPTY_ROW_COLUMNS, tokens=MISSING_TOKENS) -> DataFrame:
    """Rows whose ``cols`` are all missing, before any number parsing."""
    flag = _all_null([missing_to_null(F.col(c), tokens) for c in cols])
    return raw.agg(F.count_if(flag).alias("empty_rows"))


def invalid_year_flag(col: F.Column, lo: int = 1800, hi: int = 2025) -> F.Column:
    return col.isNull() | ~col.between(lo, hi)


def count_out_of_range(df: DataFrame, col: str = "maintenance_year", lo: int = 1800, hi: int = 2025,
                       name: str = "invalid_years") -> DataFrame:
    """Rows whose value is NULL or outside [lo, hi]; both bounds are valid."""
    return df.agg(F.count_if(invalid_year_flag(F.col(col), lo, hi)).alias(name))


def empty_row_flag(tokens=MISSING_TOKENS) -> F.Column:
    """True for raw rows that locate nothing: id, latitude and longitude are all missing."""
    return _all_null([missing_to_null(F.col(c), tokens) for c in EMPTY_ROW_COLUMNS])


def summary_counts(typed: dict, empty: F.Column, min_square: float = 60) -> list[F.Column]:
    """The counts of the one-row quality report, from typed columns by name and the flag of empty rows."""
    return [
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(empty).alias("empty_rows"),
        F.count_if(invalid_year_flag(typed["maintenance_year"])).alias("invalid_years"),
        F.count_if(_any_null([typed[c] for c in REQUIRED_COLUMNS])).alias("required_null_rows"),
        F.count_if(typed["square"].isNull()).alias("null_area_rows"),
        F.count_if(typed["square"] > F.lit(min_square)).alias("area_above_60_rows"),
    ]


def quality_summary(raw: DataFrame, min_square: float = 60, tokens=MISSING_TOKENS) -> DataFrame:
    """One-row report over the raw export in one pass."""
    return raw.agg(*summary_counts(clean_columns(tokens), empty_row_flag(tokens), min_square))


def quality_by_region(raw: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """The quality summary per region of the cleaned rows, in one aggregation.

    Regions compare exactly as text and NULL forms one group, so a region
    whose exports are unusually dirty stands out.
    """
    typed = clean_columns(tokens)
    return raw.groupBy(typed["region"].alias("region")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(empty_row_flag(tokens)).alias("empty_rows"),
        F.count_if(invalid_year_flag(typed["maintenance_year"])).alias("invalid_years"),
        F.count_if(_any_null([typed[c] for c in REQUIRED_COLUMNS])).alias("required_null_rows"),
        F.count_if(typed["square"].isNull()).alias("null_area_rows"),
    )


def column_missing_profile(raw: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Per column: raw NULLs, missing tokens, unparsable values and present values.

    All 48 counts come from one aggregation and are then unpivoted to one row
    per column; the four counts of a column sum to the row count.
    """
    typed = clean_columns(tokens)
    aggs = []
    for c in HOUSE_COLUMNS:
        raw_c = F.col(c)
        token = raw_c.isin(*tokens)
        aggs += [
            F.count_if(raw_c.isNull()).alias(f"{c}__null"),
            F.count_if(token).alias(f"{c}__token"),
            (F.lit(0).cast("bigint") if c in TEXT_COLUMNS else
             F.count_if(raw_c.isNotNull() & ~token & typed[c].isNull())).alias(f"{c}__bad"),
            F.count_if(typed[c].isNotNull()).alias(f"{c}__present"),
        ]
    wide = raw.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__null").alias("null_values"),
            F.col(f"{c}__token").alias("token_values"),
            F.col(f"{c}__bad").alias("unparsable_values"),
            F.col(f"{c}__present").alias("present_values"),
        )
        for c in HOUSE_COLUMNS
    ])
    return wide.select(F.inline(rows))


def coordinate_range_check(houses: DataFrame) -> DataFrame:
    """Missing coordinates, and coordinates outside [-90, 90] / [-180, 180]."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return houses.agg(
        F.count_if(lat.isNull()).alias("missing_latitude"),
        F.count_if(lon.isNull()).alias("missing_longitude"),
        F.count_if((lat < -90) | (lat > 90)).alias("bad_latitude"),
        F.count_if((lon < -180) | (lon > 180)).alias("bad_longitude"),
    )


def required_null_flag(cols=REQUIRED_COLUMNS) -> F.Column:
    return _any_null([F.col(c) for c in cols])
