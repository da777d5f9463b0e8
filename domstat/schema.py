"""Shape of the building table in its raw and typed forms."""

from pyspark.sql import types as T

# The twelve registry columns, in table order. Loads and exports are
# positional, so this order is part of the table's definition.
HOUSE_COLUMNS = (
    "house_id",
    "latitude",
    "longitude",
    "maintenance_year",
    "square",
    "population",
    "region",
    "locality_name",
    "address",
    "full_address",
    "communal_service_id",
    "description",
)

# How each column is converted from text.
DOUBLE_COLUMNS = ("latitude", "longitude", "communal_service_id")
INTEGER_COLUMNS = ("maintenance_year", "population")
LOCALE_DECIMAL_COLUMNS = ("square",)
TEXT_COLUMNS = ("house_id", "region", "locality_name", "address", "full_address", "description")

# Columns the target table declares NOT NULL. Rows breaking this are kept and
# counted (or rejected up front in strict mode).
REQUIRED_COLUMNS = ("house_id", "latitude", "longitude", "region")

# Storage order of the building table. house_id is text, so '10' sorts before '2'.
SORT_KEY = ("region", "house_id")

# Columns of the top-houses report.
TOP_HOUSES_COLUMNS = (
    "house_id",
    "region",
    "locality_name",
    "address",
    "square",
    "maintenance_year",
    "population",
)

RAW_HOUSES = T.StructType([T.StructField(c, T.StringType(), True) for c in HOUSE_COLUMNS])


def _typed(name: str) -> T.DataType:
    if name in DOUBLE_COLUMNS or name in LOCALE_DECIMAL_COLUMNS:
        return T.DoubleType()
    if name in INTEGER_COLUMNS:
        return T.IntegerType()
    return T.StringType()


HOUSES = T.StructType([T.StructField(c, _typed(c), True) for c in HOUSE_COLUMNS])

# DDL of the managed building table; the four required columns are NOT NULL.
HOUSES_DDL = ", ".join(
    f"{c} {_typed(c).simpleString().upper()}{' NOT NULL' if c in REQUIRED_COLUMNS else ''}"
    for c in HOUSE_COLUMNS
)
