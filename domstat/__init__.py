"""Building-registry analytics on Spark.

Reads raw registry exports (UTF-16 CSV files, raw string tables or staged
tab-separated lines), cleans them into a typed twelve-column building table,
reports on data quality, computes regional and temporal statistics, and loads
the result into sorted tables, text files or JDBC databases.

Every function takes and returns DataFrames or Columns; the caller owns the
SparkSession and all paths.
"""

from domstat.operators.cleaning import clean_houses
from domstat.plans.jobs import houses_pipeline, houses_report_job, staged_load_job, top_houses_report_job
from domstat.schema import HOUSE_COLUMNS, HOUSES, RAW_HOUSES
from domstat.sources.csv import manifest_files, read_export_files

__all__ = [
    "HOUSE_COLUMNS",
    "HOUSES",
    "RAW_HOUSES",
    "clean_houses",
    "houses_pipeline",
    "houses_report_job",
    "manifest_files",
    "read_export_files",
    "staged_load_job",
    "top_houses_report_job",
]
