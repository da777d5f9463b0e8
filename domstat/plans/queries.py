"""Named queries over a folder of registry tables.

Every function takes a SparkSession and a folder holding the registry's
Parquet tables (``house_rows``, ``export_files``, ``export_lines``,
``staged_lines``) and returns a DataFrame. Queries that write (tables, text
folders, result files, databases) do so in fresh folders under the session's
shared work directory (see ``domstat.workspace``) and return what they read
back.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domstat.functions.missing import missing_to_null
from domstat.functions.numbers import parse_decimal, to_double, to_int
from domstat.operators import components, duplicates, exports, geography, quality, reconciliation, reports
from domstat.operators.cleaning import (
    above,
    clean_columns,
    clean_houses,
    conform,
    decade_bucket as decade_of,
    normalize_missing as normalize_missing_op,
    with_decade,
    with_value,
)
from domstat.plans import jobs
from domstat.schema import HOUSE_COLUMNS, HOUSES
from domstat.sinks.tables import create_table, reload_by_place, reload_table as reload_table_op, write_sorted
from domstat.sinks.tsv import read_result_lines, to_escaped_lines, write_escaped_tsv as write_lines, write_result
from domstat.sources.csv import header_columns
from domstat.sources.tsv import check_field_count, decode_lines, read_escaped_tsv
from domstat.workspace import new_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def houses(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned building table of the folder's raw registry rows."""
    return clean_houses(read_table(spark, folder, "house_rows"))


def _unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


# Raw-table checks.

def count_rows(spark, folder):
    """Records in the registry export, repeated and all-empty records included."""
    return quality.count_rows(read_table(spark, folder, "house_rows"))


def count_empty_rows(spark, folder):
    """Records whose id, latitude and longitude are all missing: rows that locate nothing."""
    return quality.count_empty(read_table(spark, folder, "house_rows"))


def count_invalid_years(spark, folder):
    """Records whose construction year is missing or outside 1800-2025."""
    return quality.count_out_of_range(houses(spark, folder))


def quality_summary(spark, folder):
    """One-row quality report: rows, empty rows, invalid years, required-column violations, missing and large areas."""
    return quality.quality_summary(read_table(spark, folder, "house_rows"))


def quality_by_region(spark, folder):
    """The quality report per region, to see which regions' exports are dirty."""
    return quality.quality_by_region(read_table(spark, folder, "house_rows"))


def column_missing_profile(spark, folder):
    """Per column: raw NULLs, missing tokens, unparsable values and usable values."""
    return quality.column_missing_profile(read_table(spark, folder, "house_rows"))


def coordinate_range_check(spark, folder):
    """Missing coordinates and coordinates outside the valid latitude and longitude ranges."""
    return quality.coordinate_range_check(houses(spark, folder))


def duplicate_house_ids(spark, folder):
    """Building ids in several records, with how many distinct versions they have."""
    return duplicates.duplicate_house_ids(read_table(spark, folder, "house_rows"))


def exact_duplicate_rows(spark, folder):
    """Records repeated verbatim, with their number of copies."""
    return duplicates.exact_duplicate_rows(read_table(spark, folder, "house_rows"))


def region_spelling_variants(spark, folder):
    """Region names written several ways that differ only in case or surrounding white space."""
    return reports.region_spelling_variants(read_table(spark, folder, "house_rows"))


def locality_spelling_variants(spark, folder):
    """Locality names written several ways that differ only in case or surrounding white space."""
    return reports.locality_spelling_variants(read_table(spark, folder, "house_rows"))


def description_year_mismatch(spark, folder):
    """Records whose description states a construction year other than the year column."""
    return reports.description_year_mismatch(houses(spark, folder))


# Cleaning steps.

def clean_house_rows(spark, folder):
    """The typed twelve-column building table."""
    return houses(spark, folder)


def normalize_missing(spark, folder):
    """The raw records with missing-value tokens turned into NULL, all else unchanged."""
    return normalize_missing_op(read_table(spark, folder, "house_rows"))


def parse_locale_decimal(spark, folder):
    """Area text next to the area it parses to (space thousands separators, comma or point decimals)."""
    raw = read_table(spark, folder, "house_rows")
    return raw.select(F.col("square").alias("square_text"), parse_decimal(missing_to_null(F.col("square"))).alias("square"))


def cast_integers(spark, folder):
    """Year and population text next to their truncated integer values."""
    raw = read_table(spark, folder, "house_rows")
    return raw.select(
        F.col("maintenance_year").alias("maintenance_year_text"), to_int(F.col("maintenance_year")).alias("maintenance_year"),
        F.col("population").alias("population_text"), to_int(F.col("population")).alias("population"),
    )


def cast_doubles(spark, folder):
    """Coordinate and management-company text next to their double values."""
    raw = read_table(spark, folder, "house_rows")
    out = []
    for c in ("latitude", "longitude", "communal_service_id"):
        out += [F.col(c).alias(f"{c}_text"), to_double(F.col(c)).alias(c)]
    return raw.select(*out)


def decade_bucket(spark, folder):
    """Each building's construction decade."""
    return houses(spark, folder).select(
        "house_id", "maintenance_year", decade_of(F.col("maintenance_year")).alias("decade")
    )


def filter_not_null(spark, folder):
    """Buildings that have an area."""
    return with_value(houses(spark, folder), "square")


def filter_threshold(spark, folder):
    """Buildings with an area strictly above 60 m²."""
    return above(houses(spark, folder), "square", 60)


def project_export_columns(spark, folder):
    """The twelve table columns, in table order, from a frame carrying extra columns."""
    return conform(with_decade(houses(spark, folder)))


def normalize_headers(spark, folder):
    """The trimmed column names of every export file's header."""
    lines = read_table(spark, folder, "export_lines")
    return header_columns(lines.filter(F.col("line_no") == 0))


# Reports.

def mean_year(spark, folder):
    """Mean construction year, two decimals."""
    return reports.mean_of(houses(spark, folder))


def median_year(spark, folder):
    """Exact lower median construction year."""
    return reports.median_of(houses(spark, folder), exact=True)


def median_year_approx(spark, folder):
    """Median construction year from a one-pass quantile sketch."""
    return reports.median_of(houses(spark, folder), exact=False)


def count_by_decade(spark, folder):
    """Buildings per construction decade, unknown decade first."""
    return reports.histogram(houses(spark, folder))


def top_regions(spark, folder):
    """The ten regions with most records."""
    return reports.top_groups(houses(spark, folder), "region")


def top_localities(spark, folder):
    """The ten locality names with most records, namesakes across regions merged."""
    return reports.top_groups(houses(spark, folder), "locality_name")


def max_area_per_region(spark, folder):
    """The largest building of each region."""
    return reports.extreme_per_group(houses(spark, folder), largest=True)


def min_area_per_region(spark, folder):
    """The smallest building of each region, zero and negative areas included."""
    return reports.extreme_per_group(houses(spark, folder), largest=False)


def sorted_preview(spark, folder):
    """The first twenty regions' largest buildings, as shown in a report."""
    extremes = reports.extreme_per_group(houses(spark, folder), largest=True)
    return reports.first_n(extremes, [F.col("region").asc_nulls_first()], 20)


def top_houses_sql(spark, folder):
    """SQL report: the 25 largest buildings above 60 m²."""
    return reports.top_houses(spark, houses(spark, folder))


def year_stats_by_region(spark, folder):
    """Per region: records, mean and median year, invalid years."""
    return reports.year_stats_by_region(houses(spark, folder))


def decade_counts_by_region(spark, folder):
    """Buildings per region and construction decade."""
    return reports.decade_counts_by_region(houses(spark, folder))


def region_profile(spark, folder):
    """Per region: counts, area totals and extremes, year range."""
    return reports.region_profile(houses(spark, folder))


def top_localities_per_region(spark, folder):
    """The ten locality names with most records within each region."""
    return reports.top_localities_per_region(houses(spark, folder))


def top_houses_per_region(spark, folder):
    """The five largest buildings of each region."""
    return reports.top_houses_per_region(houses(spark, folder))


def area_quantiles_by_region(spark, folder):
    """Approximate area quartiles and 90th percentile per region."""
    return reports.area_quantiles_by_region(houses(spark, folder))


def distinct_localities_by_region_approx(spark, folder):
    """Approximate number of distinct locality names per region."""
    return reports.distinct_localities_by_region(houses(spark, folder))


def shared_coordinates(spark, folder):
    """Exact coordinates held by several building ids."""
    return reports.shared_coordinates(houses(spark, folder))


def top_management_companies(spark, folder):
    """The ten management companies with most records, and the regions they serve."""
    return reports.top_management_companies(houses(spark, folder))


def same_building_groups(spark, folder):
    """Groups of building ids linked by identical coordinates and address."""
    return components.same_building_groups(houses(spark, folder))


def merged_buildings_job(spark, folder):
    """One stored record per real building, so that reports do not count a building twice."""
    path, rows = new_folder(spark, "merged_buildings"), houses(spark, folder)
    duplicates.merged_buildings(rows, components.same_building_groups(rows)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def map_density_cells(spark, folder):
    """Buildings, their area and mean year per map cell at eleven zoom levels, for heat maps."""
    return geography.density_cells(houses(spark, folder))


def misplaced_buildings(spark, folder):
    """Buildings over 50 km from the centre of their locality, as wrong geocoding leaves them."""
    return geography.misplaced(houses(spark, folder))


def localities_from_neighbours(spark, folder):
    """A suggested locality for each building that lacks one, from the five nearest buildings that have one."""
    return geography.suggested_localities(houses(spark, folder))


def management_company_names(spark, folder):
    """The company name that descriptions state for each management-company id, as the registry holds ids only."""
    return reports.company_names(houses(spark, folder))


# Staged text and loading.

def encode_escaped_tsv(spark, folder):
    """The cleaned table as escaped tab-separated lines for a bulk load."""
    return to_escaped_lines(houses(spark, folder))


def write_escaped_tsv(spark, folder):
    """The escaped lines as written to (and read back from) a staging folder, written twice."""
    path = new_folder(spark, "staging")
    lines = to_escaped_lines(houses(spark, folder))
    write_lines(lines, path)
    write_lines(lines, path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def tsv_round_trip(spark, folder):
    """The cleaned table after encoding, writing, reading and decoding: equal to the input."""
    path = new_folder(spark, "round_trip")
    write_lines(to_escaped_lines(houses(spark, folder)), path)
    return read_escaped_tsv(spark, path)


def scan_escaped_tsv(spark, folder):
    """The staged load lines decoded into typed columns."""
    return decode_lines(read_table(spark, folder, "staged_lines"), HOUSES, keep=("line_id",))


def validate_field_count(spark, folder):
    """Every staged line's field count and whether it is accepted."""
    return check_field_count(read_table(spark, folder, "staged_lines"))


def load_audit(spark, folder):
    """Staged lines read, rejected and loaded, and loaded rows breaking required columns."""
    return jobs.load_audit(read_table(spark, folder, "staged_lines"))


def load_reconciliation(spark, folder):
    """Buildings missing, extra or changed in the staged load, compared with the registry."""
    return reconciliation.load_differences(
        houses(spark, folder), decode_lines(read_table(spark, folder, "staged_lines"), HOUSES))


def _staged_load(spark, folder):
    """Load the folder's staged lines into a fresh table; returns (table, work folder)."""
    work = new_folder(spark, "staged_load")
    table = _unique_name("houses")
    lines = read_table(spark, folder, "staged_lines")
    jobs.staged_load_job(spark, lines, table, f"{work}/table", f"{work}/rejects", f"{work}/audit")
    return table, work


def staged_load_job(spark, folder):
    """The building table after loading the staged lines."""
    table, _ = _staged_load(spark, folder)
    return spark.table(table)


def scan_table(spark, folder):
    """Chosen columns of the building table loaded from the staged lines."""
    table, _ = _staged_load(spark, folder)
    return spark.table(table).select("house_id", "region", "square")


def top_houses_report_job(spark, folder):
    """The top-25 report over the loaded building table, also saved as a result file."""
    table, work = _staged_load(spark, folder)
    return jobs.top_houses_report_job(spark, table, f"{work}/result")


def write_sorted_table(spark, folder):
    """The cleaned table as stored in (region, house_id) order, read back."""
    path = new_folder(spark, "sorted")
    write_sorted(houses(spark, folder), path)
    return spark.read.parquet(path)


def reload_table(spark, folder):
    """The building table after two full reloads of the cleaned rows."""
    work = new_folder(spark, "reload")
    table = _unique_name("houses")
    create_table(spark, table, f"{work}/table")
    rows = houses(spark, folder)
    reload_table_op(rows, table)
    reload_table_op(rows, table)
    return spark.table(table)


def table_by_place(spark, folder):
    """The building table stored so that near buildings share files, with the file of each row."""
    table = _unique_name("houses_by_place")
    create_table(spark, table, f"{new_folder(spark, 'by_place')}/table")
    reload_by_place(houses(spark, folder), table)
    return spark.table(table).select(*HOUSE_COLUMNS, F.col("_metadata.file_name").alias("file"))


def write_result_with_header(spark, folder):
    """The lines of the one-file top-25 result, header first."""
    path = new_folder(spark, "result")
    top = reports.top_houses(spark, houses(spark, folder))
    order = [F.col("square").desc(), F.col("house_id").asc_nulls_last(), F.col("region").asc_nulls_last(),
             F.col("locality_name").asc_nulls_last(), F.col("address").asc_nulls_last(),
             F.col("maintenance_year").asc_nulls_last(), F.col("population").asc_nulls_last()]
    write_result(top, path, order)
    return read_result_lines(spark, path)


# Export deliveries.

def export_file_audit(spark, folder):
    """Per delivered file: records, blank lines, overlong lines, short and empty records."""
    return exports.export_file_audit(read_table(spark, folder, "export_files"), read_table(spark, folder, "export_lines"))


def export_reject_quarantine(spark, folder):
    """Export records with too many fields, set aside in a quarantine table."""
    path = new_folder(spark, "quarantine")
    exports.rejected_records(read_table(spark, folder, "export_lines")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def late_export_files(spark, folder):
    """Deliveries that landed after a later export had landed, with how many overtook them."""
    return exports.late_deliveries(read_table(spark, folder, "export_files"))


def redelivered_files(spark, folder):
    """Files delivered more than once, and whether the copies agree."""
    return exports.redelivered_files(read_table(spark, folder, "export_files"), read_table(spark, folder, "export_lines"))


def export_change_summary(spark, folder):
    """Per export: records of new buildings, changed buildings and unchanged ones."""
    recs = exports.accepted_records(read_table(spark, folder, "export_files"), read_table(spark, folder, "export_lines"))
    return exports.export_change_summary(recs)


def house_version_history(spark, folder):
    """Every version of each building across exports, with when it held."""
    recs = exports.accepted_records(read_table(spark, folder, "export_files"), read_table(spark, folder, "export_lines"))
    return exports.version_history(recs)


def complete_exports_load_job(spark, folder):
    """Every delivery, whether it arrived whole, and whether the building table was loaded from it."""
    work = new_folder(spark, "complete_load")
    tables = [read_table(spark, folder, name) for name in ("export_files", "export_lines", "export_manifests")]
    return jobs.complete_exports_load_job(spark, *tables, _unique_name("houses"), f"{work}/table", f"{work}/ledger")


def monthly_stock_by_region(spark, folder):
    """Buildings and total area per region at the end of every month, to show how the recorded stock developed."""
    files = read_table(spark, folder, "export_files")
    return exports.monthly_stock(files, exports.accepted_records(files, read_table(spark, folder, "export_lines")))


def export_drift(spark, folder):
    """Per export and number column, how far the values lie from all earlier exports', to spot broken exports."""
    return exports.export_drift(read_table(spark, folder, "export_files"), read_table(spark, folder, "export_lines"))
