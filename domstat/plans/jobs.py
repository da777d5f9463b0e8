"""The registry's batch jobs.

1. ``houses_report_job``: UTF-16 CSV exports in; quality counts, year
   statistics, rankings, extremes and decade counts out as small report
   tables; the cleaned rows written as escaped staging text.
2. ``staged_load_job``: staging lines in; bad lines reported, the building
   table emptied and reloaded sorted by (region, house_id), load audit out.
3. ``top_houses_report_job``: SQL top-25 over the loaded table, saved as one
   tab-separated file with a header.
4. ``complete_exports_load_job``: deliveries and their manifests in; the table
   reloaded from the complete ones, and a ledger of all deliveries out.
5. ``houses_pipeline`` / ``houses_end_to_end_job``: 1, then 2 on its
   staging text, then 3.

Any failed step raises, so the job fails; every output is replaced as a
whole, so a rerun leaves the same results.
"""

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from domstat.operators import exports, quality, reports
from domstat.operators.cleaning import clean_columns, conform
from domstat.schema import HOUSES, REQUIRED_COLUMNS
from domstat.sinks.tables import create_table, reload_table
from domstat.sinks.tsv import to_escaped_lines, write_escaped_tsv, write_result
from domstat.sources.csv import read_export_files
from domstat.sources.tsv import decode_lines, decoded_columns, field_count, read_escaped_tsv
from domstat.workspace import new_folder

log = logging.getLogger(__name__)


def house_reports(houses: DataFrame) -> dict:
    """The report DataFrames of a cleaned building table, keyed by report name."""
    return {
        "mean_year": reports.mean_of(houses),
        "median_year": reports.median_of(houses, exact=True),
        "top_regions": reports.top_groups(houses, "region"),
        "top_localities": reports.top_groups(houses, "locality_name"),
        "max_area_per_region": reports.extreme_per_group(houses, largest=True),
        "min_area_per_region": reports.extreme_per_group(houses, largest=False),
        "count_by_decade": reports.histogram(houses),
    }


def store_cleaned(raw: DataFrame, path: str) -> DataFrame:
    """Clean raw rows and store them once as Parquet; returns their quality report, counted on the way."""
    typed = {c: F.col(c) for c in HOUSES.names}
    counted = Observation("quality")
    (
        raw.select(*[column.alias(c) for c, column in clean_columns().items()], quality.empty_row_flag().alias("_empty"))
        .observe(counted, *quality.summary_counts(typed, F.col("_empty")))
        .select(*HOUSES.names).write.mode("overwrite").parquet(path)
    )
    found = counted.get
    return raw.sparkSession.createDataFrame([tuple(found.values())], ", ".join(f"{name} bigint" for name in found))


# Rows of each report written to the log; the full report is in its table.
PREVIEW_ROWS = 100

# Reports written at the same time.
REPORT_THREADS = 4

REPORTS = ("quality", "mean_year", "median_year", "top_regions", "top_localities", "max_area_per_region",
           "min_area_per_region", "count_by_decade")


def houses_report_job(spark: SparkSession, files, staging_path: str, reports_path: str,
                      records_path: str = None, splittable: bool = False) -> DataFrame:
    """Read, check, clean and report on export files; write the staging text.

    ``files`` and ``splittable`` are as in ``read_export_files``. The records
    are parsed and cleaned once and stored as typed Parquet (``records_path``,
    by default a new folder under the session's work directory), and counted
    for the quality report on the way. The other reports read only the columns
    they need from there, and a lost executor costs a re-read of Parquet rather
    than of the exports. Returns the cleaned rows, read back from the staging
    text written by this run.
    """
    records_path = records_path or new_folder(spark, "export_records")
    summary = store_cleaned(read_export_files(spark, files, splittable=splittable), records_path)
    houses = spark.read.parquet(records_path)

    def write_report(item):
        name, report = item
        # Reports are small (one row, top-k, per region or per decade): one file each.
        report.coalesce(1).write.mode("overwrite").parquet(f"{reports_path}/{name}")
        shown = spark.read.parquet(f"{reports_path}/{name}").take(PREVIEW_ROWS)
        log.info("report %s: %s", name, [row.asDict() for row in shown])

    # The reports are independent jobs over the same records; submitting them
    # from several threads lets Spark run them side by side. Any failure is
    # raised here and fails the job.
    with ThreadPoolExecutor(max_workers=REPORT_THREADS) as pool:
        list(pool.map(write_report, {"quality": summary, **house_reports(houses)}.items()))
    write_escaped_tsv(to_escaped_lines(conform(houses)), staging_path)
    return read_escaped_tsv(spark, staging_path)


def load_audit(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: lines read, rejected, loaded, and loaded rows breaking required columns.

    Computed in one pass over the staging lines.
    """
    ok = field_count(F.col(line)) == len(HOUSES.fields)
    cols = decoded_columns(F.col(line), HOUSES)
    required_null = F.lit(False)
    for c in REQUIRED_COLUMNS:
        required_null = required_null | cols[c].isNull()
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~ok).alias("rejected_lines"),
        F.count_if(ok).alias("loaded_rows"),
        F.count_if(ok & required_null).alias("required_null_rows"),
    )


def staged_load_job(spark: SparkSession, lines: DataFrame, table: str, location: str, rejects_path: str,
                    audit_path: str, strict: bool = False) -> DataFrame:
    """Validate staging lines, reload the building table and write the audit.

    ``lines`` has a ``line`` column (and optionally ``line_id``). Rejected
    lines are written with their field counts while all lines are counted,
    and required-column violations are counted while the table is written. Returns the table's rows
    after the load.
    """
    if "line_id" not in lines.columns:
        lines = lines.withColumn("line_id", F.monotonically_increasing_id())
    fc = field_count(F.col("line"))
    counted = Observation("staged_lines")
    (
        lines.observe(counted, F.count(F.lit(1)).alias("lines"), F.count_if(fc != 12).alias("rejected_lines"))
        .filter(fc != 12)
        .select("line_id", fc.cast("int").alias("field_count"), "line")
        .write.mode("overwrite").parquet(rejects_path)
    )
    totals = counted.get
    create_table(spark, table, location)
    required_nulls = reload_table(decode_lines(lines, HOUSES), table, strict=strict)
    audit = spark.createDataFrame(
        [(totals["lines"], totals["rejected_lines"], totals["lines"] - totals["rejected_lines"], required_nulls)],
        "lines bigint, rejected_lines bigint, loaded_rows bigint, required_null_rows bigint",
    )
    audit.coalesce(1).write.mode("overwrite").parquet(audit_path)
    return spark.table(table)


def complete_exports_load_job(spark: SparkSession, files: DataFrame, lines: DataFrame, manifests: DataFrame,
                              table: str, location: str, ledger_path: str) -> DataFrame:
    """Reload the building table from those deliveries only that arrived whole; returns the ledger of all deliveries.

    ``exports.delivery_ledger`` decides which ones. The ledger is stored before
    the table is loaded and steers the load, so both always agree.
    """
    exports.delivery_ledger(files, lines, manifests).write.mode("overwrite").parquet(ledger_path)
    ledger = spark.read.parquet(ledger_path)
    create_table(spark, table, location)
    reload_table(exports.delivery_records(ledger.filter("loaded").select("file_id"), lines), table)
    return ledger


def top_houses_report_job(spark: SparkSession, table: str, result_path: str, min_square: float = 60,
                          k: int = 25) -> DataFrame:
    """Run the top-houses SQL over the loaded table and save the result file."""
    top = reports.top_houses(spark, spark.table(table), min_square, k)
    order = [F.col("square").desc(), F.col("house_id").asc_nulls_last(), F.col("region").asc_nulls_last(),
             F.col("locality_name").asc_nulls_last(), F.col("address").asc_nulls_last(),
             F.col("maintenance_year").asc_nulls_last(), F.col("population").asc_nulls_last()]
    write_result(top, result_path, order)
    return top


def houses_pipeline(spark: SparkSession, files, work: str, table: str, splittable: bool = False) -> dict:
    """The whole run, returning every output read back from where it was written.

    Keys: 'houses' (cleaned rows, from the staging text), one key per report
    of ``house_reports``, 'rejected_lines', 'load_audit', 'table' and
    'top_houses'.
    """
    houses = houses_report_job(spark, files, f"{work}/staging", f"{work}/reports", f"{work}/records", splittable)
    lines = spark.read.text(f"{work}/staging").withColumnRenamed("value", "line")
    loaded = staged_load_job(spark, lines, table, f"{work}/table", f"{work}/rejects", f"{work}/audit")
    top = top_houses_report_job(spark, table, f"{work}/result")
    outputs = {"houses": houses}
    for name in REPORTS:
        outputs[name] = spark.read.parquet(f"{work}/reports/{name}")
    outputs.update({
        "rejected_lines": spark.read.parquet(f"{work}/rejects"),
        "load_audit": spark.read.parquet(f"{work}/audit"),
        "table": loaded,
        "top_houses": top,
    })
    return outputs


def houses_end_to_end_job(spark: SparkSession, files, work: str, table: str) -> DataFrame:
    """Exports in; reports and staging text out; table reloaded; top-25 file written."""
    return houses_pipeline(spark, files, work, table)["top_houses"]
