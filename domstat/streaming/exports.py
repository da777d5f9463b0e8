"""Streaming ingest of export files as they land.

The landing folder is watched with Spark's file stream source, which records
every file it has taken in under the query's checkpoint: a restarted query
resumes where it stopped, and a file whose name was already taken in is
skipped. Each micro-batch holds only the paths of newly landed files; the
files themselves are parsed by the batch CSV reader (one task per file), with
the line ending looked up per file in a delivery manifest, then cleaned.

Each job runs with the ``availableNow`` trigger: it processes every file
that has landed, then stops, so it can be scheduled or run continuously.
Micro-batches take files in landing (modification time) order until they hold
``BATCH_BYTES``, so that many small files cost no more than a few large ones,
or up to ``files_per_batch`` files where that is given; within a batch the
results do not depend on file order.
Writes are idempotent per micro-batch (a replayed batch leaves completed
output alone and replaces incomplete output), which gives exactly-once
results together with the checkpoint.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domstat.operators.cleaning import clean_columns
from domstat.schema import HOUSE_COLUMNS, HOUSES
from domstat.sources.csv import read_export_files, shared_listing

INGESTED = T.StructType(
    [T.StructField("file_name", T.StringType())] + list(HOUSES.fields) + [T.StructField("record_seq", T.LongType())]
)


# Fixed schema of Spark's binaryFile source; only ``path`` is read.
BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"
#: Bytes of newly landed files that a micro-batch takes.
BATCH_BYTES = 1 << 30


def landed_paths(spark: SparkSession, landing_dir: str, pattern: str = "*.csv", files_per_batch: int | None = None) -> DataFrame:
    """Stream of newly landed file paths, oldest first (file contents are not read)."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("pathGlobFilter", pattern)
        .option(*limit)
        # Remember every name taken in, however old its modification time, so a
        # file landing with an old time stamp is still read (and a name is never
        # read twice).
        .option("maxFileAge", "36500d")
        .load(landing_dir)
        .select("path")
    )


def _of_files(spark: SparkSession, manifest: DataFrame, names: list[str]) -> DataFrame:
    """The manifest's rows for the files."""
    return manifest.join(spark.createDataFrame([(name,) for name in names], "file_name string"), "file_name", "left_semi")


def _with_manifest(spark: SparkSession, paths: list[str], manifest: DataFrame | None) -> list[tuple]:
    """(path, line_end, byte_order) of the files, both None where the manifest lacks the file or the column."""
    known = {}
    if manifest is not None and paths:
        names = [path.rsplit("/", 1)[-1] for path in paths]
        order = F.col("byte_order") if "byte_order" in manifest.columns else F.lit(None).cast("string")
        for row in _of_files(spark, manifest, names).select("file_name", "line_end", order).distinct().collect():
            known[row[0]] = tuple(row[1:])
    return [(path, *known.get(path.rsplit("/", 1)[-1], (None, None))) for path in paths]


def cleaned_records(spark: SparkSession, files) -> DataFrame:
    """Accepted, cleaned records of the files, with file_name and record_seq."""
    raw = read_export_files(spark, files)
    typed = clean_columns()
    return raw.select(
        F.col("source_file").alias("file_name"), *[typed[c].alias(c) for c in HOUSE_COLUMNS], "record_seq"
    )


def _exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def _committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` completed (its _SUCCESS marker exists)."""
    return _exists(spark, f"{folder}/_SUCCESS")


def _complete(spark: SparkSession, folder: str, prefix: str) -> dict[int, str]:
    """Completely written sub-folders ``<prefix>=N`` by their number, in order."""
    if not _exists(spark, folder):
        return {}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [entry.getPath().getName() for entry in listed]
    numbers = sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{prefix}="))
    return {n: f"{folder}/{prefix}={n}" for n in numbers if _committed(spark, f"{folder}/{prefix}={n}")}


def _run(spark: SparkSession, query_builder, checkpoint: str):
    with shared_listing(spark):
        query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    return query


def run_export_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str,
                      manifest: DataFrame = None, pattern: str = "*.csv", files_per_batch: int | None = None) -> None:
    """Append the records of every newly landed file to the building table folder.

    Each micro-batch writes its own ``batch_id=N`` sub-folder. A batch
    replayed after a stop is skipped when its folder was completely written,
    and rewritten otherwise, so readers never see a record twice.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        target = f"{table_dir}/batch_id={batch_id}"
        if _committed(spark, target):
            # A replayed batch whose output is complete: keep the files readers may already have seen.
            return
        files = _with_manifest(spark, [row.path for row in batch.collect()], manifest)
        if files:
            cleaned_records(spark, files).write.mode("overwrite").parquet(target)

    _run(spark, landed_paths(spark, landing_dir, pattern, files_per_batch).writeStream.foreachBatch(process), checkpoint)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The building table as far as its batches are completely written."""
    folders = list(_complete(spark, table_dir, "batch_id").values())
    return spark.read.schema(INGESTED).parquet(*folders) if folders else spark.createDataFrame([], INGESTED)


def run_region_counts(spark: SparkSession, table_dir: str, counts_dir: str) -> None:
    """Bring the record counts per region up to date with the ingested building table.

    Each completely ingested batch has its own set of counts, written once
    and named like the batch, so a stop at any point neither loses nor repeats
    records, and a run reads only the batches that are new.
    """
    counted = _complete(spark, counts_dir, "batch_id")
    for number, folder in _complete(spark, table_dir, "batch_id").items():
        if number not in counted:
            spark.read.schema(INGESTED).parquet(folder).groupBy("region").agg(
                F.count(F.lit(1)).alias("count")).write.mode("overwrite").parquet(f"{counts_dir}/batch_id={number}")


def read_region_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Records per region over all counted batches."""
    folders = list(_complete(spark, counts_dir, "batch_id").values())
    rows = spark.read.schema("region string, count bigint")
    rows = rows.parquet(*folders) if folders else spark.createDataFrame([], "region string, count bigint")
    return rows.groupBy("region").agg(F.sum("count").alias("count"))


SNAPSHOT_VALUES = [c for c in HOUSE_COLUMNS if c != "house_id"]

#: Rows of the snapshot's changes and versions: a record, or a removal of the building by that export.
CHANGES = T.StructType([
    T.StructField("house_id", T.StringType()), T.StructField("exported_at", T.TimestampType()), T.StructField("file_name", T.StringType()),
    T.StructField("removed", T.BooleanType()), T.StructField("record_seq", T.LongType()), *[HOUSES[c] for c in SNAPSHOT_VALUES],
])
TAKEN = "path string, file_name string, listed boolean"


def _latest_rows(rows: DataFrame) -> DataFrame:
    """Of each house_id the row of the latest export, then file name; a removal beats the file's records, a later record an earlier one."""
    best = F.max(F.struct(*[c for c in CHANGES.names if c != "house_id"])).alias("v")
    return rows.groupBy("house_id").agg(best).select("house_id", "v.*")


def _changes_of(spark: SparkSession, files: list[tuple], exported: DataFrame) -> DataFrame:
    """The latest row for each house_id in the files."""
    rows = cleaned_records(spark, files).filter(F.col("house_id").isNotNull()).join(exported, "file_name")
    return _latest_rows(rows.withColumn("removed", F.lit(False)))


def run_snapshot_upsert(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str,
                        manifest: DataFrame, pattern: str = "*.csv", files_per_batch: int | None = None, removals: DataFrame = None) -> None:
    """Merge newly landed files into the current building table keyed by house_id.

    For each id the current row comes from the latest export (exported_at
    from the manifest), ties to the greater file name, then to the later
    record in the file; a late file therefore never replaces newer data. A file
    that lands before the manifest lists it waits, and is merged by the first
    run that finds it listed.

    ``removals`` (file_name, house_id) says which buildings an export lists as
    removed. A removal counts from the run that has taken in its file, and
    competes with the records by the same order: a record of a later export
    brings the building back, one of the same or an earlier export does not.
    Removals stay in the stored table, so that no late file revives a building.

    A micro-batch only writes which files it took, under ``taken``, and its own
    latest row for each id, under ``changes``. At the end of the run all new
    changes are merged once with the current version of the table into a new
    version, which readers take up when it is complete. Versions and changes are
    never altered, so a stop at any point loses nothing; merging a change twice
    gives the same table. Older ones can be removed at any time the job is not
    running.
    """
    exported = manifest.groupBy("file_name").agg(F.min("exported_at").alias("exported_at"))

    def store(paths: list[str], name: str) -> None:
        names = [path.rsplit("/", 1)[-1] for path in paths]
        listed = {row[0] for row in _of_files(spark, exported, names).select("file_name").collect()}
        taken = [(path, file, file in listed) for path, file in zip(paths, names, strict=True)]
        spark.createDataFrame(taken, TAKEN).coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/taken/{name}")
        files = _with_manifest(spark, [path for path, _, known in taken if known], manifest)
        if files:
            _changes_of(spark, files, exported).write.mode("overwrite").parquet(f"{table_dir}/changes/{name}")

    def process(batch: DataFrame, batch_id: int) -> None:
        if not _committed(spark, f"{table_dir}/changes/batch_id={batch_id}"):
            store([row.path for row in batch.collect()], f"batch_id={batch_id}")

    _run(spark, landed_paths(spark, landing_dir, pattern, files_per_batch).writeStream.foreachBatch(process), checkpoint)

    # Files that waited for the manifest are taken in like a batch of their own.
    retried = _complete(spark, f"{table_dir}/changes", "retry")
    if waiting := _waiting(spark, table_dir, exported):
        store(waiting, f"retry={max(retried, default=-1) + 1}")
    _merge(spark, table_dir, exported, removals)


def _taken(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Files taken in so far, with ``merged``: whether their rows are among the changes."""
    folders = {True: [], False: []}
    for prefix in ("batch_id", "retry"):
        changed = _complete(spark, f"{table_dir}/changes", prefix)
        for number, folder in _complete(spark, f"{table_dir}/taken", prefix).items():
            folders[number in changed].append(folder)
    frames = [
        spark.read.schema(TAKEN).parquet(*found).withColumn("merged", F.col("listed") & F.lit(changed))
        for changed, found in folders.items() if found]
    return reduce(DataFrame.unionByName, frames) if frames else None


def _waiting(spark: SparkSession, table_dir: str, exported: DataFrame) -> list[str]:
    """Paths of files not merged yet that the manifest lists by now."""
    taken = _taken(spark, table_dir)
    if taken is None:
        return []
    open_ = taken.groupBy("path", "file_name").agg(F.max("merged").alias("merged")).filter(~F.col("merged"))
    return [row.path for row in open_.join(exported, "file_name", "left_semi").select("path").collect()]


def _merge(spark: SparkSession, table_dir: str, exported: DataFrame, removals: DataFrame | None) -> None:
    """Write a new version of the table if there are changes or removals that the current one lacks."""
    versions = _complete(spark, f"{table_dir}/versions", "version")
    current = max(versions, default=-1)
    merged = set()
    if versions:
        merged = {row[0] for row in spark.read.schema("folder string").parquet(f"{table_dir}/merged/version={current}").collect()}
    found = {f"{prefix}={n}": folder for prefix in ("batch_id", "retry")
             for n, folder in _complete(spark, f"{table_dir}/changes", prefix).items()}
    new = [folder for name, folder in found.items() if name not in merged]
    table = spark.read.schema(CHANGES).parquet(versions[current]) if versions else spark.createDataFrame([], CHANGES)
    rows = table.unionByName(spark.read.schema(CHANGES).parquet(*new)) if new else table
    taken = _taken(spark, table_dir)
    if removals is not None and taken is not None:
        files = taken.filter("merged").select("file_name").distinct().join(exported, "file_name")
        removed = removals.select("file_name", "house_id").distinct().join(files, "file_name").withColumn("removed", F.lit(True))
        latest = table.select("house_id", F.struct("exported_at", "file_name", "removed").alias("latest"))
        removed = removed.join(latest, "house_id", "left").filter(
            F.col("latest").isNull() | (F.struct("exported_at", "file_name", "removed") > F.col("latest"))).drop("latest")
        if new or not removed.isEmpty():
            rows, new = rows.unionByName(removed, allowMissingColumns=True), new or [None]
    if new:
        # What is in a version is written down before the version itself counts.
        names = spark.createDataFrame([(name,) for name in sorted(found)], "folder string")
        names.coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/merged/version={current + 1}")
        _latest_rows(rows).write.mode("overwrite").parquet(f"{table_dir}/versions/version={current + 1}")


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """The buildings in the latest complete version of the table, removed ones left out."""
    versions = _complete(spark, f"{table_dir}/versions", "version")
    rows = spark.read.schema(CHANGES).parquet(versions[max(versions)]) if versions else spark.createDataFrame([], CHANGES)
    return rows.filter(~F.col("removed")).select("house_id", "exported_at", *SNAPSHOT_VALUES)
