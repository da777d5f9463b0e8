"""Operators over delivered export files and their record lines.

``files`` has one row per delivery (file_id, file_name, exported_at,
landed_at, byte_order, line_end); ``lines`` one row per CSV record of a file
(line_id, file_id, line_no, text), line 0 being the header. Each record text
is parsed by Spark's CSV parser (``from_csv``) with the same dialect as the
file reader in ``domstat.sources.csv``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domstat.functions.csvtext import CSV_RECORD_OPTIONS, csv_field_count
from domstat.functions.missing import missing_to_null
from domstat.operators.cleaning import clean_column
from domstat.schema import DOUBLE_COLUMNS, HOUSE_COLUMNS, INTEGER_COLUMNS, LOCALE_DECIMAL_COLUMNS
from domstat.workspace import ensure_checkpoint_dir

NUMBER_COLUMNS = tuple(c for c in HOUSE_COLUMNS if c in DOUBLE_COLUMNS + INTEGER_COLUMNS + LOCALE_DECIMAL_COLUMNS)
RECORD_SCHEMA = ", ".join(f"`{c}` STRING" for c in HOUSE_COLUMNS)


def parse_record(text: F.Column) -> F.Column:
    """Struct of the twelve text fields of one CSV record; missing fields are NULL."""
    opts = {k: v for k, v in CSV_RECORD_OPTIONS.items() if k != "mode"}
    return F.from_csv(text, RECORD_SCHEMA, opts)


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines with ``blank`` and ``field_count`` flags."""
    return lines.filter(F.col("line_no") > 0).select(
        "*", (F.col("text") == "").alias("blank"), csv_field_count(F.col("text")).alias("field_count")
    )


def export_file_audit(files: DataFrame, lines: DataFrame, n_fields: int = 12) -> DataFrame:
    """Per delivered file: records, blank lines, overlong lines, short and empty records."""
    d = data_lines(lines)
    rec = parse_record(F.col("text"))
    is_record = ~F.col("blank") & (F.col("field_count") <= n_fields)
    empty = (
        missing_to_null(rec["house_id"]).isNull()
        & missing_to_null(rec["latitude"]).isNull()
        & missing_to_null(rec["longitude"]).isNull()
    )
    stats = d.groupBy("file_id").agg(
        F.count_if(is_record).alias("records"),
        F.count_if(F.col("blank")).alias("blank_lines"),
        F.count_if(~F.col("blank") & (F.col("field_count") > n_fields)).alias("overlong_lines"),
        F.count_if(is_record & (F.col("field_count") < n_fields)).alias("short_records"),
        F.count_if(is_record & empty).alias("empty_records"),
    )
    counts = ["records", "blank_lines", "overlong_lines", "short_records", "empty_records"]
    return (
        files.select("file_id").distinct()
        .join(stats, "file_id", "left")
        .select("file_id", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in counts])
    )


def rejected_records(lines: DataFrame, n_fields: int = 12) -> DataFrame:
    """Data lines with more than ``n_fields`` fields: (file_id, line_no, field_count, text)."""
    d = data_lines(lines)
    return d.filter(~F.col("blank") & (F.col("field_count") > n_fields)).select(
        "file_id", "line_no", F.col("field_count").cast("int"), "text"
    )


def accepted_records(files: DataFrame, lines: DataFrame, n_fields: int = 12) -> DataFrame:
    """Cleaned records of one delivery per distinct file name.

    Columns: file_name, exported_at, line_no and the twelve typed columns.
    Blank and overlong lines are skipped.
    """
    one = files.groupBy("file_name").agg(
        F.min("file_id").alias("file_id"), F.min("exported_at").alias("exported_at")
    )
    return delivery_records(one, lines, n_fields).drop("file_id")


def delivery_records(deliveries: DataFrame, lines: DataFrame, n_fields: int = 12) -> DataFrame:
    """Cleaned records of the given deliveries: their columns, line_no and the twelve typed columns."""
    d = data_lines(lines).filter(~F.col("blank") & (F.col("field_count") <= n_fields))
    rec = d.join(deliveries, "file_id").select(*deliveries.columns, "line_no", parse_record(F.col("text")).alias("r"))
    return rec.select(*deliveries.columns, "line_no", *[clean_column(c, F.col("r")[c]).alias(c) for c in HOUSE_COLUMNS])


def delivery_ledger(files: DataFrame, lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per delivery: how many records were written and arrived, and whether it may enter the building table.

    ``manifests`` (file_name, records) says how many records each export was
    written with; a record is any line after the header that is not blank. A
    delivery is 'complete' when all arrived, else 'truncated' or 'excess', and
    'unverified' without a manifest. Of each file name the complete delivery
    that landed first is ``loaded``, ties to the smaller file_id; no other is.
    """
    received = lines.filter((F.col("line_no") > 0) & (F.col("text") != "")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("received_records"))
    expected = manifests.select("file_name", F.col("records").alias("expected_records"))
    status = (
        F.when(F.col("expected_records").isNull(), "unverified")
        .when(F.col("received_records") == F.col("expected_records"), "complete")
        .when(F.col("received_records") < F.col("expected_records"), "truncated").otherwise("excess")
    )
    known = (
        files.select("file_id", "file_name", "landed_at").join(received, "file_id", "left").na.fill(0, ["received_records"])
        .join(expected, "file_name", "left").withColumn("status", status)
    )
    first = known.filter(F.col("status") == "complete").groupBy("file_name").agg(
        F.min_by("file_id", F.struct("landed_at", "file_id")).alias("first_id"))
    return known.join(first, "file_name", "left").select(
        "file_id", "file_name", "expected_records", "received_records", "status",
        F.coalesce(F.col("file_id") == F.col("first_id"), F.lit(False)).alias("loaded"))


def monthly_stock(files: DataFrame, records: DataFrame, key: str = "house_id") -> DataFrame:
    """Buildings and their total area per region at the end of every month (UTC).

    ``records`` are as from ``accepted_records``. A building counts with its
    last record by then, in that record's region. Each month in which a
    building's record changes gives at most two signed changes: one out of the
    region it was in, one into its new one. Summed by month and region and added
    up over time, these give every month's stock, so there is never a row for
    each building and month. Areas are added as decimals of nine places, which
    leaves no rounding error behind when buildings go.

    Months run from the first to the last export in ``files``. A region without
    buildings in a month has no row then.
    """
    # Not date_trunc, which would go by the session's time zone.
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("exported_at") / 86400).cast("int")), "month")
    last = F.max(F.struct("exported_at", "file_name", "line_no", "region", "square")).alias("v")
    # Of each building one row for each month that has records of it.
    states = records.filter(F.col(key).isNotNull()).groupBy(key, month.alias("month")).agg(last).select(
        key, "month", F.col("v.region").alias("region"), F.col("v.square").cast("decimal(38,9)").alias("area"))
    before = Window.partitionBy(key).orderBy("month")
    held = states.select("month", F.struct("region", "area").alias("now"), F.lag(F.struct("region", "area")).over(before).alias("was"))
    sign = lambda state, n: F.struct(state["region"].alias("region"), F.lit(n).alias("n"), state["area"].alias("area"))
    changes = (
        held.select("month", F.explode(F.array_compact(F.array(sign(F.col("now"), 1), F.when(F.col("was").isNotNull(), sign(F.col("was"), -1))))).alias("c"))
        .groupBy("month", F.col("c.region").alias("region"))
        .agg(F.sum("c.n").alias("n"), F.sum(F.when(F.col("c.area").isNotNull(), F.col("c.n"))).alias("with_area"),
             F.sum(F.col("c.area") * F.col("c.n")).alias("area"))
    )
    # A region's totals hold until the month of its next change.
    so_far, ahead = Window.partitionBy("region").orderBy("month").rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("region").orderBy("month")
    end = files.agg(F.add_months(F.max(month), 1)).first()[0]
    totals = changes.select(
        "region", "month", F.coalesce(F.lead("month").over(ahead), F.lit(end)).alias("until"), F.sum("n").over(so_far).alias("buildings"),
        F.sum(F.coalesce("with_area", F.lit(0))).over(so_far).alias("with_area"), F.sum(F.coalesce("area", F.lit(0))).over(so_far).alias("area"))
    months = F.sequence("month", F.add_months("until", -1), F.expr("interval 1 month"))
    return totals.filter(F.col("buildings") > 0).select(
        F.explode(months).alias("month"), "region", "buildings", F.when(F.col("with_area") > 0, F.col("area").cast("double")).alias("total_area"))


def export_drift(files: DataFrame, lines: DataFrame, columns=NUMBER_COLUMNS, sketch_size: int = 1000, steps: int = 500) -> DataFrame:
    """Per export and number column: how far its values lie from those of all earlier exports.

    ``distance`` is the largest difference between the two cumulative
    distributions, from 0 (alike) to 1 (apart), and NULL where either side has
    no values. Missing shares are NULL where there are no records. Of each
    file name the delivery that landed first counts.

    Each export is reduced to one quantile sketch a column, and the sketches
    are merged in export order, so records are read and shuffled once however
    many exports there are. Both distributions are compared at ``steps``
    quantiles of each; with the sketches' own error of about 0.3% the distance
    is right to about 0.01.
    """
    first = F.struct("landed_at", "file_id")
    deliveries = files.groupBy("file_name").agg(
        F.min_by("file_id", first).alias("file_id"), F.min_by("exported_at", first).alias("exported_at"))
    sketched = delivery_records(deliveries, lines).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count(c).alias(f"{c}_n") for c in columns],
        *[F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(sketch_size)).alias(f"{c}_sketch") for c in columns],
    )
    column = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(f"{c}_n", F.lit(0)).alias("n_values"),
                 F.when(F.col(f"{c}_n") > 0, F.col(f"{c}_sketch")).alias("sketch"))
        for c in columns
    ]))
    exports = deliveries.join(sketched, "file_id", "left").select(
        "file_name", "exported_at", F.coalesce("records", F.lit(0)).alias("records"), column.alias("of")).select("*", "of.*")
    earlier = Window.partitionBy("column_name").orderBy("exported_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    beside = exports.select(
        "*", F.sum("records").over(earlier).alias("earlier_records"), F.sum("n_values").over(earlier).alias("earlier_values"),
        F.kll_merge_agg_double("sketch").over(earlier).alias("earlier_sketch"))
    both = (F.col("n_values") > 0) & (F.col("earlier_values") > 0)
    shares = F.array(*[F.lit((i + 0.5) / steps) for i in range(steps)])

    def quantiles(sketch: str, sign: int):
        return F.transform(F.kll_sketch_get_quantile_double(sketch, shares), lambda v: F.struct(v.alias("value"), F.lit(sign).alias("sign")))

    # Walking both lists of quantiles in one order, the running sum is how far the distributions lie apart there.
    export = ["file_name", "column_name", "exported_at", "n_values", "records", "earlier_values", "earlier_records"]
    steps_taken = F.when(both, F.concat(quantiles("sketch", 1), quantiles("earlier_sketch", -1)))
    walked = beside.select(*export, F.explode_outer(steps_taken).alias("at"))
    apart = F.sum("at.sign").over(Window.partitionBy("file_name", "column_name").orderBy("at.value"))
    return walked.withColumn("apart", F.abs(apart)).groupBy(*export).agg(F.max("apart").alias("apart")).select(
        "file_name", "column_name", "exported_at", "n_values",
        (1 - F.col("n_values") / F.nullif("records", F.lit(0))).alias("missing_share"),
        (1 - F.col("earlier_values") / F.nullif("earlier_records", F.lit(0))).alias("earlier_missing_share"),
        (F.col("apart") / steps).alias("distance"))


def _same_values(values, left, right) -> F.Column:
    """NULL-safe equality of two structs' fields."""
    same = F.lit(True)
    for c in values:
        same = same & left[c].eqNullSafe(right[c])
    return same


def version_flags(records: DataFrame, key: str = "house_id", chunk=("exported_at", "file_name"),
                  position: str = "line_no", block_lines: int = 65536) -> DataFrame:
    """Records with a non-NULL key, flagged ``new`` when they open a version.

    Records are ordered by (``chunk``, ``position``) within a key; a record
    opens a version when any other column differs (NULL equals NULL) from
    the key's previous record, and ``first`` marks the key's first record.
    Columns: key, chunk columns, ``_block``, position, ``v`` (struct of the
    other columns), ``new`` and ``first``.

    Work is split in two levels so that a key with very many records is
    not one task: windows run within each (key, file, block of
    ``block_lines`` positions) chunk, and the links between consecutive
    chunks of a key come from a table with one row per chunk (first and
    last record of the chunk).
    """
    values = [c for c in HOUSE_COLUMNS if c != key]
    order = [*chunk, "_block"]
    ck = [key, *order]
    # Rows without a place in the order belong to no version. That is said here
    # in full, so that both uses below read the same shuffled rows.
    recs = records.select(
        key, *chunk, F.floor(F.col(position) / F.lit(block_lines)).alias("_block"), position,
        F.struct(*values).alias("v"),
    )
    for c in ck:
        recs = recs.filter(F.col(c).isNotNull())
    w_in = Window.partitionBy(*ck).orderBy(position)
    rows = recs.select("*", F.lag("v").over(w_in).alias("prev_v"), F.lead(position).over(w_in).isNull().alias("is_last"))
    # One row per chunk: its first and last record. They are taken from the rows
    # as dealt out above, so records are parsed and shuffled once for both.
    chunks = rows.groupBy(*ck).agg(
        F.max(F.when(F.col("prev_v").isNull(), F.col("v"))).alias("first_v"), F.max(F.when(F.col("is_last"), F.col("v"))).alias("last_v")
    )
    w_chunks = Window.partitionBy(key).orderBy(*order)
    linked = chunks.select(
        *ck, "first_v", F.lag("last_v").over(w_chunks).alias("before_v")
    ).select(
        *ck,
        F.col("before_v").isNull().alias("first_chunk"),
        (F.col("before_v").isNull() | ~_same_values(values, F.col("first_v"), F.col("before_v"))).alias("first_new"),
    )
    starts = F.col("prev_v").isNull()
    return rows.join(linked, ck).select(
        *ck, position, "v",
        F.when(starts, F.col("first_new")).otherwise(~_same_values(values, F.col("v"), F.col("prev_v"))).alias("new"),
        (starts & F.col("first_chunk")).alias("first"),
    )


def version_history(records: DataFrame, key: str = "house_id", chunk=("exported_at", "file_name"),
                    position: str = "line_no", block_lines: int = 65536) -> DataFrame:
    """Every distinct consecutive version of each key, with validity interval.

    A version opens as in ``version_flags``; valid_from is its ``chunk[0]``
    (export time), valid_to the next version's valid_from, NULL for the
    current one. The next version is found within the chunk, else in the
    key's next chunk holding a version, again through a one-row-per-chunk
    table.
    """
    values = [c for c in HOUSE_COLUMNS if c != key]
    order = [*chunk, "_block"]
    ck = [key, *order]
    versions = version_flags(records, key, chunk, position, block_lines).filter("new")
    # A chunk's last version ends at the export time of the key's next chunk holding a version.
    w_next = Window.partitionBy(key).orderBy(*order).rowsBetween(1, Window.unboundedFollowing)
    ends = (
        versions.groupBy(*ck).agg(F.max(position).alias("last_pos"))
        .select(*ck, F.first(chunk[0], ignorenulls=True).over(w_next).alias("next_from"))
    )
    w_ver = Window.partitionBy(*ck).orderBy(position)
    with_next = versions.select("*", F.lead(position).over(w_ver).alias("next_version_pos"))
    return with_next.join(ends, ck).select(
        key,
        F.col(chunk[0]).alias("valid_from"),
        F.when(F.col("next_version_pos").isNotNull(), F.col(chunk[0])).otherwise(F.col("next_from")).alias("valid_to"),
        *[F.col("v")[c].alias(c) for c in values],
    )


def export_change_summary(records: DataFrame, key: str = "house_id") -> DataFrame:
    """Per export: records, records of new ids, records changing an id, unchanged records.

    A record of a new id is the id's first record; a changing record opens
    a later version; the rest repeat the id's previous values. The three
    counts sum to the export's records with an id.
    """
    flags = version_flags(records, key)
    return flags.groupBy("file_name", "exported_at").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("first")).alias("new_houses"),
        F.count_if(F.col("new") & ~F.col("first")).alias("changed_houses"),
        F.count_if(~F.col("new")).alias("unchanged_records"),
    )


def _running_sum_by_block(rows: DataFrame, block, order, value: str, out: str) -> DataFrame:
    """Running sum of ``value`` within each block in ``order``, without a per-block task.

    Rows are range-partitioned on (block, order), so a large block spans
    several partitions; each partition sums its own rows, and the totals of
    the earlier partitions of the same block (a table with one row per block
    and partition) are added as an offset.
    """
    keyed = rows.repartitionByRange(*block, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local_w = Window.partitionBy(*block, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = keyed.withColumn("_local", F.sum(value).over(local_w))
    totals = keyed.groupBy(*block, "_part").agg(F.sum(value).alias("_total"))
    before_w = Window.partitionBy(*block).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*block, "_part", F.coalesce(F.sum("_total").over(before_w), F.lit(0)).alias("_offset"))
    return local.join(offsets, [*block, "_part"]).withColumn(out, F.col("_local") + F.col("_offset")).drop(
        "_part", "_local", "_offset"
    )


def late_deliveries(files: DataFrame) -> DataFrame:
    """Deliveries that landed after a delivery of a later export had landed.

    overtaken_by(f) counts deliveries g with exported_at(g) > exported_at(f)
    and landed_at(g) < landed_at(f): a two-dimensional dominance count,
    computed without pairing deliveries. Landing times (microseconds since
    the earliest landing) are split into dyadic blocks: the deliveries that
    landed before f form at most one block per bit of f's landing time. In
    each block, a running sum over export times (descending) counts the
    deliveries exported later than f. Deliveries and lookups are first
    aggregated per (block, export time), and the running sums are computed
    across partitions, so neither a large block nor a popular export time
    lands in one task. The cost is O(n log T) rows instead of O(n^2) pairs.
    """
    ensure_checkpoint_dir(files.sparkSession)
    base = files.agg(F.min(F.unix_micros("landed_at")).alias("m")).first()["m"]
    delay = F.floor((F.unix_micros("landed_at") - F.unix_micros("exported_at")) / F.lit(1000000)).cast("bigint")
    columns = ["file_id", "file_name", "exported_at", "landed_at"]
    if base is None:
        return files.select(*columns, F.lit(0).cast("bigint").alias("overtaken_by"), delay.alias("delay_seconds")).limit(0)
    t = (F.unix_micros("landed_at") - F.lit(base)).alias("t")
    pts = files.select("file_id", t, F.unix_micros("exported_at").alias("e"))
    span = pts.agg(F.max("t")).first()[0]
    levels = F.sequence(F.lit(0), F.lit(max(int(span).bit_length(), 1) - 1))
    # Every delivery sits in one block per level.
    members = (
        pts.select(F.explode(levels).alias("lvl"), "t", "e")
        .select("lvl", F.expr("shiftright(t, lvl)").alias("blk"), "e")
        .groupBy("lvl", "blk", "e")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select("lvl", "blk", "e", F.lit(1).alias("kind"), "cnt")
    )
    # Landed-before set of f: for each set bit l of t(f), block (t >> l) - 1 of level l.
    lookups = (
        pts.select("file_id", "t", "e", F.explode(levels).alias("lvl"))
        .filter(F.expr("shiftright(t, lvl)").bitwiseAND(F.lit(1)) == 1)
        .select("file_id", "lvl", (F.expr("shiftright(t, lvl)") - 1).alias("blk"), "e")
    )
    distinct_lookups = lookups.select("lvl", "blk", "e").distinct().select(
        "lvl", "blk", "e", F.lit(0).alias("kind"), F.lit(0).cast("bigint").alias("cnt")
    )
    # For equal export times the lookup sorts first, so only strictly later exports are counted.
    summed = _running_sum_by_block(
        members.unionByName(distinct_lookups), ["lvl", "blk"], [F.col("e").desc(), F.col("kind").asc()], "cnt", "later"
    ).filter(F.col("kind") == 0).select("lvl", "blk", "e", "later")
    counted = lookups.join(summed, ["lvl", "blk", "e"]).groupBy("file_id").agg(F.sum("later").alias("overtaken_by"))
    return (
        files.join(counted.filter(F.col("overtaken_by") > 0), "file_id")
        .select(*columns, F.col("overtaken_by").cast("bigint"), delay.alias("delay_seconds"))
    )


def redelivered_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """File names delivered more than once, and whether all copies agree line for line.

    Copies agree when every (line_no, text) occurs in every delivery, and no
    delivery has lines the others lack.
    """
    deliveries = (
        files.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.col("deliveries") >= 2)
    )
    repeated = files.join(deliveries.select("file_name"), "file_name", "left_semi").select("file_id", "file_name")
    agreement = (
        lines.join(repeated, "file_id")
        .groupBy("file_name", "line_no", "text")
        .agg(F.count_distinct("file_id").alias("copies"))
        .groupBy("file_name")
        .agg(F.min("copies").alias("min_copies"))
    )
    return deliveries.join(agreement, "file_name", "left").select(
        "file_name", "deliveries", "first_landed_at", "last_landed_at",
        F.coalesce(F.col("min_copies") == F.col("deliveries"), F.lit(True)).alias("same_content"),
    )
