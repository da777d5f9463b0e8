"""Mixing sources to target weights, with a cap on how often a source repeats.

Each source asks for its share of the mix by weight, but gives at most
``max_epochs`` times what it holds. Sources above that cap are clamped to it,
and what they leave is shared again among the others by weight, until none is
above its cap. Then each document is taken as often as its source's target
goes wholly into the source, and a seeded part of the documents once more.

That part is chosen along a hash of the document id: a threshold on the hash
is set for each source where the documents below it add up to what is
missing. Taken sizes so miss the target by less than about one document, and
reruns choose the same documents.

Sizes are words; a NULL text has none. Documents without a source are a source
of their own. Rows that repeat a doc_id are taken together. A source that no
weight is given for, or a weight that is NULL or not above zero, gives nothing.
An empty table gives an empty result. Columns of the documents that are named
like an added one are replaced.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domstat.workspace import ensure_checkpoint_dir

#: Hash ranges in which a source's sizes are added up before its threshold is sought within one.
CELLS = 4096
#: A table of sources up to this size is sent to every task; a larger one is joined in shares.
BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 16 << 20
SHARES = 64


def word_count(text: Column | str) -> Column:
    """Number of stretches without ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: float | None = None, max_epochs: float = 3) -> DataFrame:
    """Add ``target`` to sources (source, source_size, weight); they share ``total``, by default all they hold."""
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = None, -1
    while True:
        full = F.lit(False) if level is None else F.col("w") * level >= F.col("cap")
        row = sources.select(weight.alias("w"), cap.alias("cap"), "source_size").agg(
            F.sum("source_size").alias("size"), F.sum(F.when(full, F.col("cap")).otherwise(0.0)).alias("capped"),
            F.sum(F.when(full, 0.0).otherwise(F.col("w"))).alias("open"), F.count_if(full).alias("full")).first()
        if row["full"] == clamped or not row["open"]:
            break
        clamped = row["full"]
        wanted = float(row["size"] if total is None else total)
        level = max(wanted - row["capped"], 0.0) / row["open"]
    return sources.withColumn("target", F.least(cap, weight * F.lit(level or 0.0)))


def mixed(docs: DataFrame, weights: DataFrame, total: float | None = None, max_epochs: float = 3, seed: int = 0) -> DataFrame:
    """Add size, source_size, target and times (how often the mix takes the document) to ``docs``.

    ``weights`` holds source and weight.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    at = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sizes = docs.select("source", at.alias("at"), word_count("text").alias("size")).groupBy("source", "at").agg(
        F.sum("size").alias("size")).checkpoint()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sources.join(weights.select(F.col("source").alias("of"), "weight"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of").checkpoint()
    filled = water_fill(weighted, total, max_epochs).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size")).checkpoint()

    # Sizes by hash range find the range in which the missing part is reached; its documents find the threshold.
    cell = F.shiftright(F.col("at"), 52)
    cells = sizes.groupBy("source", cell.alias("cell")).agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("cell")) - F.col("size")
    same = F.col("source").eqNullSafe(F.col("of"))
    needs = filled.select(F.col("source").alias("of"), "missing")
    border = (
        cells.withColumn("before", before).join(needs, same)
        .filter((F.col("before") < F.col("missing")) & (F.col("before") + F.col("size") >= F.col("missing")))
        .select("of", "missing", F.col("cell").alias("border"), "before")
    )
    running = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("at")) - F.col("size") / 2
    thresholds = (
        sizes.join(border, same & (cell == F.col("border"))).withColumn("middle", running)
        .groupBy(F.col("source").alias("of"), "border")
        .agg(F.max(F.when(F.col("middle") <= F.col("missing"), F.col("at"))).alias("last"))
        .select("of", F.coalesce("last", F.shiftleft(F.col("border"), 52) - 1).alias("last"))
    )
    chosen = filled.join(thresholds, same, "left").select(
        F.col("source").alias("of"), "source_size", "target", "whole", "last").checkpoint()
    return with_sources(docs, chosen, at).select(
        *[F.col(f"docs.`{c}`") for c in docs.columns if c not in ("size", "source_size", "target", "times")],
        word_count("docs.text").alias("size"), "chosen.source_size", "chosen.target",
        (F.col("chosen.whole") + F.when(at <= F.col("chosen.last"), 1).otherwise(0)).cast("int").alias("times"))


def with_sources(docs: DataFrame, chosen: DataFrame, at: Column) -> DataFrame:
    """Join each document with the row of its source; many documents of one source spread over all tasks."""
    size = chosen.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("of")).alias("bytes")).first()
    same = F.col("docs.source").eqNullSafe(F.col("chosen.of"))
    if size["rows"] <= BROADCAST_ROWS and (size["bytes"] or 0) <= BROADCAST_BYTES:
        return docs.alias("docs").join(F.broadcast(chosen).alias("chosen"), same, "left")
    shares = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))
    return docs.alias("docs").join(
        chosen.withColumn("share", shares).alias("chosen"), same & (F.pmod(at, F.lit(SHARES)) == F.col("chosen.share")), "left")
