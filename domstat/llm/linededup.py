"""Removal of boilerplate lines that many sites share.

A line's spread is the number of distinct sites that hold it. Each line hash
gets a HyperLogLog sketch of its sites, and the sketches merge as partial
aggregates do, so a line that stands in a third of all documents is no hot
spot. Sketches settle all lines but those whose estimate lies near the limit;
these are counted exactly. The lines found are few; as long as their counted number
allows, every task gets them all, so the documents' lines need not be dealt by
line and a very common one stays spread. Lines that reach the limit go from every document
but the one that holds them first, by doc_id, so no content is lost where
whole documents are copied across sites.

Lines are compared exactly, by a 64-bit hash. Lines of white space always
stay. Documents without a site share one. A NULL text stays NULL, and a text
whose lines all go becomes empty; no document is dropped. Rows that repeat a
document are treated alike. A column of the documents named ``removed_lines``
is replaced.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domstat.workspace import ensure_checkpoint_dir

#: Sketches of 2^10 registers err by 3.3% (one standard error).
SKETCH_LOG_SIZE = 10
STANDARD_ERROR = 0.033
#: Up to so many lines (under 100 bytes each) are sent to every task.
BROADCAST_ROWS = 500_000


def site_lines(docs: DataFrame, site: str) -> DataFrame:
    """Rows (doc_id, text_hash, position, line, site), by hash, of all lines that are not blank."""
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.xxhash64(site).alias("site"),
                    F.posexplode(F.split("text", "\n")).alias("position", "content"))
        .filter(F.trim("content") != "")
        .select("doc_id", "text_hash", "position", F.xxhash64("content").alias("line"), "site")
    )


def to_every_task(found: DataFrame) -> DataFrame:
    """``found``, a stored table, marked for broadcast if it is small enough."""
    return F.broadcast(found) if found.count() <= BROADCAST_ROWS else found


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Rows (line, first) of lines on at least ``min_sites`` sites; ``first`` is where each stands first."""
    margin = max(1.0, 4 * STANDARD_ERROR * min_sites)
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LOG_SIZE)).alias("sites"),
        F.min(F.struct("doc_id", "text_hash", "position")).alias("first"),
    ).filter(F.col("sites") >= min_sites - margin).checkpoint()
    near = spread.filter(F.col("sites") <= min_sites + margin).select("line")
    exact = (
        lines.join(to_every_task(near), "line", "left_semi").select("line", "site").distinct()
        .groupBy("line").agg(F.count(F.lit(1)).alias("exact")).filter(F.col("exact") >= min_sites)
    )
    return spread.filter(F.col("sites") > min_sites + margin).select("line", "first").unionByName(
        spread.join(exact, "line", "left_semi").select("line", "first"))


def remove_shared_lines(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, and their number in ``removed_lines``."""
    ensure_checkpoint_dir(docs.sparkSession)
    lines = site_lines(docs, site)
    spread = to_every_task(widespread_lines(lines, min_sites).checkpoint())
    here = F.struct("doc_id", "text_hash", "position")
    removed = (
        lines.join(spread, "line").filter(~here.eqNullSafe(F.col("first")))
        .groupBy(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"))
        .agg(F.collect_set("position").alias("positions"))
        .select("of_doc", "of_text", "positions")
    )
    same = F.col("docs.doc_id").eqNullSafe(F.col("removed.of_doc")) & (F.xxhash64("docs.text") == F.col("removed.of_text"))
    split = (
        docs.alias("docs").join(removed.alias("removed"), same, "left")
        .select(F.struct("docs.*").alias("doc"), F.col("removed.positions").alias("positions"))
        .withColumn("lines", F.when(F.col("positions").isNotNull(), F.split("doc.text", "\n")))
    )
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "positions")
    text = F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.col("lines")[i]), "\n"))
    return split.select(
        *[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns if c != "removed_lines"],
        F.when(F.col("positions").isNull(), 0).otherwise(F.size("positions")).alias("removed_lines"))
