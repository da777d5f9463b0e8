"""Shards of near equal size by a histogram sort.

Documents are ordered by a 64-bit key, and shards are stretches of that order
that hold equally many bytes. Where a stretch ends is found by counting: each
round counts exactly how many bytes lie below evenly spaced candidate keys
and looks closer only at the interval in which a shard has to end, until the
nearest candidate is close enough. The counts run over a table of keys and
sizes; the documents themselves are exchanged once, when all ends are known.

By default the key puts equal texts side by side, so that they share a shard
unless there are too many of them to fit. Large shards are sorted in several
parts, so no task holds a whole shard.

A NULL text is as long as an empty one. Documents of equal keys stay together.
An empty table gives an empty result. Columns of the documents that are named
like an added one are replaced.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from domstat.workspace import ensure_checkpoint_dir

#: Candidate keys that are counted in one round, for all ends together.
CANDIDATES = 1 << 16
#: At most so many bits of the key are settled in one round.
STEP_BITS = 10
#: Bytes that one task sorts.
PART_BYTES = 32 << 20
LOWEST = -(1 << 63)


def byte_size(text: Column | str) -> Column:
    """Bytes of a text in UTF-8, and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def copies_side_by_side() -> Column:
    """A key whose upper 40 bits follow from the text and the others from the id."""
    upper = F.shiftleft(F.shiftright(F.xxhash64("text"), 24), 24)
    return upper.bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id"), 40))


def shard(docs: DataFrame, shards: int = 8, tolerance: float = 0.005, key: Column | None = None) -> DataFrame:
    """Add size, shard (from 0) and slot (place in the shard, from 0) to documents (doc_id, text).

    ``key`` is a column of whole numbers to order by. A shard misses its equal
    share by about ``tolerance`` of it, or by a document that is longer than that.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    key = copies_side_by_side() if key is None else F.coalesce(key.cast("long"), F.lit(LOWEST))
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), key.alias("key"), byte_size("text").alias("size"))
    keys = sized.select("key", "size").checkpoint()
    total = keys.agg(F.sum("size")).first()[0] or 0
    pieces = max(1, -(-total // (shards * PART_BYTES)))
    ends = boundaries(keys, total, shards * pieces, tolerance)
    first_rows = [rows for _, rows in ends[::pieces]]
    parts = {start: (part, part // pieces, rows - first_rows[part // pieces]) for part, (start, rows) in enumerate(ends)}

    place = F.element_at(F.filter("parts", lambda p: p["start"] <= F.col("key")), -1)
    placed = sized.withColumn("cell", F.shiftright("key", 64 - STEP_BITS)).join(
        F.broadcast(part_table(spark, parts)), "cell").select("doc", "key", "size", place.alias("place"))
    order = Window.partitionBy("place.part").orderBy("key", "doc.doc_id")
    added = {
        "size": F.col("size"), "shard": F.col("place.shard"),
        "slot": F.col("place.before") + F.row_number().over(order) - 1,
    }
    return placed.select(*[F.col(f"doc.`{c}`") for c in docs.columns if c not in added], *[c.alias(n) for n, c in added.items()])


def boundaries(keys: DataFrame, total: int, parts: int, tolerance: float) -> list[tuple[int, int]]:
    """First key of each of ``parts`` equal stretches of keys (key, size), and the rows before it."""
    allowed = tolerance * total / parts
    found = []
    # Intervals, named by the upper bits of their keys: bytes and rows before them, and the ends to find in them.
    intervals, level = {0: (0, 0, [total * j / parts for j in range(1, parts)])}, 64
    while any(ends for _, _, ends in intervals.values()):
        bits = min(level, STEP_BITS, max(1, (CANDIDATES // len(intervals)).bit_length() - 1))
        inside = keys if level == 64 else keys.filter(F.shiftright("key", level).isin(list(intervals)))
        level -= bits
        counted = inside.groupBy(F.shiftright("key", level).alias("cell")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
        cells = {}
        for row in sorted(counted):
            cells.setdefault(row["cell"] >> bits if level + bits < 64 else 0, []).append(row)
        closer = {}
        for name, (size, rows, ends) in intervals.items():
            for cell in cells.get(name, []):
                for end in [e for e in ends if size < e <= size + cell["size"]]:
                    below = end - size <= size + cell["size"] - end
                    if min(end - size, size + cell["size"] - end) <= allowed or cell["rows"] == 1 or not level:
                        found.append((cell["cell"] << level, rows) if below else ((cell["cell"] + 1) << level, rows + cell["rows"]))
                    else:
                        closer.setdefault(cell["cell"], (size, rows, []))[2].append(end)
                size, rows = size + cell["size"], rows + cell["rows"]
        intervals = closer
    return [(LOWEST, 0), *sorted(found)]


def part_table(spark: SparkSession, parts: dict[int, tuple[int, int, int]]) -> DataFrame:
    """For each value of a key's upper bits the parts it may lie in, in order: 1024 rows, and one entry more for each part."""
    starts, rows, at = sorted(parts), [], 0
    for cell in range(-(1 << STEP_BITS - 1), 1 << STEP_BITS - 1):
        first, inside = cell << 64 - STEP_BITS, []
        while at + 1 < len(starts) and starts[at + 1] <= first:
            at += 1
        for start in starts[at:]:
            if inside and start >= first + (1 << 64 - STEP_BITS):
                break
            part, shard_, before = parts[start]
            inside.append({"start": start, "part": part, "shard": shard_, "before": before})
        rows.append({"cell": cell, "parts": inside})
    schema = "array<struct<cell:bigint,parts:array<struct<start:bigint,part:int,shard:int,before:bigint>>>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), schema)))
