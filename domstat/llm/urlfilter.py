"""Allow and block lists for URLs: a blocked Bloom filter, then an exact join.

A list entry is a canonical host and a path prefix; it fits that host and its
subdomains. A URL is looked up under each of its host's suffixes with each
prefix of its path as long as some entry's. The filter, a fixed number of
512-bit blocks built by aggregation, lets through the keys that may be listed.
An exact join of these few removes the false positives, and the longest
entry that fits decides.

The filter never exceeds ``MOST_BLOCKS`` blocks (8 MB), whatever the list's
length; a longer list only lets more keys through to the join. URLs that are
NULL or have no ``://`` have an empty host and path. A URL that no entry fits
is allowed. Equal rows are judged once each. Columns of the pages that are
named like an added one are replaced.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from domstat.workspace import ensure_checkpoint_dir

WORDS = 8
MOST_BLOCKS = 1 << 17
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host(url: Column | str) -> Column:
    """What stands between ``://`` and the path, in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, CAPITALS, CAPITALS.lower()), F.lit(""))


def path(url: Column | str) -> Column:
    """What follows the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """Blocks of 8 words; each key sets one bit in each word of its block. ``keys`` has a column key."""
    blocks = min(MOST_BLOCKS, 1 << max(0, int(keys.count() * 16 // 512)).bit_length())
    words = F.array(*[
        F.struct(F.lit(i).alias("word"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {16 + 6 * i}) & 63 as int))").alias("bit"))
        for i in range(WORDS)
    ])
    set_bits = keys.select((F.col("key").bitwiseAND(F.lit(blocks - 1))).alias("block"), F.inline(words)).groupBy(
        "block", "word").agg(F.bit_or("bit").alias("bits")).toPandas()
    out = np.zeros((blocks, WORDS), np.int64)
    out[set_bits["block"], set_bits["word"]] = set_bits["bits"]
    return out


def may_hold(table: np.ndarray, key: Column | str) -> Column:
    """False only for keys that are not in the filter."""

    def probed(keys: pd.Series) -> pd.Series:
        k = keys.to_numpy(np.int64).view(np.uint64)
        hit = np.ones(len(k), bool)
        for i in range(WORDS):
            word = table[(k & np.uint64(len(table) - 1)).astype(np.int64), i].view(np.uint64)
            hit &= word >> (k >> np.uint64(16 + 6 * i) & np.uint64(63)) & np.uint64(1) == 1
        return pd.Series(hit)

    return F.pandas_udf(probed, BooleanType())(key)


def judge(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to ``pages``.

    ``rules`` holds host, path and verdict (allow or block); the path's case
    counts. The longest rule wins, and of equally long ones the one to block.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    key = F.xxhash64("suffix", "prefix")
    listed = rules.select(F.translate("host", CAPITALS, CAPITALS.lower()).alias("suffix"), F.col("path").alias("prefix"), "verdict")
    lengths = [r[0] for r in listed.select(F.length("prefix")).distinct().collect()]
    table = bloom_filter(listed.select(key.alias("key")).distinct())

    rows = pages.select(
        F.struct("*").alias("page"), host(url).alias("host"), path(url).alias("path"), F.monotonically_increasing_id().alias("row")).checkpoint()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.array(*[F.lit(n) for n in sorted(lengths)]).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = (
        rows.select("row", "path", F.explode(suffixes).alias("suffix"), fitting.alias("lengths"))
        .select("row", "path", "suffix", F.explode("lengths").alias("n"))
        .select("row", "suffix", F.expr("substring(path, 1, n)").alias("prefix"))
    )
    rank = F.struct(F.length("suffix") + F.length("prefix"), F.col("verdict"), F.concat("suffix", "prefix"))
    best = (
        keys.filter(may_hold(table, key)).join(listed, ["suffix", "prefix"])
        .groupBy("row").agg(F.max(rank).alias("best"))
        .select("row", F.col("best.col3").alias("rule"), F.col("best.verdict").alias("verdict"))
    )
    return rows.join(best, "row", "left").select(
        *[F.col(f"page.`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
        "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
