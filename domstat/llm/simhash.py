"""Near-duplicate documents by SimHash, linked through a Gray-order index.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most ``max_bits``. Equal fingerprints are one entry of the index. Entries that
differ in 3 of 64 bits agree in one of 4 bands of 16 bits, so each entry is
listed once for each band, and only entries with an equal band are compared.

Each band's list is range-partitioned and sorted by the band and by the
fingerprint's Gray rank. That order puts fingerprints with few differing bits
side by side, so neighbours share many bits. A task factors the shared bits of
8 neighbours into a node above them, those of 8 nodes into the next node, and
so on; a search adds up the differences on its way down and leaves out every
node that exceeds the limit. A list too long for one task is cut into pieces,
and the pieces are compared with each other by the same search wherever their
shared bits allow a link.

Tasks hand on a hub for each linked group instead of its pairs, and the
groups are joined by connected components.

Texts that are NULL or hold no word have fingerprint 0 and are linked like any
other. Rows without a ``doc_id`` get a component only through others.
"""

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from domstat.operators.components import connected_components
from domstat.workspace import ensure_checkpoint_dir

FANOUT = 8
#: Entries of one band value that are searched in one go; longer lists are cut.
PIECE = 4096
#: Comparisons held at once.
FRONTIER = 2_000_000


def fingerprint(text: Column | str, words: int = 3) -> Column:
    """SimHash of a text's word shingles, as a signed 64-bit number."""

    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).astype(np.int64))

    return F.pandas_udf(hashed, LongType())(text)


def simhash(text: str | None, words: int = 3) -> int:
    """Bit i is 1 if it is set in over half of the shingles' XXH64 hashes."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(words, len(found)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[:len(found) - span].tolist(), ends[span:].tolist(), strict=True)], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """Returns doc_id, fingerprint (signed) and component_id, the smallest doc_id of the linked group."""
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint("text", words).alias("fingerprint")).checkpoint()
    entries = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(links(entries.select("fingerprint"), max_bits), "fingerprint", "hub")
    grouped = entries.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")).checkpoint()
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    found = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each linked group, the one with the smallest doc_id.

    Rows that repeat a doc_id count as one document; rows without one stay.
    """
    kept = near_duplicates(docs, words, max_bits).filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return (
        docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        .unionByName(docs.filter(F.col("doc_id").isNull()))
    )


def gray_rank(value: Column) -> Column:
    """Position of a 64-bit pattern in the Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def links(entries: DataFrame, max_bits: int = 3) -> DataFrame:
    """Rows (fingerprint, hub): fingerprints with the same hub are linked.

    ``entries`` holds distinct fingerprints; ``max_bits`` may be 1 to 7.
    """
    width = 64 // (max_bits + 1)
    bands = F.array(*[
        F.struct(F.lit(b).cast("long").alias("band"),
                 F.shiftrightunsigned("fingerprint", b * width).bitwiseAND(F.lit((1 << width) - 1)).alias("value"))
        for b in range(max_bits + 1)
    ])
    found = (
        entries.select(F.inline(bands), "fingerprint").withColumn("rank", gray_rank(F.col("fingerprint")))
        .repartitionByRange("band", "value", "rank").sortWithinPartitions("band", "value", "rank")
        .select("band", "value", "fingerprint")
        .mapInPandas(lambda batches: search_lists(batches, max_bits),
                     "fingerprint long, hub long, band long, value long, shared long, pattern long, members array<long>")
        .checkpoint()
    )
    pieces = found.filter(F.col("members").isNotNull()).drop("hub")
    others = pieces.toDF("fingerprint2", "band", "value", "shared2", "pattern2", "members2")
    differing = F.col("pattern").bitwiseXOR(F.col("pattern2")).bitwiseAND(F.col("shared")).bitwiseAND(F.col("shared2"))
    across = (
        pieces.join(others, ["band", "value"])
        .filter((F.col("fingerprint") < F.col("fingerprint2")) & (F.bit_count(differing) <= max_bits))
        .select("members", "members2")
        .mapInPandas(lambda batches: search_pieces(batches, max_bits), "fingerprint long, hub long")
    )
    return found.filter(F.col("members").isNull()).select("fingerprint", "hub").unionByName(across)


class GrayIndex:
    """Fingerprints in Gray order, one tree for each list, searched all at once.

    ``starts`` holds the first position of each list.
    """

    def __init__(self, prints: np.ndarray, starts: np.ndarray):
        self.levels = [(~np.zeros_like(prints), prints, None)]
        every, some = prints, prints
        while len(every) > len(starts):
            sizes = np.diff(np.append(starts, len(every)))
            within = np.arange(len(every)) - np.repeat(starts, sizes)
            cuts = np.flatnonzero(within % FANOUT == 0)
            every, some = np.bitwise_and.reduceat(every, cuts), np.bitwise_or.reduceat(some, cuts)
            shared = ~(every ^ some)
            self.levels.append((shared, every & shared, np.append(cuts, len(within))))
            starts = np.searchsorted(cuts, starts)

    def search(self, queries: np.ndarray, lists: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, entry) within ``max_bits``; ``lists`` tells in which list each query looks."""
        query, node = np.arange(len(queries)), lists
        above, apart = np.zeros(len(queries), np.uint64), np.zeros(len(queries), np.int64)
        for depth, (shared, pattern, children) in reversed(list(enumerate(self.levels))):
            # Bits that a node above has compared already are left out.
            apart = apart + np.bitwise_count((queries[query] ^ pattern[node]) & shared[node] & ~above)
            near = apart <= max_bits
            query, node, apart = query[near], node[near], apart[near]
            if depth:
                above = shared[node]
                first, count = children[node], children[node + 1] - children[node]
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                node = np.repeat(first, count) + step
                query, apart, above = (np.repeat(x, count) for x in (query, apart, above))
        return query, node


def merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position of each group after joining the groups of ``a`` and ``b``."""
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label


def hubs(prints: np.ndarray, label: np.ndarray) -> pd.DataFrame:
    """A row for each fingerprint of a group of two or more."""
    linked = np.bincount(label, minlength=len(label))[label] > 1
    return pd.DataFrame({"fingerprint": prints[linked].view(np.int64), "hub": prints[label[linked]].view(np.int64)})


def search_sorted(prints: np.ndarray, starts: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Link the entries of each list among themselves."""
    sizes = np.diff(np.append(starts, len(prints)))
    lists, label = np.repeat(np.arange(len(starts)), sizes), np.arange(len(prints))
    index, work = GrayIndex(prints, starts), np.cumsum(sizes[lists]) // FRONTIER
    for part in np.split(np.arange(len(prints)), np.flatnonzero(np.diff(work)) + 1):
        query, entry = index.search(prints[part], lists[part], max_bits)
        later = entry > part[query]
        label = merged(label, part[query[later]], entry[later])
    return hubs(prints, label)


def search_lists(batches, max_bits: int):
    """Search the lists of a sorted partition; hand on those that go on in another task or are too long."""
    none = dict.fromkeys(("band", "value", "shared", "pattern", "members"))

    def pieces(rows: np.ndarray):
        for i in range(0, len(rows), PIECE):
            prints = rows[i:i + PIECE, 2].copy().view(np.uint64)
            yield search_sorted(prints, np.zeros(1, np.int64), max_bits).assign(**none)
            every, some = np.bitwise_and.reduce(prints), np.bitwise_or.reduce(prints)
            shared = ~(every ^ some)
            yield pd.DataFrame({
                "fingerprint": rows[i:i + 1, 2], "hub": None, "band": rows[i, 0], "value": rows[i, 1],
                "shared": shared.view(np.int64), "pattern": (every & shared).view(np.int64), "members": [rows[i:i + PIECE, 2]]})

    def lists(rows: np.ndarray, continued: bool):
        starts = list_starts(rows)
        sizes = np.diff(np.append(starts, len(rows)))
        alone = sizes > PIECE
        alone[0] |= continued
        for i in np.flatnonzero(alone):
            yield from pieces(rows[starts[i]:starts[i] + sizes[i]])
        # A list of one entry links nothing.
        rest = rows[np.repeat(~alone & (sizes > 1), sizes)]
        if len(rest):
            yield search_sorted(rest[:, 2].copy().view(np.uint64), list_starts(rest), max_bits).assign(**none)

    rows, continued = np.empty((0, 3), np.int64), True
    for batch in batches:
        rows = np.concatenate([rows, batch.to_numpy(np.int64)])
        if len(rows) and (last := list_starts(rows)[-1]):
            yield from lists(rows[:last], continued)
            rows, continued = rows[last:], False
        if len(rows) > PIECE:
            full = len(rows) // PIECE * PIECE
            yield from pieces(rows[:full])
            rows, continued = rows[full:], True
    if len(rows):
        yield from pieces(rows)


def list_starts(rows: np.ndarray) -> np.ndarray:
    """Positions at which the band or its value changes."""
    return np.flatnonzero(np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(1)))


def search_pieces(batches, max_bits: int):
    """Link the entries of two pieces of one list with each other."""
    for batch in batches:
        for left, right in zip(batch["members"], batch["members2"], strict=True):
            a, b = (np.array(x, np.int64).view(np.uint64) for x in (left, right))
            index, label = GrayIndex(b, np.zeros(1, np.int64)), np.arange(len(a) + len(b))
            for i in range(0, len(a), 512):
                query, entry = index.search(a[i:i + 512], np.zeros(len(a[i:i + 512]), np.int64), max_bits)
                label = merged(label, query + i, entry + len(a))
            yield hubs(np.concatenate([a, b]), label)
