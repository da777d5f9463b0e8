"""How far the word use of sources lies apart, language by language.

A group is what one source holds in one language. For every term kept in a
language (one that enough of its documents hold) a group has a smoothed
probability in whole billionths, and two groups are as far apart as these
differ, summed over all terms. All arithmetic is in whole numbers.

Most terms are missing in most groups. Where neither group of a pair has a
term, the difference is the same for all such terms; where one has it, it
depends on that group's probability alone and is added up by distinct values.
What is left are corrections for terms that both have. For these, each term's
row of nonzero probabilities, ordered by source, is inserted into a
frequent-pattern tree: rows with a common beginning share its nodes, and each
node settles the corrections between itself and its ancestors once, times the
number of rows through it. Sorted rows are such a tree written down, so tasks
build it from ranges of distinct rows and add up corrections by pair.

Terms are stretches of letters A to Z and of characters beyond ASCII; only A
to Z are put in lower case. A text, language or source that is NULL counts as
empty. Rows that repeat a document count again. An empty table gives an empty
result. Other columns are not read.
"""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domstat.workspace import ensure_checkpoint_dir

#: Probabilities are in billionths; each term counts five times more than it occurs.
SCALE, SMOOTHING = 1_000_000_000, 5
#: Distinct terms of all groups that a task counts before it hands them on.
COUNTED = 400_000
#: Entries of term rows that a task works on at once.
AT_ONCE = 1 << 20
#: Every byte that no term holds becomes a space, A to Z become a to z.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """Rows (lang, source, term, count, docs), added up within tasks; a term may have several rows for a group."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("count", pa.int64()), ("docs", pa.int64())])

    def handed_on(counts, holders):
        for (lang, source), found in counts.items():
            held = holders[lang, source]
            terms = [term.decode() for term in found]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(found), pa.string()), pa.array([source] * len(found), pa.string()), pa.array(terms, pa.string()),
                pa.array(found.values(), pa.int64(), size=len(found)), pa.array((held[term] for term in found), pa.int64(), size=len(found)),
            ], schema=schema)

    def counted(batches):
        counts, holders = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for i, (lang, source, text) in enumerate(zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")), strict=True)):
                terms = text.encode().translate(TERM_BYTES).split()
                counts[lang, source].update(terms)
                holders[lang, source].update(set(terms))
                if i % 100 == 0 and sum(map(len, counts.values())) > COUNTED:
                    yield from handed_on(counts, holders)
                    counts, holders = defaultdict(Counter), defaultdict(Counter)
        yield from handed_on(counts, holders)

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return texts.mapInArrow(counted, "lang string, source string, term string, count long, docs long")


def probability(count: str, total: str, terms: str) -> Column:
    """1 + floor(SCALE * (count + 5) / (total + 5 * terms)) of three columns, exact for counts of any size; 0 without terms."""
    return F.expr(
        f"if({terms} > 0, 1 + (cast({SCALE} as decimal(10,0)) * ({count} + {SMOOTHING})) div ({total} + {SMOOTHING} * {terms}), 0)")


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Terms that at least ``min_docs`` documents of their language hold: lang, term, lang_count, and source and count for each source."""
    return (
        term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source")
        .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("lang_count"), F.collect_list(F.struct("source", "count")).alias("found"))
        .filter(F.col("docs") >= min_docs).select("lang", "term", "lang_count", F.inline("found"))
    )


def groups_of(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row for each language and source: counts of both, the language's terms, the source's place and its probability of a missing term."""
    present = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    by_source = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("own_terms"))
    by_lang = kept.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count_distinct("term").alias("terms"))
    # Sources with many terms come first, so that rows begin alike.
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("own_terms"), "source"))
    return (
        present.join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left")
        .na.fill(0, ["total", "own_terms", "lang_total", "terms"])
        .select("lang", "source", "total", "lang_total", "terms", place.alias("place"), probability("0", "total", "terms").alias("missing"))
    )


def _added_up(codes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(codes, return_inverse=True)
    total = np.zeros(len(found), np.int64)
    np.add.at(total, at, values)
    return found, total


def tree_corrections(offsets: np.ndarray, place: np.ndarray, p: np.ndarray, missing: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Corrections (place, later place, value) of all pairs in sorted rows, by the tree that the rows make up.

    Row i holds the entries from offsets[i] to offsets[i + 1] and counts
    times[i]. A row adds a node for each entry behind the beginning that it
    has in common with the row before.
    """
    length = np.diff(offsets)
    row = np.repeat(np.arange(len(length)), length)
    depth = np.arange(offsets[-1]) - offsets[row]
    before = np.maximum(row - 1, 0)
    other = np.minimum(offsets[before] + depth, len(place) - 1)
    same = (row > 0) & (depth < length[before]) & (place == place[other]) & (p == p[other])
    common = np.minimum.reduceat(np.where(same, length[row], depth), offsets[:-1])
    width = int(place.max()) + 1
    codes, values = [], []
    for d in range(1, int(length.max())):
        first = np.flatnonzero(common <= d)
        through = np.add.reduceat(times, first)
        deep = length[first] > d
        node, through = offsets[first[deep]] + d, through[deep]
        above = (node - d)[:, None] + np.arange(d)
        node = node[:, None]
        value = (np.abs(p[node] - p[above]) - np.abs(p[node] - missing[above]) - np.abs(missing[node] - p[above])
                 + np.abs(missing[node] - missing[above])) * through[:, None]
        found = _added_up((place[above] * width + place[node]).ravel(), value.ravel())
        codes.append(found[0])
        values.append(found[1])
    if not codes:
        return (np.zeros(0, np.int64),) * 3
    code, value = _added_up(np.concatenate(codes), np.concatenate(values))
    return code // width, code % width, value


def shared_term_corrections(entries: DataFrame) -> DataFrame:
    """Rows (lang, place, other, value), to be added up, from entries (lang, term, place, p, missing)."""
    rows = (
        entries.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("place", "p", "missing"))).alias("path"))
        .groupBy("lang", "path").agg(F.count(F.lit(1)).alias("times"))
        .repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    )

    def corrected(batches):
        for batch in batches:
            lang, entries_ = batch["lang"].to_numpy(zero_copy_only=False), np.diff(batch["path"].offsets.to_numpy())
            # A part ends where the language does, or where its rows hold enough entries.
            ends = (np.r_[False, lang[1:] != lang[:-1]]) | (np.diff(np.r_[0, np.cumsum(entries_) // AT_ONCE]) > 0)
            cuts = [0, *np.flatnonzero(ends).tolist(), len(lang)]
            for i, j in zip(cuts, cuts[1:], strict=False):
                if i < j:
                    part = batch.slice(i, j - i)
                    flat = part["path"].flatten()
                    columns = [flat.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in range(3)]
                    found = tree_corrections(np.r_[0, np.cumsum(entries_[i:j])], *columns, part["times"].to_numpy())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang[i]] * len(found[0]), pa.string()), *map(pa.array, found)], ["lang", "place", "other", "value"])

    return rows.mapInArrow(corrected, "lang string, place long, other long, value long")


def audit(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the sources of documents (text, lang, source) within each language.

    Returns lang, source, part, item, value and rank (from 1 for each group
    and part, by value). In part ``pair`` the items are all other sources of
    the language and the value is their distance; in part ``term`` they are
    the ``top_terms`` terms that the source uses most above the language's
    average, and the value is the difference in probability.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kept = kept_terms(docs, min_docs).checkpoint()
    groups = groups_of(docs, kept).checkpoint()
    entries = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "place", "missing", probability("count", "total", "terms").alias("p"),
        probability("lang_count", "lang_total", "terms").alias("average")).checkpoint()

    others = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"), F.col("missing").alias("other_missing"))
    pairs = groups.join(others, "lang").filter("place != other").select("lang", "source", "item", "place", "other", "terms", "missing", "other_missing")
    nowhere = pairs.select("lang", "source", "item", "place", "other", F.expr("terms * abs(missing - other_missing)").alias("value"))
    one_sided = (
        entries.groupBy("lang", "place", "p").agg(F.count(F.lit(1)).alias("times")).join(pairs, ["lang", "place"])
        .groupBy("lang", "place", "other").agg(F.expr("sum(times * (abs(p - other_missing) - abs(missing - other_missing)))").alias("value"))
    )
    parts = one_sided.unionByName(shared_term_corrections(entries))
    both_ways = parts.unionByName(parts.select("lang", F.col("other").alias("place"), F.col("place").alias("other"), "value"))
    distances = (
        nowhere.unionByName(both_ways, allowMissingColumns=True).groupBy("lang", "place", "other")
        .agg(F.max("source").alias("source"), F.max("item").alias("item"), F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )
    telling = entries.filter("p > average").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("average")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return distances.select("*", rank).unionByName(telling.select("*", rank).filter(F.col("rank") <= top_terms))
