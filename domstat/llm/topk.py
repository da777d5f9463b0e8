"""Exact top-k search by inner product, without random access to scores.

Candidates are dealt into blocks, and each block keeps one list for each
dimension, sorted by that component. For a query, a dimension's list is read
from its large end where the query's component is positive and from its small
end where it is negative. What has been read bounds every candidate's score:
a component not seen yet is no better than the last one read and no worse
than the list's other end. Reading goes on until hardly more than k
candidates' upper bounds reach the k-th best lower bound; all others are out,
and the scores of the rest are then resolved. A block answers many queries at
a time, so the bounds of all of them are a few matrix products.

The best k of each block hold the best k of all. Ties go to the smaller
vec_id. Rows with the query's own vec_id are never its candidates; where there
are fewer than k others, all are returned. Vectors that are NULL or hold a NULL
or non-finite component take no part; shorter vectors are taken as padded with
zeros. Equal rows count once each as candidates, and ask only once as queries.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES = 4096
QUERIES = 2048
#: Depths at which the bounds are compared, as shares of the lists.
DEPTHS = (0.05, 0.15, 0.4)


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows (vec_id, vector) of components times ``scale``, rounded down."""
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """Returns query_id, rank (from 1), vec_id and score; both inputs hold vec_id and vector."""
    queries = queries.dropDuplicates(["vec_id", "vector"])
    sizes = [max(1, -(-frame.count() // size)) for frame, size in ((queries, QUERIES), (candidates, CANDIDATES))]
    block = [F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in sizes]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in sizes]
    asked = queries.withColumn("q", block[0]).withColumn("c", every[1])
    held = candidates.withColumn("c", block[1]).withColumn("q", every[0])
    best = asked.groupBy("q", "c").cogroup(held.groupBy("q", "c")).applyInPandas(
        lambda left, right: search_block(left, right, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


def search_block(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best k of a block for each query, by bounds on sorted lists."""
    if not len(queries) or not len(block):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    width = max(queries["vector"].map(len).max(), block["vector"].map(len).max(), 1)
    asked, held = matrix(queries["vector"], width), matrix(block["vector"], width)
    asked_ids, held_ids = queries["vec_id"].to_numpy(), block["vec_id"].to_numpy()
    own = asked_ids[:, None] == held_ids[None, :]
    # Bounds are computed in floating point, with room for its rounding.
    x, up, down = held.astype(float), np.maximum(asked, 0).astype(float), np.minimum(asked, 0).astype(float)
    slack = 1e-9 * (np.abs(asked).sum(1).astype(float) * max(float(np.abs(x).max()), 1.0))[:, None]
    lists = np.sort(x, axis=0)
    low, high = lists[0], lists[-1]
    stay = ~own
    if len(held) > 4 * k:
        for depth in DEPTHS:
            read = min(int(depth * len(held)), len(held) - 1)
            top, bottom = lists[len(held) - 1 - read], lists[read]
            upper = up @ np.maximum(x, top).T + down @ np.minimum(x, bottom).T + slack
            lower = up @ np.where(x >= top, x, low).T + down @ np.where(x <= bottom, x, high).T - slack
            lower[own] = -np.inf
            reached = np.partition(lower, len(held) - k, axis=1)[:, len(held) - k]
            stay &= upper >= reached[:, None]
            if stay.sum() <= 4 * k * len(asked):
                break
    query, entry = np.nonzero(stay)
    score = np.concatenate([
        np.einsum("ij,ij->i", asked[query[i:i + 100_000]], held[entry[i:i + 100_000]]) for i in range(0, len(query), 100_000)
    ] or [np.zeros(0, np.int64)])
    found = pd.DataFrame({"query": query, "query_id": asked_ids[query], "vec_id": held_ids[entry], "score": score})
    found = found.sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query").head(k)[["query_id", "vec_id", "score"]]
