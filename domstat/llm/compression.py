"""What the compression classifiers share: labelled samples, zstandard sizes, calibration.

A model is fitted on a bounded sample of labelled rows, chosen by a hash of
the document id, so that refitting on the same tables gives the same model.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 4096


@dataclass
class Sample:
    """Labelled documents: ``rows`` (label, text) in Spark, and a bounded part of their text here."""

    rows: DataFrame
    texts: dict[int, list[str]]
    totals: dict[int, int]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, eligible: Column,
                    per_class: int, pieces_per_class: int) -> Sample:
    """At most ``per_class`` documents of each label, and ``pieces_per_class`` pieces of their texts.

    ``eligible`` is a condition on ``doc_id`` that says which labels may be
    used. An id whose labels are missing or contradict each other is left out.
    The piece texts come to the Spark driver: at most twice
    ``pieces_per_class`` x ``PIECE_CHARS`` characters.
    """
    known = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & eligible)
        .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .filter(F.col("label") == F.col("other")).select("doc_id", F.col("label").cast("int").alias("label"))
    )
    totals = {int(r["label"]): r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    order = F.xxhash64(F.lit(label), F.col("doc_id"))
    first = [known.filter(F.col("label") == y).orderBy(order, "doc_id").limit(per_class) for y in (0, 1)]
    rows = (
        docs.select("doc_id", "text").filter(F.length("text") > 0)
        .join(F.broadcast(first[0].unionByName(first[1])), "doc_id").persist()
    )
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(PIECE_CHARS))
    pieces = rows.select("doc_id", "label", "text", F.explode(starts).alias("start")).select(
        "label", F.xxhash64("doc_id", "start").alias("at"), F.expr(f"substring(text, start, {PIECE_CHARS})").alias("piece"))
    texts = {
        y: list(dict.fromkeys(r["piece"] for r in pieces.filter(F.col("label") == y)
                              .orderBy("at", "piece").limit(pieces_per_class).collect()))
        for y in (0, 1)
    }
    return Sample(rows, texts, totals)


def fit_calibration(sample: Sample, features: Callable[[pd.Series], np.ndarray], width: int) -> "Calibration":
    """Measure the sampled documents where they are and calibrate on their ``width`` features."""
    names = [f"f{i}" for i in range(width)]

    def measured(batches):
        for batch in batches:
            yield pd.DataFrame(features(batch["text"]), columns=names).assign(label=batch["label"])

    found = sample.rows.mapInPandas(measured, ", ".join(f"{n} double" for n in names) + ", label int").toPandas()
    return calibrate(found[names].to_numpy(), found["label"].to_numpy(), sample.totals)


def size_with(dictionary: zstandard.ZstdCompressionDict, parameters: zstandard.ZstdCompressionParameters) -> Callable[[bytes], int]:
    """A function that tells how many bytes a text takes when compressed with the dictionary."""
    dictionary.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters).compress
    return lambda data: len(compress(data))


@dataclass
class Calibration:
    """Logistic regression from features to the probability of label 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        z = self.weights[0] + ((features - self.mean) / self.scale) @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def calibrate(features: np.ndarray, y: np.ndarray, totals: dict[int, int], ridge: float = 0.01) -> Calibration:
    """Fit by Newton steps; rows are weighted so that the labels count as often as they occur."""
    mean, scale = features.mean(0), features.std(0) + 1e-9
    x = np.c_[np.ones(len(features)), (features - mean) / scale]
    share = np.array([totals[k] / max((y == k).sum(), 1) for k in (0, 1)])[y]
    share = share / share.mean()
    penalty = np.full(x.shape[1], ridge * len(y))
    penalty[0] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (share * (p * (1 - p) + 1e-6))[:, None]).T @ x + np.diag(penalty),
                               x.T @ (share * (p - y)) + penalty * w)
        w = w - step
        if np.abs(step).max() < 1e-8:
            break
    return Calibration(mean, scale, w)
