"""Quality classifier: which of two dictionaries compresses a text better.

One zstandard dictionary is trained on texts labelled good, one on texts
labelled bad. A text is cut into windows, each window is compressed with
both, and the difference of the total sizes, divided by the text's length, is
the main feature; the size itself, by length, tells repetitive and random
text. A logistic calibration turns both into the probability that the text is
good.

A text that is NULL or empty scores like the shortest text there is. Without
labels of both kinds, or with too few labelled texts to train dictionaries on,
every text scores 0.5.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from domstat.llm.compression import Calibration, fit_calibration, labelled_sample, size_with

WINDOW = 2048
DICTIONARY_BYTES = 32768
FEATURES = 6


class QualityModel:
    """Two dictionaries and a calibration; ``score`` is a column of probabilities."""

    def __init__(self, good: bytes = b"", bad: bytes = b"", calibration: Calibration | None = None):
        self.good, self.bad, self.calibration = good, bad, calibration
        self._sizes = None

    def __getstate__(self):
        return self.__dict__ | {"_sizes": None}

    def features(self, texts: Iterable[str | None]) -> np.ndarray:
        if self._sizes is None:
            parameters = zstandard.ZstdCompressionParameters.from_level(3, write_content_size=False, write_dict_id=False)
            self._sizes = [size_with(zstandard.ZstdCompressionDict(d), parameters) for d in (self.good, self.bad)]
        good, bad = self._sizes
        out = []
        for text in texts:
            data = (text or "").encode()
            windows = [data[k:k + WINDOW] for k in range(0, max(len(data), 1), WINDOW)]
            g, b, n = sum(map(good, windows)), sum(map(bad, windows)), len(data) + 16
            gain, size = (b - g) / n, min(g, b) / n
            out.append((gain, size, gain * gain, size * size, gain * size, 1 / np.log(n)))
        return np.array(out).reshape(-1, FEATURES)

    def score(self, text: Column | str) -> Column:
        if self.calibration is None:
            return F.lit(0.5)

        def scores(texts: pa.Array) -> pa.Array:
            # A few texts at a time, so that a task never holds a whole batch twice.
            parts = [self.calibration(self.features(texts.slice(i, 256).to_pylist())) for i in range(0, len(texts), 256)]
            return pa.array(np.concatenate([np.empty(0), *parts]))

        return F.arrow_udf(scores, DoubleType())(text)


def fit_quality(docs: DataFrame, labels: DataFrame, eligible: Column | None = None, label: str = "quality",
                per_class: int = 3000, pieces_per_class: int = 2000) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1), at most ``per_class`` documents of each kind."""
    sample = labelled_sample(docs, labels, label, F.lit(True) if eligible is None else eligible, per_class, pieces_per_class)
    try:
        if not (sample.texts[0] and sample.texts[1]):
            return QualityModel()
        trained = [dictionary(sample.texts[y]) for y in (1, 0)]
        if None in trained:
            return QualityModel()
        model = QualityModel(*trained)
        model.calibration = fit_calibration(sample, model.features, FEATURES)
        return model
    finally:
        sample.rows.unpersist()


def dictionary(texts: list[str]) -> bytes | None:
    """A trained dictionary; None where there is too little text to train on."""
    samples = [data[i:i + 512] for data in (t.encode() for t in texts) for i in range(0, len(data), 512)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return None
