"""Toxicity classifier: compression distance to toxic and to ordinary language.

Toxic texts consist mostly of ordinary words, so dictionaries trained on
whole texts hardly differ. Both dictionaries are therefore built from the
words that set their side apart: a word counts once for each distinct word it
follows, which discounts copied passages, and the toxic dictionary takes the
words that are far more frequent that way in toxic texts; the ordinary one
takes as many bytes of the most frequent ordinary words.

A text's windows are its words. Each is compressed with both dictionaries,
behind a fixed carrier that both contain. The shares of windows whose size
difference reaches each of several thresholds are calibrated to the
probability that the text is toxic.

A text that is NULL or holds no word scores by its length alone. Without
labels of both kinds every text scores 0.
"""

import re
from collections import Counter

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from domstat.llm.compression import Calibration, fit_calibration, labelled_sample, size_with

DICTIONARY_BYTES = 8192
LEAST_CONTEXTS = 4
LEAST_LOG_RATIO = 2.5
THRESHOLDS = (1, 2, 3, 4, 5, 6, 8)
#: Characters that words lack, so that the carrier matches nothing but itself.
CARRIER = b"#~8{]<5$^}2&[@>7%|3"
#: Words whose difference a task remembers; the frequent ones come early.
REMEMBERED = 400_000
WORD = re.compile(r"\w+")


class ToxicityModel:
    """Two dictionaries and a calibration; ``score`` is a column of probabilities."""

    def __init__(self, toxic: bytes = b"", ordinary: bytes = b"", calibration: Calibration | None = None):
        self.toxic, self.ordinary, self.calibration = toxic, ordinary, calibration
        self._sizes, self._known = None, {}

    def __getstate__(self):
        return self.__dict__ | {"_sizes": None, "_known": {}}

    def difference(self, word: str) -> int:
        """Bytes by which the toxic dictionary beats the ordinary one on a word."""
        if self._sizes is None:
            parameters = zstandard.ZstdCompressionParameters(
                window_log=17, hash_log=14, chain_log=15, search_log=5, min_match=4, target_length=64,
                strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_dict_id=False)
            self._sizes = [
                size_with(zstandard.ZstdCompressionDict(d + CARRIER, dict_type=zstandard.DICT_TYPE_RAWCONTENT), parameters)
                for d in (self.toxic, self.ordinary)
            ]
        window = CARRIER + b" " + word.encode() + b" "
        return self._sizes[1](window) - self._sizes[0](window)

    def features(self, texts: pd.Series) -> np.ndarray:
        out = np.empty((len(texts), len(THRESHOLDS) + 3))
        for i, text in enumerate(texts):
            words, known = WORD.findall((text or "").lower()), self._known
            fresh = {word: self.difference(word) for word in set(words).difference(known)}
            if len(known) < REMEMBERED:
                known |= fresh
            found = np.array([known[w] if w in known else fresh[w] for w in words] or [0])
            n = len(found)
            out[i, :-3] = [np.log((found >= k).sum() + 0.5) - np.log(n + 1) for k in THRESHOLDS]
            out[i, -3:] = found.mean(), found.max(), np.log(n)
        return out

    def score(self, text: Column | str) -> Column:
        if self.calibration is None:
            return F.lit(0.0)

        def scores(texts: pd.Series) -> pd.Series:
            return pd.Series(self.calibration(self.features(texts)))

        return F.pandas_udf(scores, DoubleType())(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, eligible: Column | None = None, label: str = "toxic",
                 per_class: int = 4000, pieces_per_class: int = 4000) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1), at most ``per_class`` documents of each kind."""
    sample = labelled_sample(docs, labels, label, F.lit(True) if eligible is None else eligible, per_class, pieces_per_class)
    try:
        if not (sample.texts[0] and sample.texts[1]):
            return ToxicityModel()
        model = ToxicityModel(*dictionaries(sample.texts[1], sample.texts[0]))

        model.calibration = fit_calibration(sample, model.features, len(THRESHOLDS) + 3)
        return model
    finally:
        sample.rows.unpersist()


def contexts(texts: list[str]) -> Counter:
    """Of each word, how many distinct words it follows."""
    pairs: set[tuple[str, str]] = set()
    for text in texts:
        words = WORD.findall(text.lower())
        pairs.update(zip(words, words[1:], strict=False))
    return Counter(word for _, word in pairs)


def dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """The words that toxic texts use far more often, and the most frequent ordinary ones."""
    t, o = contexts(toxic), contexts(ordinary)
    shift = np.log((sum(o.values()) + 1) / (sum(t.values()) + 1))
    ratio = {w: np.log((n + 0.5) / (o[w] + 0.5)) + shift for w, n in t.items() if n >= LEAST_CONTEXTS}
    apart = sorted((w for w in ratio if ratio[w] > LEAST_LOG_RATIO), key=lambda w: (-ratio[w] * t[w], w))
    first = joined(apart, DICTIONARY_BYTES)
    return first, joined(sorted(o, key=lambda w: (-o[w], w)), len(first))


def joined(words: list[str], size: int) -> bytes:
    """The first words that fit into so many bytes, the most telling last, where matches are cheapest."""
    kept, used = [], 0
    for word in words:
        used += len(word.encode()) + 1
        if used > size:
            break
        kept.append(word)
    return (" ".join(["", *reversed(kept)]) + " ").encode().ljust(8, b" ")
