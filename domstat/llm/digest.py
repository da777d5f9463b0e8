"""Document fingerprints from the spread of a text's byte triplets.

A window of 5 bytes runs over the text, and 6 triplets of each window are
hashed into 128 buckets. The digest says for each bucket in which quarter of
all bucket counts its own lies, and holds the text's length on a logarithmic
scale and how the quartiles relate. Texts that share most passages have most
buckets in common; the difference of two digests is bounded, so it turns into
a likeness from 0 to 1.

Equal texts have equal digests. A NULL text counts as empty; texts too short
for a window are padded with zero bytes.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

BUCKETS = 128
#: Positions in the window of each triplet's bytes.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 1, 4), (0, 2, 4), (0, 3, 4))
#: A difference from here on counts as no likeness.
FARTHEST = 300
CHUNK = 1 << 20


def digest(text: str | None) -> str:
    """Length, two quartile ratios and 128 bucket quarters, as hexadecimal digits."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if len(data) < 5:
        data = np.append(data, np.zeros(5 - len(data), np.uint8))
    counts = np.zeros(BUCKETS, np.int64)
    for i in range(0, len(data) - 4, CHUNK):
        part = data[i:i + CHUNK + 4].astype(np.uint32)
        n = len(part) - 4
        for number, (a, b, c) in enumerate(TRIPLETS):
            mixed = part[a:a + n] * np.uint32(0x9E3779B1) + part[b:b + n] * np.uint32(0x85EBCA77) + part[c:c + n] * np.uint32(0xC2B2AE3D)
            mixed += np.uint32(number * 0x27D4EB2F & 0xFFFFFFFF)
            counts += np.bincount((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(25), minlength=BUCKETS)
    q1, q2, q3 = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quarters = ((counts > q1).astype(np.uint8) + (counts > q2) + (counts > q3)).reshape(-1, 4)
    packed = (quarters << np.array([6, 4, 2, 0], np.uint8)).sum(1, dtype=np.uint8)
    length = min(int(np.log2(len(data)) * 8), 255)
    ratios = int(q1 * 15 // max(q3, 1)) << 4 | int(q2 * 15 // max(q3, 1))
    return bytes([length, ratios]).hex() + packed.tobytes().hex()


def difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Difference scores of digests given as rows of bytes."""
    a, b = left.astype(np.int64), right.astype(np.int64)
    length = np.maximum(np.abs(a[:, 0] - b[:, 0]) - 1, 0)
    ratios = np.abs((a[:, 1] >> 4) - (b[:, 1] >> 4)) + np.abs((a[:, 1] & 15) - (b[:, 1] & 15))
    # Neighbouring quarters differ by chance; opposite ones count double.
    apart = sum(np.abs((a[:, 2:] >> s & 3) - (b[:, 2:] >> s & 3)) for s in (0, 2, 4, 6))
    far = sum((np.abs((a[:, 2:] >> s & 3) - (b[:, 2:] >> s & 3)) == 3) * 3 for s in (0, 2, 4, 6))
    return length + ratios + (apart + far).sum(1)


def fingerprint(text: Column | str) -> Column:
    """Digest of each text."""
    return F.pandas_udf(lambda texts: texts.map(digest, na_action=None), StringType())(text)


def likeness(left: Column | str, right: Column | str) -> Column:
    """1 for equal digests, 0 for those that differ by the bound or more; NULL where one is missing."""

    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        out = pd.Series(np.nan, a.index, dtype=float)
        both = a.notna() & b.notna()
        if both.any():
            rows = [np.frombuffer(bytes.fromhex("".join(x[both])), np.uint8).reshape(both.sum(), -1) for x in (a, b)]
            out[both] = 1 - np.minimum(difference(*rows), FARTHEST) / FARTHEST
        return out

    return F.pandas_udf(compared, DoubleType())(left, right)
