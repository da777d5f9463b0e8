import math
from collections import Counter


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat()
    return v


def rows_of(values, digits=9):
    return [tuple(_norm(x, digits) for x in r) for r in values]


def same_multiset(a, b, digits=9):
    ca, cb = Counter(rows_of(a, digits)), Counter(rows_of(b, digits))
    return ca == cb, list((ca - cb).elements())[:5], list((cb - ca).elements())[:5]
