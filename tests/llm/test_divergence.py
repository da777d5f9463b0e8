"""The word-use comparison of sources against plain Python, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from domstat.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]


def brute_force(rows, min_docs, top):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        counts[lang or "", source or ""].update(terms(text))
        holders[lang or ""].update(set(terms(text)))
    out = []
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= min_docs]
        groups = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(c, kept=kept):
            below = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // below for t in kept}

        average, p = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            telling = [(average[t] - p[s][t], t.encode()) for t in kept if groups[s][t] and p[s][t] > average[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(telling)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return Counter(out)


def test_audit_equals_brute_force(spark, monkeypatch):
    r = random.Random(5)
    words = [f"W{chr(97 + i)}" for i in range(20)] + ["Éa", "ÉA", "x2y", "naïve"]
    rows = [(" ".join(r.choices(words, range(1, 25), k=r.randrange(30))), r.choice(["en", "fr"]), r.choice("abbbcd")) for _ in range(300)]
    rows += [(None, "en", "silent"), ("", None, None), ("wa " * 5000, "en", "b"), ("wa", "de", "x"), ("wb", "de", "y")] + rows[:20]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    want = brute_force(rows, 4, 3)
    assert Counter(map(tuple, divergence.audit(docs, 4, 3).collect())) == want
    # Small parts and an early hand-over of counts change nothing.
    monkeypatch.setattr(divergence, "AT_ONCE", 5)
    monkeypatch.setattr(divergence, "COUNTED", 10)
    assert Counter(map(tuple, divergence.audit(docs, 4, 3).collect())) == want
    assert divergence.audit(docs.limit(0)).count() == 0


def test_rows_with_a_common_beginning_share_nodes():
    rows = [[(0, 9), (1, 7)], [(0, 9), (1, 7), (2, 4)], [(0, 9), (2, 4)], [(1, 7), (2, 6)]]
    times, missing = np.array([3, 1, 2, 5]), np.array([2, 3, 1])
    want = Counter()
    for row, n in zip(rows, times.tolist(), strict=True):
        for i, (a, x) in enumerate(row):
            for b, y in row[i + 1:]:
                za, zb = missing[a], missing[b]
                want[a, b] += n * (abs(x - y) - abs(x - zb) - abs(za - y) + abs(za - zb))
    place, p = (np.array([e[k] for row in rows for e in row]) for k in (0, 1))
    found = divergence.tree_corrections(np.cumsum([0, *map(len, rows)]), place, p, missing[place], times)
    assert {(a, b): v for a, b, v in zip(*map(np.ndarray.tolist, found), strict=True)} == dict(want)
