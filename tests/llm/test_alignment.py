"""The alignment of two tokenizers against a plain version, on texts made up for the tests."""

import os
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from domstat.llm import alignment

TEXTS = [
    "Hello, world! Hello again,\nworld.", None, "", " ", "  two  spaces \n\n end ", "literal ▁ mark", "<|endoftext|> and <s> are plain text",
    "naïve Ünïcode 日本語 🙂 \x1c 1,234.5", "antidisestablishmentarianism " * 300, "x" * 5000, "Hello, world! Hello again,\nworld.",
]


@pytest.fixture(scope="module")
def vocabularies():
    return alignment.Vocabularies(*(os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")))


def plain_groups(text, v):
    """Pairs of id lists between bytes where tokens of both end, from whole texts."""
    a, b = Tokenizer.from_str(v.a_definition), sentencepiece.SentencePieceProcessor(model_proto=v.b_definition)
    a.encode_special_tokens = True
    if not text:
        return []
    sides = [(a.encode(" " + text, add_special_tokens=False).ids, v.a), (b.encode(text), v.b)]
    if any(b"".join(tokens[i] for i in ids) != (" " + text).encode() for ids, tokens in sides):
        return []
    ends = [list(accumulate(len(tokens[i]) for i in ids)) for ids, tokens in sides]
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[i for i, e in zip(ids, found, strict=True) if start < e <= end] for (ids, _), found in zip(sides, ends, strict=True)])
        start = end
    return groups


@pytest.mark.parametrize("small", [False, True])
def test_alignment_equals_whole_texts(spark, vocabularies, monkeypatch, small):
    if small:
        monkeypatch.setattr(alignment, "AT_ONCE", 50)
        monkeypatch.setattr(alignment, "REMEMBERED", 3)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'theirs' as links")
    rows = alignment.with_link_counts(alignment.align(docs, vocabularies), vocabularies).collect()
    want = {i: plain_groups(text, vocabularies) for i, text in enumerate(TEXTS)}
    links = {i: [(a[-1], b[-1]) for a, b in groups] for i, groups in want.items()}
    count = Counter(pair for pairs in links.values() for pair in pairs)
    highest = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    assert len(rows) == len(TEXTS) and not want[5] and want[6]
    for row in rows:
        groups, pairs = want[row.doc_id], links[row.doc_id]
        assert row.groups == ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert (row.n_links, row.n_best, row.count_sum) == (
            len(pairs), sum(count[p] == highest[p[1]] for p in pairs), sum(count[p] for p in pairs))
    assert alignment.with_link_counts(alignment.align(docs.limit(0), vocabularies), vocabularies).count() == 0


def test_other_tokenizers_are_refused(tmp_path):
    other = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        alignment.Vocabularies(other, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
