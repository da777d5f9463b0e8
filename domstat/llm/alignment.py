"""Alignment of two tokenizers' tokens over the same texts.

Tokenizer A is byte-level BPE, tokenizer B a SentencePiece model; both see a
space before the text. Tokens are intervals of the text's bytes. The
intervals of both are sorted by start, a running maximum of their ends tells
where a group of overlapping ones is over, and within the groups the overlaps
are expanded into pairs of tokens. Pairs that end at the same byte are links.

Neither tokenizer joins a word to the space behind it, so texts are cut
before words, and a task aligns each distinct word once. Two tokens that end
together are one the end of the other, which leaves few possible links: about
as many as both vocabularies have bytes. ``Vocabularies`` numbers them all,
and tables by link are small enough for every task.

A text that is NULL or empty has no tokens, nor has one that a tokenizer does
not give back byte for byte. Rows that repeat a document are treated alike.
"""

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from domstat.workspace import ensure_checkpoint_dir

#: A space between two characters that are not white space: a word starts here.
WORD_START = re.compile(r" (?<=\S )(?=\S)")
#: Words whose alignment a task remembers; the frequent ones come early.
REMEMBERED = 200_000
#: Bytes of text that are aligned at once.
AT_ONCE = 2 << 20
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes as: printable ones stand for themselves."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabularies:
    """Bytes of all tokens of both tokenizers, and the possible links (a, b) in order."""

    def __init__(self, a_file: str, b_file: str):
        with open(a_file, encoding="utf-8") as file:
            self.a_definition = file.read()
        with open(b_file, "rb") as file:
            self.b_definition = file.read()
        if (json.loads(self.a_definition).get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError(f"{a_file}: not a byte-level tokenizer")
        letters, a = byte_alphabet(), Tokenizer.from_str(self.a_definition)
        words = a.get_vocab()
        self.a = [b""] * (max(words.values()) + 1)
        for word, i in words.items():
            self.a[i] = bytes(letters[c] for c in word) if all(c in letters for c in word) else b""
        b = sentencepiece.SentencePieceProcessor(model_proto=self.b_definition)
        pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError(f"{b_file}: has pieces that join a word to the space behind it")
        self.b = [
            bytes([int(piece[3:5], 16)]) if b.is_byte(i) else b"" if b.is_control(i) or b.is_unknown(i)
            else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
        self.links = self._possible_links()

    def _possible_links(self) -> np.ndarray:
        ids: tuple[dict, dict] = ({}, {})
        for found, tokens in zip(ids, (self.a, self.b), strict=True):
            for i, token in enumerate(tokens):
                found.setdefault(token, []).append(i)
        pairs = set()
        for i, token in enumerate(self.a):
            pairs.update(self.code(i, j) for k in range(len(token)) for j in ids[1].get(token[k:], ()))
        for j, token in enumerate(self.b):
            pairs.update(self.code(i, j) for k in range(len(token)) for i in ids[0].get(token[k:], ()))
        return np.array(sorted(pairs), np.int64)

    def code(self, a, b):
        return a * len(self.b) + b

    def b_of_links(self) -> np.ndarray:
        return self.links % len(self.b)


def groups_of(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of intervals by start, and the number of each one's group in that order."""
    order = np.lexsort((end, start))
    reached = np.maximum.accumulate(end[order])
    return order, np.cumsum(np.r_[False, start[order][1:] >= reached[:-1]])


def overlaps(start_a, end_a, start_b, end_b) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in a, in b) of all overlapping intervals; each side is in order and without overlaps of its own."""
    first = np.searchsorted(end_b, start_a, "right")
    n = np.searchsorted(start_b, end_a, "left") - first
    a = np.repeat(np.arange(len(start_a)), n)
    return a, np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[a]


class Aligner:
    """Aligns words; lives in one task."""

    def __init__(self, vocabularies: Vocabularies):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        v = self.vocabularies = vocabularies
        self.a = Tokenizer.from_str(v.a_definition)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=v.b_definition)
        self.sizes = [np.array([len(token) for token in tokens], np.int64) for tokens in (v.a, v.b)]
        # Ids as text, with what stands behind them: a comma, or the end of the group's side.
        ids = [np.array([str(i) for i in range(len(tokens))], object) for tokens in (v.a, v.b)]
        self.texts = np.concatenate([ids[0] + ",", ids[0] + "|", ids[1] + ",", ids[1] + ";"])

    def align(self, words: list[str]) -> dict[str, tuple | None]:
        """For each word the numbers of A tokens, B tokens and groups, the groups as text, and its links; None where bytes differ."""
        if not words:
            return {}
        a = [e.ids for e in self.a.encode_batch_fast([f" {w}" for w in words], add_special_tokens=False)]
        b = self.b.encode(words, num_threads=1)
        data = [f" {w}".encode() for w in words]
        whole = b"".join(data)
        sides = list(zip((a, b), (self.vocabularies.a, self.vocabularies.b), strict=True))
        if any(b"".join([tokens[i] for ids in side for i in ids]) != whole for side, tokens in sides):
            same = [all(b"".join([tokens[i] for i in side[k]]) == word for side, tokens in sides) for k, word in enumerate(data)]
            return dict.fromkeys((w for w, ok in zip(words, same, strict=True) if not ok)) | self.align(
                [w for w, ok in zip(words, same, strict=True) if ok])

        flat = [np.fromiter((i for ids in side for i in ids), np.int64) for side in (a, b)]
        end = [np.cumsum(sizes[ids]) for sizes, ids in zip(self.sizes, flat, strict=True)]
        start = [e - sizes[ids] for e, sizes, ids in zip(end, self.sizes, flat, strict=True)]
        order, group = groups_of(np.concatenate(start), np.concatenate(end))
        is_b = order >= len(flat[0])
        # Within each group A's tokens stand before B's.
        by_side = np.lexsort((is_b, group))
        order, group, is_b = order[by_side], group[by_side], is_b[by_side]
        last = np.r_[(group[1:] != group[:-1]) | (is_b[1:] != is_b[:-1]), True]
        size_a, size_b = len(self.sizes[0]), len(self.sizes[1])
        texts = self.texts[np.concatenate(flat)[order] + np.where(is_b, 2 * size_a + size_b * last, size_a * last)].tolist()

        in_a, in_b = overlaps(start[0], end[0], start[1], end[1])
        linked = end[0][in_a] == end[1][in_b]
        in_a, in_b = in_a[linked], in_b[linked]
        codes = self.vocabularies.code(flat[0][in_a], flat[1][in_b])
        links = np.searchsorted(self.vocabularies.links, codes).astype("<u4").tobytes()

        n_a, n_b = (np.array([len(ids) for ids in side]) for side in (a, b))
        tokens = np.r_[0, np.cumsum(n_a + n_b)].tolist()
        groups = np.r_[0, np.cumsum(last & is_b)][tokens]
        at = (4 * np.searchsorted(in_a, np.r_[0, np.cumsum(n_a)])).tolist()
        return {
            word: (na, nb, n, "".join(texts[tokens[k]:tokens[k + 1]]), links[at[k]:at[k + 1]])
            for k, (word, na, nb, n) in enumerate(zip(words, n_a.tolist(), n_b.tolist(), np.diff(groups).tolist(), strict=True))}


def align(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Align both tokenizers on each document (doc_id, text).

    Returns doc_id, n_a, n_b, n_groups, groups and links. ``groups`` lists the
    token ids of each group, as in ``a1,a2|b1;a3|b2,b3``; ``links`` holds the
    numbers of all links in order, as little-endian unsigned 32-bit integers.
    """
    nothing = (0, 0, 0, "", b"")
    schema = pa.schema([("doc_id", pa.int64()), *[(n, pa.int64()) for n in ("n_a", "n_b", "n_groups")], ("groups", pa.string()), ("links", pa.binary())])

    def slices(batch: pa.RecordBatch):
        size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
        return [batch.slice(i, j - i) for i, j in zip(cuts, cuts[1:], strict=False) if j > i]

    def aligned(batches):
        aligner, known = Aligner(vocabularies), {}
        for batch in (part for whole in batches for part in slices(whole)):
            texts = [WORD_START.split(text) if text else None for text in batch["text"].to_pylist()]
            fresh = aligner.align(list(set().union(*filter(None, texts)).difference(known)))
            if len(known) < REMEMBERED:
                known |= fresh
                table = known
            else:
                table = known | fresh
            rows = []
            for words in texts:
                found = [table[word] for word in words] if words else [None]
                if None in found:
                    rows.append(nothing)
                else:
                    n_a, n_b, n, groups, links = zip(*found, strict=True)
                    rows.append((sum(n_a), sum(n_b), sum(n), "".join(groups)[:-1], b"".join(links)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows, strict=True))], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(aligned, ALIGNED)


def with_link_counts(aligned: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Add n_links, n_best and count_sum to aligned documents; ``links`` goes.

    A link counts as often as it occurs in all documents. ``n_best`` is the
    number of a document's links whose B token has no link that counts more,
    ``count_sum`` what its links count together.
    """
    ensure_checkpoint_dir(aligned.sparkSession)
    aligned, possible = aligned.checkpoint(), len(vocabularies.links)

    def counted(batches):
        total = np.zeros(possible, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["links"].to_pylist()), "<u4"), minlength=possible)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["link", "n"])

    totals = aligned.select("links").mapInArrow(counted, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toPandas()
    count = np.zeros(possible, np.int64)
    count[totals["link"].to_numpy(np.int64)] = totals["n"].to_numpy(np.int64)
    b = vocabularies.b_of_links()
    highest = np.zeros(len(vocabularies.b), np.int64)
    np.maximum.at(highest, b, count)
    best = count == highest[b]
    kept = [c for c in aligned.columns if c not in ("links", "n_links", "n_best", "count_sum")]

    def scored(batches):
        for batch in batches:
            links = [np.frombuffer(found, "<u4") for found in batch["links"].to_pylist()]
            added = ([len(x) for x in links], [int(best[x].sum()) for x in links], [int(count[x].sum()) for x in links])
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), *(pa.array(x, pa.int64()) for x in added)], [*kept, "n_links", "n_best", "count_sum"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    return aligned.mapInArrow(scored, f"{types}, n_links long, n_best long, count_sum long")
