"""Best-fit packing of documents into training sequences of a fixed length.

Documents and the gaps of open sequences are ordered by size, and each round
matches all documents of the largest remaining size with the smallest gaps
that hold them. Which document goes into which gap is settled by rank: the
i-th document of its size takes the i-th place. A round therefore needs only
how many documents and gaps there are of each size, at most one number for
each possible length, and all rounds together fill the sequences exactly as
best-fit decreasing would, one document after the other. The documents
themselves stay distributed: they are ranked within hash shares of each size
and take their places by one join.

A NULL text counts as empty and is packed as its end token alone. An empty
table gives an empty result. Equal rows are packed once each.
"""

import json
import os
import re
from array import array
from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from domstat.workspace import ensure_checkpoint_dir

#: Rows of one size that are ranked together.
SHARE_ROWS = 100_000
#: Words whose ids a task remembers; the frequent ones come early.
REMEMBERED = 200_000
#: Bytes of tokens that a task hands on at once.
HANDED_ON = 4 << 20
#: Words of small Latin and Cyrillic letters, which are the same in lower case and in every composed form.
SMALL_LETTERS = re.compile("[a-zß-öø-ÿа-џ]+")
#: A word whose last letter is followed by ASCII punctuation only; < is left out, as special tokens begin with it.
ENDED_WORD = re.compile(rb"([^<]*(?:[A-Za-z]|\xc3[\x9f-\xb6\xb8-\xbf]))([!-/:;=-@\[-`{-~]+)", re.DOTALL)


def for_letters(model: Tokenizer, definition: dict) -> Tokenizer:
    """The tokenizer without the steps that leave a word of small letters as it is, which take most of its time.

    A tokenizer that does more than unify white space, composition and case,
    then split off runs of letters, comes back unchanged.
    """
    cleaning, splitting = definition.get("normalizer") or {}, definition.get("pre_tokenizer") or {}
    harmless = ({"type": "NFC"}, {"type": "Lowercase"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "})
    split, *rest = splitting.get("pretokenizers") or [{}]
    whole = r"[\p{L}]+" in split.get("pattern", {}).get("Regex", "").split("|") and (split["behavior"], split["invert"]) == ("Removed", True)
    bytewise = [(step["type"], step.get("add_prefix_space"), step.get("use_regex")) for step in rest] == [("ByteLevel", False, False)]
    if not (whole and bytewise and all(step in harmless for step in cleaning.get("normalizers", [cleaning]))):
        return model
    plain = Tokenizer(model.model)
    plain.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    return plain


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of each document, cut into pieces of at most ``length``.

    ``tokenizer`` is the path of a tokenizer file whose tokens never span white
    space or join punctuation to letters. Returns doc_id, piece, start, length and tokens (little-endian
    unsigned 32-bit ids).
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary())])
    steps = {name: json.loads(definition).get(name) for name in ("normalizer", "pre_tokenizer")}
    lowercase = "Lowercase" in json.dumps(steps["normalizer"])

    def encoded(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model, known = Tokenizer.from_str(definition), {b"": b""}
        letters_model = for_letters(model, steps)
        end = array("I", [end_id]).tobytes()
        out, held = [], 0
        for batch in batches:
            # One text at a time leaves the batch, which may hold very long ones.
            for doc_id, text in ((i.as_py(), t.as_py()) for i, t in zip(batch["doc_id"], batch["text"], strict=True)):
                data = (text or "").encode()
                # Capitals share the entry of small letters, unless that could make a special token.
                words = (data if b"<|" in data or not lowercase else data.lower()).replace(b"\n", b" ").split(b" ")
                fresh = {}
                if new := set(words).difference(known):
                    # Punctuation after a word is a token run of its own, so the word before it serves all its uses.
                    ended = {w: found.groups() for w in new if (found := ENDED_WORD.fullmatch(w))}
                    plain = new.difference(ended).union(*ended.values()).difference(known)
                    letters, others = [], []
                    for w in map(bytes.decode, plain):
                        (letters if SMALL_LETTERS.fullmatch(w) else others).append(w)
                    for words_model, some in ((letters_model, letters), (model, others)):
                        found = words_model.encode_batch_fast(some, add_special_tokens=False)
                        fresh |= {w.encode(): array("I", f.ids).tobytes() for w, f in zip(some, found, strict=True)}
                    for w, parts in ended.items():
                        fresh[w] = b"".join(fresh[part] if part in fresh else known[part] for part in parts)
                    full = len(known) >= REMEMBERED
                    known |= fresh
                ids = b"".join(map(known.__getitem__, words)) + end
                if fresh and full:
                    for w in fresh:
                        del known[w]
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    tokens = ids[at:at + 4 * length]
                    out.append((doc_id, piece, at // 4, len(tokens) // 4, tokens))
                held += len(ids)
                if held > HANDED_ON:
                    yield frame(out)
                    out, held = [], 0
        if out:
            yield frame(out)

    def frame(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encoded, "doc_id long, piece int, start long, length long, tokens binary")


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Give each piece a sequence_id and its offset there; all other columns stay.

    ``pieces`` holds doc_id, piece and length (1 to ``length``).
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = pieces.select("doc_id", "piece", "length", F.struct(*columns).alias("row")).checkpoint()
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = spark.createDataFrame(
        best_fit(counts, length), "length long, first_rank long, items long, per_sequence long, first_sequence long, first_offset long")
    shares = max(1, -(-max(counts.values(), default=0) // SHARE_ROWS))
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = (
        shared.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n"))
        .select("length", "share", (F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n")).alias("before"))
    )
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece")) - 1
    ranked = (
        shared.withColumn("within", within).join(before, ["length", "share"])
        .withColumn("rank", F.col("before") + F.col("within"))
    )
    rank = F.col("rank") - F.col("first_rank")
    placed = ranked.join(places, "length").filter((rank >= 0) & (rank < F.col("items")))
    return placed.select(
        "row.*",
        (F.col("first_sequence") + F.floor(rank / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + rank % F.col("per_sequence") * F.col("length")).alias("offset"),
    )


def best_fit(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int, int]]:
    """Match sizes with gaps, the largest size first, each with the smallest gap that holds it.

    ``counts`` says how many pieces there are of each size. Returns places:
    size, first rank, number of pieces, pieces for each sequence, first
    sequence, and offset in it.
    """
    places, gaps, sizes, opened = [], {}, [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, n))

    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            at = bisect_left(sizes, size)
            gap = sizes[at] if at < len(sizes) else length
            each = min(gap // size, left)
            if at < len(sizes):
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
                used = min(n, left // each)
                leave(gap, first + used, n - used)
            else:
                first, used = opened, left // each
                opened += used
            places.append((size, rank, used * each, each, first, length - gap))
            leave(gap - each * size, first, used)
            rank, left = rank + used * each, left - used * each
    return places
