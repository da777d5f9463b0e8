"""Corpus queries as functions of ``(spark, folder)``.

``folder`` holds the tables ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id,
embedding) as Parquet.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domstat.llm.alignment import Vocabularies, align, with_link_counts
from domstat.llm.divergence import audit
from domstat.llm.linededup import remove_shared_lines
from domstat.llm.packing import pack, token_pieces
from domstat.llm.quality import fit_quality
from domstat.llm.sharding import shard
from domstat.llm.simhash import near_duplicates
from domstat.llm.topk import integer_vectors, top_k
from domstat.llm.toxicity import fit_toxicity

#: A score from here on counts as label 1.
LABEL_ONE_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out from training.

    Returns doc_id, held_out, score (higher: better text) and predicted
    (1: score of at least 0.3).
    """
    return _scores(spark, folder, fit_quality, _remainder(5) == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from training.

    Returns doc_id, held_out, score (higher: more toxic) and predicted
    (1: score of at least 0.3).
    """
    return _scores(spark, folder, fit_toxicity, _remainder(4) == 2)


def _scores(spark: SparkSession, folder: str, fit, held_out: Column) -> DataFrame:
    docs = _table(spark, folder, "documents")
    model = fit(docs, _table(spark, folder, "labels"), ~held_out)
    return (
        docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), model.score("text").alias("score"))
        .withColumn("predicted", (F.col("score") >= LABEL_ONE_FROM).cast("int"))
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and linked group of every document, for finding near copies.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that can be reached over fingerprints differing in 3 bits or fewer.
    """
    return near_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more sources share, except where each stands first.

    Returns doc_id, source, the remaining text and removed_lines.
    """
    docs = _table(spark, folder, "documents")
    return remove_shared_lines(docs).select("doc_id", "source", "text", "removed_lines")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048 tokens.

    The tokenizer file word_bpe_49k.json is looked for in the folder that the
    environment variable TOKENIZER_DIR names. Returns doc_id, piece, start,
    length, ids_crc32, sequence_id and offset.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(_table(spark, folder, "documents"), tokenizer)
    return pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the highest integer inner product, for every fiftieth vector.

    Components are multiplied by 256 and rounded down first. Returns query_id,
    rank, vec_id and score.
    """
    vectors = integer_vectors(_table(spark, folder, "embeddings"), scale=256)
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far sources of one language lie apart in their words, and which terms set each apart.

    Returns lang, source, part (pair or term), item (another source or a
    term), value in billionths, and rank. Terms count if 30 documents of the
    language hold them; 50 are listed for each source.
    """
    return audit(_table(spark, folder, "documents"), min_docs=30, top_terms=50)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, to carry over embeddings or labels by token.

    The files byte_bpe_50k.json and piece_bpe_32k.model are looked for in the
    folder that the environment variable TOKENIZER_DIR names. Returns doc_id,
    numbers of tokens, groups and links, n_best, count_sum, and a digest of
    the groups.
    """
    vocabularies = Vocabularies(*(os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    aligned = align(_table(spark, folder, "documents"), vocabularies).withColumn("groups_sha256", digest).drop("groups")
    return with_link_counts(aligned, vocabularies).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of documents that hold equally many bytes, for workers that read one shard each.

    Returns doc_id, size, text_crc32, law (``bytes``: what the shards have in
    common), shard, slot (place in the shard) and grown_shard (always NULL:
    another number of shards deals all documents anew).
    """
    return shard(_table(spark, folder, "documents"), shards=8).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
