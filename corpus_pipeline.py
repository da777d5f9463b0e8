"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents that the
next one works on; the last returns token pieces with their place in the
sequences. ``run`` applies them to the table ``documents`` of a folder, which
also holds ``labels`` for the quality classifier.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domstat.llm.linededup import remove_shared_lines
from domstat.llm.mixing import mixed
from domstat.llm.packing import pack, token_pieces
from domstat.llm.quality import fit_quality
from domstat.llm.simhash import keep_one
from domstat.workspace import new_folder

#: Documents that score lower are rejected.
LEAST_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects; empty and NULL texts are among them."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(model.score("text") >= LEAST_QUALITY)


def _whole(docs: DataFrame) -> DataFrame:
    """doc_id, text and source, and the whole row in ``document``, where no column's name can clash."""
    return docs.select("doc_id", "text", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that ten or more sources share out of all documents but the first; ``n_chars`` follows the text."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return remove_shared_lines(_whole(docs)).select(
        *[new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies; all texts without words are one group."""
    return keep_one(docs)


def balanced_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that all sources count alike, each at most three times over.

    Documents without a source are a source of their own; those without words go as often as the rest of their source.
    """
    weights = docs.select("source").distinct().withColumn("weight", F.lit(1))
    taken = mixed(_whole(docs), weights).filter(F.col("times") > 0)
    return taken.select("document", F.explode(F.sequence(F.lit(1), "times")).alias("copy")).select("document.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack into sequences of 2048 tokens."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_shared_lines),
    ("near-duplicate removal", distinct_documents),
    ("source mixing", balanced_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each stage's result stored as Parquet for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = new_folder(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
