"""From raw documents to training batches: language, near copies, repeats, packing.

Each stage takes (spark, docs, base folder) and returns a DataFrame. The stages
before the last return the columns of ``documents`` for what they keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm import language, length_batches, near_texts, repeats
from finlake.llm.queries import shared_vocabulary, with_token_counts
from finlake.session import new_output_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Set every document's language as identified; documents whose language is in doubt go."""
    found = language.predict(docs, language.train(docs))
    return found.where("accepted").withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near copies."""
    copies = near_texts.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take out of each document what an earlier one already says; every document stays."""
    left = repeats.remove_repeats(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def pack_batches(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Each document's batch among documents of similar length in tokens, and its place there."""
    return length_batches.pack(with_token_counts(docs, shared_vocabulary(spark)), "n_tokens")


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each stored before the next reads it."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        target = new_output_dir(spark, name)
        stage(spark, docs, base).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
