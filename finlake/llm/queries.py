"""The corpus operators applied to the tables of a folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm import (byte_pairs, language, length_batches, near_texts, near_vectors, phrases, repeats,
                         sentence_pieces, shards, url_rules)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def shared_vocabulary(spark: SparkSession, path: str | None = None) -> byte_pairs.SharedVocabulary:
    """A byte-level BPE file; by default byte_bpe_50k.json in the folder that the environment variable TOKENIZER_DIR names."""
    return byte_pairs.SharedVocabulary(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def with_token_counts(docs: DataFrame, vocabulary: byte_pairs.SharedVocabulary) -> DataFrame:
    """(doc_id, n_tokens); a null text has none."""
    return byte_pairs.count(docs.select("doc_id", "text"), "text", "n_tokens", vocabulary)


def near_duplicate_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its class of near copies and the number it links with."""
    return near_texts.near_duplicates(table(spark, base, "documents"))


def shuffled_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents shuffled uniformly into 40 shards whose row counts differ by one at most."""
    docs = table(spark, base, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shards.shuffle_into_shards(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the 13-word windows that earlier documents hold."""
    left = repeats.remove_repeats(table(spark, base, "documents").select("doc_id", "text"))
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding with its component of near copies and the number it links with."""
    return near_vectors.near_duplicates(table(spark, base, "embeddings"))


def token_round_trip(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them.

    ``vocabulary`` is the path that ``shared_vocabulary`` takes.
    """
    shared = shared_vocabulary(spark, vocabulary)
    coded = byte_pairs.encode(table(spark, base, "documents").select("doc_id", "text"), "text", "ids", shared)
    counted = coded.select("doc_id", "ids", F.expr("cast(octet_length(ids) / 4 AS long)").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"))
    return byte_pairs.decode(counted, "ids", "decoded", shared).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_round_trip(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Piece counts of all documents, with digests of their ids and of the text decoded from them.

    ``model`` is the path of a SentencePiece model of merge type; by default
    piece_bpe_32k.model in the folder that the environment variable TOKENIZER_DIR names.
    """
    pieces = sentence_pieces.SharedPieces(spark, model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = sentence_pieces.encode(table(spark, base, "documents").select("doc_id", "text"), "text", "ids", pieces)
    counted = coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                           F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"))
    return sentence_pieces.decode(counted, "ids", "decoded", pieces).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of every language whose words belong together most, of those that occur 100 times or more."""
    return phrases.collocations(table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, by a model that never saw the fifth that is held out."""
    docs = table(spark, base, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    model = language.train(docs.where("NOT held_out"))
    return language.predict(docs.select("doc_id", "text", "held_out"), model).select("doc_id", "held_out", "lang_pred", "score", "accepted")


def length_bucketed_batches(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's place in a batch of documents of similar length in tokens.

    ``vocabulary`` is the path that ``shared_vocabulary`` takes.
    """
    return length_batches.pack(with_token_counts(table(spark, base, "documents"), shared_vocabulary(spark, vocabulary)), "n_tokens")


# Verdict, host and path: the longest that fits a URL decides.
URL_POLICY = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, by the policy or by rules mined from it."""
    return url_rules.judge(table(spark, base, "pages").select("page_id", "url"), URL_POLICY).select(
        "page_id", "host", "path", "rule", "verdict")
