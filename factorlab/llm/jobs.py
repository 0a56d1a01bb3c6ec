"""The operators applied to a data folder with production parameters.

Each job takes (spark, data_dir), reads `documents` (and `labels` where it learns from
them) and returns one row per document, or per piece of one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm import (
    byte_pairs,
    exact_dedup,
    filter_audit,
    language_id,
    language_model,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    segmentation,
    similarity_join,
    token_counts,
    whitening,
)

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 1


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from `folder`, which defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fold(folds: int) -> F.Column:
    """A number from 0 to folds - 1 that depends on the document's id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_model.score_documents(documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a network that learns from four fifths of the labels."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold(5) != 0)
    network = quality_classifier.learn_quality(docs, labels)
    return quality_classifier.score_quality(docs, network).withColumn("held_out", fold(5) == 0)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_dedup.exact_duplicates(documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_rules.judge_documents(documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity_join.near_duplicates(documents(spark, data_dir))


def piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_counts.count_tokens(documents(spark, data_dir), tokenizer_file(PIECE_MODEL))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack_documents(documents(spark, data_dir))


def pack_documents(docs: DataFrame) -> DataFrame:
    """The pieces of docs with their place in sequences of packing.SEQUENCE_TOKENS tokens."""
    tokenizer = tokenizer_file(WORD_TOKENIZER).decode("utf-8")
    return packing.pack_sequences(packing.cut_documents(docs, tokenizer, END_OF_DOCUMENT))


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best segmentations of every document, with their piece ids."""
    return segmentation.segment_documents(documents(spark, data_dir), tokenizer_file(PIECE_MODEL))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans as `kind:start:end`."""
    found = personal_data.find_personal_data(documents(spark, data_dir))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> F.Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of(*personal_data.BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a model that learns from two thirds of them."""
    docs = documents(spark, data_dir)
    model = language_id.learn_languages(docs.where(fold(3) != 1))
    return language_id.identify_languages(docs, model).withColumn("held_out", fold(3) == 1)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each quality filter removes, by language, in every order of the filters."""
    return filter_audit.audit_filters(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digest of every document's byte-pair encoding, and the digest of what it decodes to."""
    ranks = tokenizer_file(BYTE_RANKS)
    encoded = byte_pairs.encode_documents(documents(spark, data_dir), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "ids")
    return byte_pairs.decode_documents(digests, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each usable embedding and whitened component, numbered from 1.

    A deviation beyond the range of a long is null."""
    usable = whitening.usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    white = whitening.whiten(usable.select("vec_id", whitening.on_grid(F.col("embedding")).alias("x")))
    return white.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        "c.whitened", "c.explained", "identity_error")
