"""Turn a table of documents into packed training sequences.

Stages in order: drop documents without a known language, drop exact copies, keep one of
each group of near duplicates, replace personal data, pack what is left.  Every stage
takes (spark, docs, data_dir); its result is written as Parquet and read by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm import exact_dedup, jobs, language_id, personal_data, similarity_join
from factorlab.storage import run_folder, write_table

#: Below this score the language is not known well enough.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is found, with the `lang` column as it was."""
    return language_id.keep_known_languages(docs, language_id.learn_languages(docs), MIN_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return similarity_join.drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and n_chars, where there is one, counted anew."""
    clean = personal_data.redact_documents(docs)
    return clean.withColumns({c: F.length("text").cast(kind) for c, kind in docs.dtypes if c == "n_chars"})


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return jobs.pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("personal data", replace_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    folder, docs = run_folder(spark, "corpus-pipeline"), jobs.documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/stage-{number}")
    return docs
