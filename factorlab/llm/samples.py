"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Of a longer text so many characters are learned from.
MAX_CHARS = 100_000


def _low_hashes(thin: DataFrame, per_label: int) -> DataFrame:
    """The rows of each label with the lowest hashes: about twice per_label and 100 more, whatever the size of `thin`."""
    counts = thin.groupBy("label").agg(F.count("*").alias("n"))
    share = F.least(F.lit(1.0), (2 * per_label + 100) / F.col("n"))
    return thin.join(F.broadcast(counts), "label").where(F.col("h") <= -(2.0 ** 63) + share * 2.0 ** 64).drop("n")


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_label: int, max_rows: int = 10_000,
                    id_col: str = "doc_id", text_col: str = "text") -> list[tuple[str, object]]:
    """(text, label) of up to per_label documents of each label, and max_rows in all.

    The choice follows a hash of the id, so it is the same on every run.  `labels` holds ids
    with their label and may be docs itself; only it is ranked, and the texts of the chosen
    rows, up to MAX_CHARS each, are then read without a shuffle.  Rows without text or label are left out."""
    has_text = F.col(text_col).isNotNull() if text_col in labels.columns else F.lit(True)
    mixed = F.xxhash64(F.col(id_col).cast("string"), F.lit("sample"))
    thin = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), mixed.alias("h"), has_text.alias("has_text"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("h", "id"))
    chosen = _low_hashes(thin, per_label).where("has_text").drop("has_text").withColumn("rank", rank).where(F.col("rank") <= per_label).orderBy("rank", "h").limit(max_rows)
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.left(text_col, F.lit(MAX_CHARS)).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("rank", "h", "text", "label").collect()
    return [(r.text, r.label) for r in sorted(rows, key=lambda r: (r.rank, r.h, r.text))]
