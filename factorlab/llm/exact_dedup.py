"""Exact deduplication through an extendible-hash index kept in shared files.

A directory over the leading bits of each text's 64-bit key doubles until no bucket holds
more keys than its capacity, and assigns every document to a bucket.  The owner of a key
compares the bytes of all texts that arrive under it.  Where they are one text, its entry
holds the surviving document and the number of copies.  Where texts collide on a key, each
gets its own entry, numbered as the key's chain.  Documents look their entry up by key and
digest.

Everything is built from DataFrame operations.  Copies are combined before any shuffle, so
a text held by a third of all rows costs one row per task, and an owner holds at most two
texts of a key at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab.storage import run_folder, write_table

#: Keys a bucket may hold before the directory splits it.
BUCKET_CAPACITY = 100_000


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, content, key): the text with null read as empty, and its 64-bit key."""
    content = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), content.alias("content"), F.xxhash64(content).alias("key"))


def directory(keys: DataFrame, capacity: int, bits: int) -> DataFrame:
    """(cell, bucket, depth) for every cell of `bits` leading key bits in use.

    A bucket is the shortest key prefix with at most `capacity` entries, which is where
    repeated doubling and splitting ends; a prefix of full length is never split.
    """
    cells = keys.groupBy(_cell(bits).alias("cell")).agg(F.count("*").alias("n"))
    levels = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn(
        "bucket", F.expr(f"shiftright(cell, {bits} - depth)"))
    filled = levels.withColumn("held", F.sum("n").over(Window.partitionBy("depth", "bucket")))
    fits = filled.where((F.col("held") <= capacity) | (F.col("depth") == bits))
    best = fits.groupBy("cell").agg(F.min_by(F.struct("bucket", "depth"), "depth").alias("b"))
    return best.select("cell", "b.bucket", "b.depth")


def _cell(bits: int) -> F.Column:
    return F.shiftrightunsigned("key", 64 - bits).cast("int")


def build_index(docs: DataFrame, folder: str, capacity: int = BUCKET_CAPACITY, bits: int | None = None) -> DataFrame:
    """Write the index of `docs` (as given by `keyed`) under `folder` and return it.

    One row per distinct text: bucket, depth, key, chain (position among the texts
    sharing the key, from 0), text_sha256, keep_id (its largest doc_id) and group_size.
    The directory uses `bits` leading key bits; by default as many as the number of keys
    asks for, and two more, so that buckets of uneven size can still be split.
    """
    keys = write_table(docs.select("key").distinct(), f"{folder}/keys")
    if bits is None:
        bits = (keys.count() // capacity).bit_length() + 2
    cells = F.broadcast(directory(keys, capacity, bits))  # a few rows for each `capacity` keys
    placed = docs.withColumn("cell", _cell(bits)).join(cells, "cell")
    copies = [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")]

    owned = placed.groupBy("bucket", "depth", "key").agg(F.min("content").alias("text"), F.max("content").alias("last"), *copies)
    entries = write_table(owned.select(
        "bucket", "depth", "key", F.lit(0).alias("chain"), F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size",
        (F.col("text") != F.col("last")).alias("collides")), f"{folder}/entries")

    collisions = write_table(entries.where("collides").select("key"), f"{folder}/collisions")
    texts = placed.join(collisions, "key", "left_semi").groupBy("bucket", "depth", "key", "content").agg(*copies)
    chain = F.row_number().over(Window.partitionBy("key").orderBy("text_sha256")) - 1
    chained = texts.withColumn("text_sha256", F.sha2("content", 256)).withColumn("chain", chain).drop("content")
    return write_table(entries.where("not collides").drop("collides").unionByName(chained), f"{folder}/buckets")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = BUCKET_CAPACITY, bits: int | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical; null counts as the empty text.  Of equal texts the
    row with the largest doc_id is kept.  Rows repeating a doc_id are each returned.  Only the
    id and text columns are read, so other columns never clash.  An empty table gives no rows.
    """
    rows = keyed(docs, id_col, text_col)
    index = build_index(rows, run_folder(docs.sparkSession, "exact-dedup"), capacity, bits)
    signed = rows.select("doc_id", "key", F.sha2("content", 256).alias("text_sha256"))
    found = signed.join(index, ["key", "text_sha256"])
    return found.select(F.col("doc_id").alias(id_col), "keep_id", "group_size",
                        (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row for each distinct text (that of the largest id), all columns kept.

    Rows that repeat both the kept id and its text stay together."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(id_col).distinct()
    return docs.join(kept, id_col, "left_semi").select(docs.columns)
