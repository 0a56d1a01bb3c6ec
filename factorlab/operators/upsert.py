"""Keep one current row per key while re-sent rows keep arriving.

The stored table is a sequence of committed versions under one folder:
`data/version=N` holds the rows of version N and `batches/version=N` the ids of
every batch merged so far, written last as the commit.  A merge writes version
N+1 from version N and the new batch, so readers never see a half-written table,
and a batch whose id is already committed changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.storage import read_if_exists


def _latest_version(spark: SparkSession, table: str) -> tuple[int | None, DataFrame | None]:
    """The latest committed version and its batch log (batch ids stay in Spark)."""
    log = read_if_exists(spark, f"{table}/batches")
    if log is None:
        return None, None
    latest = log.agg(F.max("version")).first()[0]
    if latest is None:
        return None, None
    version = int(latest)
    return version, log.where(F.col("version") == version).select("batch_id")


def current_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows of the latest committed version, or None before the first merge."""
    version, _ = _latest_version(spark, table)
    if version is None:
        return None
    return spark.read.parquet(f"{table}/data/version={version}")


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                   versions: str = "versions") -> DataFrame:
    """One row per non-null key: the row greatest in `order` (NULL sorts first), with
    the number of input versions behind it.  Rows that already carry a `versions`
    count (a stored table) add theirs.  The maximum combines partially on each task,
    so a hot key is reduced before the shuffle, and each value is shuffled once.
    """
    value_cols = [c for c in rows.columns if c not in keys and c != versions]
    weight: Column = F.col(versions) if versions in rows.columns else F.lit(1)
    tiebreak = [c for c in value_cols if c not in order]
    rank = F.struct(*[F.col(c) for c in (*order, *tiebreak)])
    kept = rows.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    agg = kept.groupBy(*keys).agg(
        F.max(rank).alias("_row"),
        F.sum(weight).cast("bigint").alias(versions),
    )
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols], versions)


def merge_latest(updates: DataFrame, table: str, batch_id: str, keys: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Merge a batch of rows into the stored table and return the current table.

    The stored row of a key is the greatest in `order` among all rows ever merged
    for it; versions counts those rows.  The result does not depend on how rows
    are split into batches, and merging an already committed batch id is a no-op.
    """
    spark = updates.sparkSession
    version, applied = _latest_version(spark, table)
    if applied is not None and not applied.where(F.col("batch_id") == F.lit(batch_id)).isEmpty():
        return spark.read.parquet(f"{table}/data/version={version}")
    if version is not None:
        old = spark.read.parquet(f"{table}/data/version={version}")
        weight = F.col("versions") if "versions" in updates.columns else F.lit(1).cast("bigint")
        updates = old.unionByName(updates.withColumn("versions", weight))
    fresh = latest_per_key(updates, keys, order)
    nxt = 0 if version is None else version + 1
    fresh.write.mode("overwrite").parquet(f"{table}/data/version={nxt}")
    log = spark.createDataFrame([(batch_id,)], "batch_id string")
    if applied is not None:
        log = applied.unionByName(log)
    log.write.mode("overwrite").parquet(f"{table}/batches/version={nxt}")
    return spark.read.parquet(f"{table}/data/version={nxt}")
