"""Tables published as releases, each whole or not at all.

A build writes the rows of its releases to a folder of its own.  Only then does it add
their names to the list of published releases, in one small file that is committed at
once.  Readers follow the list, so a build that stops leaves what they see unchanged,
and building a release again replaces it for the next reader.  Builds of many tables work
the same way: all of their tables become current together.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.storage import read_if_exists


def publish(table: DataFrame, store: str, release_col: str = "release") -> None:
    """Publish the rows of `table`, one release for each value of release_col, under the folder `store`."""
    build = uuid.uuid4().hex
    rows = f"{store.rstrip('/')}/builds/{build}"
    table.write.parquet(rows)
    names = table.sparkSession.read.parquet(rows).select(F.col(release_col).alias("release")).distinct()
    listed = names.select("release", F.lit(build).alias("build"), F.lit(time.time_ns()).alias("published"))
    listed.coalesce(1).write.mode("append").parquet(f"{store.rstrip('/')}/published")


def published(spark: SparkSession, store: str, release_col: str = "release") -> DataFrame | None:
    """The rows of all current releases, or None when nothing has been published."""
    listed = read_if_exists(spark, f"{store.rstrip('/')}/published")
    if listed is None:
        return None
    newest = F.row_number().over(Window.partitionBy("release").orderBy(F.desc("published"), "build"))
    current = listed.withColumn("newest", newest).where("newest = 1").select(F.col("release").alias("_release"), F.col("build").alias("_build"))
    builds = [r[0] for r in current.select("_build").distinct().collect()]  # at most one for each release
    rows = spark.read.parquet(*(f"{store.rstrip('/')}/builds/{b}" for b in builds))
    build = F.regexp_extract(F.col("_metadata.file_path"), r"/builds/([0-9a-f]{32})/", 1)
    return rows.withColumn("_of", build).join(
        F.broadcast(current), (F.col(release_col) == F.col("_release")) & (F.col("_of") == F.col("_build")), "left_semi").drop("_of")


def new_build(store: str) -> str:
    """A folder for the tables of a build that commit_build makes current."""
    return f"{store.rstrip('/')}/builds/{uuid.uuid4().hex}"


def commit_build(spark: SparkSession, store: str, build: str) -> None:
    """Make a finished build the current one of its store.  Its name is added to a list, in one
    small file that is committed at once; earlier builds stay as they are."""
    row = spark.createDataFrame([(build.rsplit("/", 1)[1], time.time_ns())], "build string, committed bigint")
    row.coalesce(1).write.mode("append").parquet(f"{store.rstrip('/')}/committed")


def current_table(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """The table `name` of the store's current build, or None before the first one is committed."""
    committed = read_if_exists(spark, f"{store.rstrip('/')}/committed")
    if committed is None:
        return None
    build = committed.agg(F.max_by("build", F.struct("committed", "build"))).first()[0]
    return spark.read.parquet(f"{store.rstrip('/')}/builds/{build}/{name}")
