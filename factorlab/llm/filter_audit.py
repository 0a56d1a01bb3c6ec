"""Audit how document filters interact when they are applied one after another.

Every filter has its own stored table of the ids that fail it.  In one order of the
filters a document is removed by the first filter that it fails; it is redundant for each
later one.  Documents that fail the same filters meet the same fate in every order, so
they are counted as a group first.  Joins over those groups then follow all orders: a
failure without an earlier failure (left anti) is a removal, one with an earlier failure
(left semi) is redundant.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab.llm.quality_rules import words_of
from factorlab.storage import run_folder, write_table

#: Filters by letter: too few words, too many repeated words, shouting, symbols, copies.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = "[#$%&*|]"


def measure(docs: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, part, fails, digest): the letters of the filters A to D that each text fails, and its SHA-256."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), text.alias("text"),
                       words_of(text).alias("words"))
    n = F.size("words")
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long")
    failing = {
        "A": n < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct("words")).cast("long") < MIN_DISTINCT_PERCENT * n.cast("long"),
        "C": 100 * capitals > MAX_CAPITAL_PERCENT * F.length("text").cast("long"),
        "D": F.col("text").rlike(SYMBOLS),
    }
    fails = F.array_compact(F.array(*(F.when(condition, letter) for letter, condition in failing.items())))
    return read.select("doc_id", "part", fails.alias("fails"), F.unhex(F.sha2("text", 256)).alias("digest"))


def write_failing_ids(measured: DataFrame, folder: str) -> DataFrame:
    """Write one table of failing ids for each filter under `folder`; returns them as (doc_id, filter).

    An id fails E when it isn't the smallest of its text."""
    first = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    copies = measured.select("doc_id").where("doc_id IS NOT NULL").join(first, "doc_id", "left_anti").withColumn("filter", F.lit("E"))
    failing = measured.select("doc_id", F.explode("fails").alias("filter")).union(copies)
    failing.write.partitionBy("filter").parquet(folder)
    return measured.sparkSession.read.schema("doc_id " + measured.schema["doc_id"].dataType.simpleString() + ", filter string").parquet(folder)


def group_by_failures(measured: DataFrame, failing: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, documents, good, toxic): documents counted by the set of filters that they fail.

    `failed` has bit k set for filter number k.  Labels count once for an id, however often they repeat it."""
    bit = F.expr(f"shiftleft(1, locate(filter, '{FILTERS}') - 1)")
    failed = failing.groupBy(F.col("doc_id").alias("failing_id")).agg(F.bit_or(bit).alias("failed"))
    marks = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    found = (measured.select("doc_id", "part")
             .join(failed, F.col("doc_id").eqNullSafe(F.col("failing_id")), "left")
             .join(marks, F.col("doc_id") == F.col("labelled_id"), "left"))
    return found.groupBy("part", F.coalesce("failed", F.lit(0)).alias("failed")).agg(
        F.count("*").alias("documents"), F.count("good").alias("good"), F.count("toxic").alias("toxic"))


def _steps(rows: DataFrame) -> DataFrame:
    """Each row with every step of every order: filter_order, step (from 1) and filter."""
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    return rows.withColumn("filter_order", F.explode(orders)).select(
        "*", F.posexplode(F.split("filter_order", "")).alias("step", "filter")).withColumn("step", F.col("step") + 1)


def follow_orders(groups: DataFrame) -> DataFrame:
    """The result of `audit_filters` from the small table of `group_by_failures`."""
    bit = F.expr(f"shiftleft(1, locate(filter, '{FILTERS}') - 1)")
    failures = _steps(groups.select("failed").distinct()).where(F.col("failed").bitwiseAND(bit) != 0)
    earlier = failures.select(F.col("failed").alias("f"), F.col("filter_order").alias("o"), F.col("step").alias("s"))
    after_another = (F.col("failed") == F.col("f")) & (F.col("filter_order") == F.col("o")) & (F.col("s") < F.col("step"))
    removals = failures.join(earlier, after_another, "left_anti").withColumn("removal", F.lit(True))
    redundant = failures.join(earlier, after_another, "left_semi").withColumn("removal", F.lit(False))

    key = ["part", "filter_order", "step", "filter"]
    removed = F.when(F.col("removal"), F.col("documents"))
    counted = removals.union(redundant).join(groups, "failed").groupBy(key).agg(
        F.sum(removed).alias("removed"),
        F.sum(F.when(~F.col("removal"), F.col("documents"))).alias("redundant"),
        F.sum(F.when(F.bit_count("failed") == 1, F.col("documents"))).alias("unique_fails"),
        F.sum(F.when(F.col("removal"), F.col("good"))).alias("good_lost"),
        F.sum(F.when(F.col("removal"), F.col("toxic"))).alias("toxic_lost"))
    parts = groups.groupBy("part").agg(F.sum("documents").alias("documents"))
    every = _steps(parts).join(counted, key, "left").fillna(0)
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return every.select(
        *key[:3], (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"), "removed", "redundant", "unique_fails",
        "good_lost", "toxic_lost", F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each part (value of part_col; null: the empty string), order of the filters and step.

    kept, removed and redundant count documents after and at the step; unique_fails those that
    fail its filter only; good_lost and toxic_lost the removed ones with that label; shapley
    sums the filter's removals over all orders.  Steps that remove nothing are listed too.

    Null text counts as empty.  Ids should be unique: rows that repeat one count each, and fail
    what any of them fails.  A null id fails no comparison with other ids.  An empty table has
    no parts, so no rows.  Other columns are not read."""
    folder = run_folder(docs.sparkSession, "filter-audit")
    measured = write_table(measure(docs, part_col, id_col, text_col), f"{folder}/measured")
    failing = write_failing_ids(measured, f"{folder}/failing")
    return follow_orders(write_table(group_by_failures(measured, failing, labels), f"{folder}/groups"))
