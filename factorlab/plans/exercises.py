"""Per-exercise analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.design import Z95
from factorlab.functions.names import humanize_id


def exercise_names(raw_sessions_problem: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every exercise id seen in the sessions (exact text) or in the catalog, with
    its display name, where it appears, its catalog order and its session rows.

    raw_sessions_problem holds one column problem_id, one row per session row.
    """
    used = (raw_sessions_problem.where(F.col("problem_id").isNotNull())
            .groupBy("problem_id").agg(F.count(F.lit(1)).alias("session_rows")))
    cat = catalog.select("problem_id", F.col("problem_name").alias("_title"), "catalog_order")
    j = used.join(cat, "problem_id", "full")
    return j.select(
        "problem_id",
        F.coalesce("_title", humanize_id("problem_id")).alias("problem_name"),
        F.col("catalog_order").isNotNull().alias("in_catalog"),
        F.col("session_rows").isNotNull().alias("in_sessions"),
        "catalog_order",
        F.coalesce("session_rows", F.lit(0)).cast("bigint").alias("session_rows"),
    )


def exercise_summary(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Use, solve rate, effort and median attempts per exercise name over S."""
    s = sessions.where(F.col("problem_name").isNotNull())
    att = F.col("attempts") > 0
    main = s.groupBy("problem_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(att).alias("attempted"),
        F.count_distinct(F.when(att, F.col("participant_id"))).alias("participants"),
        F.count_if(att & F.col("solved")).alias("_solved"),
        F.sum(F.when(att, F.col("attempts"))).alias("_attempts"),
    )
    med = (s.where(att).groupBy("problem_name", "attempts").agg(F.count(F.lit(1)).alias("cnt"))
           .groupBy("problem_name").agg(F.percentile(F.col("attempts").cast("double"), 0.5, F.col("cnt"))
                                        .alias("median_attempts")))
    titles = catalog.select(F.col("problem_name")).distinct().withColumn("in_catalog", F.lit(True))
    j = main.join(med, "problem_name", "left").join(titles, "problem_name", "left")
    return j.select(
        "problem_name", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), "rows", "attempted",
        "participants",
        F.when(F.col("attempted") > 0, 100.0 * F.col("_solved") / F.col("attempted")).alias("solve_pct"),
        F.try_divide(F.col("_attempts").cast("double"), F.col("_solved")).alias("attempts_per_solve"),
        "median_attempts",
    )


def attempts_by_cell_and_problem(sessions: DataFrame) -> DataFrame:
    """Mean attempts with a 95% interval, distinct participants and solved rows for
    every (cell, exercise name) pair present in D."""
    d = sessions.where((F.col("attempts") > 0) & F.col("problem_name").isNotNull())
    a = F.col("attempts").cast("double")
    n = F.count(F.lit(1))
    return d.groupBy("cell", "cell_order", "problem_name").agg(
        n.alias("n"),
        F.avg(a).alias("mean_attempts"),
        F.coalesce(F.lit(Z95) * F.stddev_samp(a) / F.sqrt(n), F.lit(0.0)).alias("ci95"),
        F.count_distinct("participant_id").alias("participants"),
        F.count_if("solved").alias("solved"),
    )


def legacy_overlap(both: DataFrame) -> DataFrame:
    """(participant, exercise) pairs present in both exports, with each source's
    rows and cells and whether the cells agree (both sources show exactly one and
    the same cell), a check to run before merging the older export.

    both is the output of sources.sessions.sessions_both_dialects.  The sets of
    cells per pair hold at most 2^k labels, so collecting them is bounded.
    """
    keyed = both.where(F.col("participant_id").isNotNull() & F.col("problem_id").isNotNull())
    per_source = keyed.groupBy("participant_id", "problem_id").agg(
        F.count_if(F.col("source") == "judge").alias("judge_rows"),
        F.count_if(F.col("source") == "legacy").alias("legacy_rows"),
        F.array_sort(F.collect_set(F.when(F.col("source") == "judge", F.col("cell")))).alias("judge_cells"),
        F.array_sort(F.collect_set(F.when(F.col("source") == "legacy", F.col("cell")))).alias("legacy_cells"),
    )
    overlap = per_source.where((F.col("judge_rows") > 0) & (F.col("legacy_rows") > 0))
    agree = (F.size("judge_cells") == 1) & (F.col("judge_cells") == F.col("legacy_cells"))
    return overlap.select("participant_id", "problem_id", "judge_rows", "legacy_rows", "judge_cells",
                          "legacy_cells", agree.alias("cells_agree"))
