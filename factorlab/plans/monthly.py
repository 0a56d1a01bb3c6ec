"""Results of the study as they stood at the end of each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab.operators.stats import pooled_mean_ci, rank_column


def utc_day(time: str) -> F.Column:
    """The day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def results_by_month(sessions: DataFrame) -> DataFrame:
    """Per cell, the attempts, solve rate and effort over all rows that arrived up to the end of each month.

    One row for each month with arrivals (`release`, its first day) and cell attempted by then;
    change is the mean less that of the release before, NULL for a cell's first.  The sessions
    are read once: each row counts in its own month, and months are then added up.  A
    participant counts from the month of the first attempted row in the cell."""
    attempts = F.when(F.col("attempts") > 0, F.col("attempts"))
    value = attempts.cast("double")
    people = sessions.groupBy(F.trunc(utc_day("ingested_at"), "month").alias("month"), "cell", "cell_order", "participant_id").agg(
        F.count(attempts).alias("n"), F.sum(attempts).alias("attempts_n"), F.sum(value).alias("s"), F.sum(value * value).alias("ss"),
        F.count_if(F.col("solved") & (F.col("attempts") > 0)).alias("solved"))
    sums = ["n", "attempts_n", "s", "ss", "solved", "participants"]
    met = F.when((F.col("n") > 0) & F.col("participant_id").isNotNull(), F.col("month"))
    first = F.min(met).over(Window.partitionBy("cell", "participant_id"))
    months = people.withColumn("participants", F.when(met == first, 1).otherwise(0)).groupBy("month", "cell", "cell_order").agg(
        *(F.sum(c).alias(c) for c in sums))

    # From here on there is at most one row for each month and cell.
    every = months.withColumn("releases", F.collect_set("month").over(Window.partitionBy()))
    later = every.withColumn("release", F.explode("releases")).where("release >= month")
    total = later.groupBy("release", "cell", "cell_order").agg(*(F.sum(c).alias(c) for c in sums)).where("n > 0")
    mean, ci = pooled_mean_ci()
    shown = total.withColumns({"mean_attempts": mean, "ci95": ci})
    before = F.lag("mean_attempts").over(Window.partitionBy("cell").orderBy("release"))
    return shown.select(
        "release", "cell", rank_column("mean_attempts", partition=["release"]).alias("position"), "n", "mean_attempts", "ci95",
        F.col("participants").cast("bigint").alias("participants"), (100.0 * F.col("solved") / F.col("n")).alias("solve_pct"),
        F.try_divide(F.col("attempts_n").cast("double"), F.col("solved")).alias("attempts_per_solve"),
        (F.col("mean_attempts") - before).alias("change"))
