"""Analyses by class section, sign-up cohort and term week, ingestion lateness and survey
completion time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlab.design import DEFAULT_DESIGN, Z95, Design
from factorlab.operators.joins import partitioned
from factorlab.operators.stats import pooled_mean_ci, rank_column, value_of_key

# Browser date text: "Fri Jun 05 2026 00:02:24 GMT+0000 (zone name in any language)".
BROWSER_DATE = r"^[A-Za-z]{3} ([A-Za-z]{3} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}) GMT([+-][0-9]{4})"


def browser_timestamp(text: Column | str) -> Column:
    """Parse the date text a browser writes for a JavaScript Date (the zone name in
    parentheses is ignored; the numeric offset decides).  NULL when it does not parse."""
    t = F.col(text) if isinstance(text, str) else text
    stamp = F.regexp_extract(t, BROWSER_DATE, 1)
    offset = F.regexp_extract(t, BROWSER_DATE, 2)
    return F.when(stamp != "", F.try_to_timestamp(F.concat_ws(" ", stamp, offset),
                                                  F.lit("MMM dd yyyy HH:mm:ss Z")))


def _participant_moments(sessions: DataFrame, keys: list) -> DataFrame:
    """D reduced to one row per (keys, participant) with count, exact sum and sum of
    squares of attempts, combined on each task before the shuffle, so a
    participant owning a large share of the rows costs one row per task."""
    a = F.col("attempts").cast("double")
    return (sessions.where(F.col("attempts") > 0).groupBy(*keys, "participant_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(a).alias("s"), F.sum(a * a).alias("ss")))


def _pooled_by(per_person: DataFrame, keys: list) -> DataFrame:
    """Participants, n, mean attempts and 95% interval per group of keys, pooled from
    per-participant moments; each participant is one row per group, so a plain
    count gives the distinct participants (unknown ones are not counted)."""
    g = per_person.groupBy(*keys).agg(
        F.count("participant_id").alias("participants"), F.sum("n").alias("n"),
        F.sum("s").alias("s"), F.sum("ss").alias("ss"))
    mean, ci = pooled_mean_ci()
    return g.select(*keys, "participants", F.col("n").cast("bigint").alias("n"),
                    mean.alias("mean_attempts"), ci.alias("ci95"))


def attempts_by_roster(sessions: DataFrame, enrollments: DataFrame, group: str) -> DataFrame:
    """Mean attempts with a 95% interval per value of a roster column `group` and
    cell over D.  Rows whose participant is not enrolled (or unknown) fall in group
    NULL, so the groups of a cell add up to the cell's n.

    D is first reduced per (cell, participant), so the join to the roster (one row
    per participant) moves participant-sized data; the interval is rebuilt from
    the exact sums.
    """
    per_person = _participant_moments(sessions, ["cell", "cell_order"])
    joined = per_person.join(partitioned(enrollments.select("participant_id", group)), "participant_id", "left")
    return _pooled_by(joined, [group, "cell", "cell_order"])


def attempts_by_section(sessions: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Mean attempts with a 95% interval per class section and cell over D, to check
    that sections do not confound the treatment (see attempts_by_roster)."""
    return attempts_by_roster(sessions, enrollments, "section")


def _ranked_within(m: DataFrame, group: str, design: Design) -> DataFrame:
    """Per-group flagship layout: rank by mean ascending inside each group (ties by
    cell order) and the group's control-cell mean; windows hold at most 2^k rows."""
    return m.select(
        group, "cell", "cell_order",
        rank_column("mean_attempts", partition=[group]).alias("position"),
        "participants", "n", "mean_attempts", "ci95",
        value_of_key("mean_attempts", "cell", design.control, partition=[group]).alias("control_mean"),
    )


def attempts_by_cohort(sessions: DataFrame, enrollments: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """The flagship per-cell attempts table within each weekly sign-up cohort: mean
    attempts with a 95% interval per cohort and cell over D, ranked ascending inside
    the cohort (ties by cell order), beside that cohort's control-cell mean, to see
    whether later cohorts respond to the treatments differently.  Sessions of
    participants outside the roster form cohort NULL."""
    return _ranked_within(attempts_by_roster(sessions, enrollments, "cohort"), "cohort", design)


def attempts_by_week(sessions: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """The flagship per-cell attempts table within each week of the term: D grouped
    by the Monday starting the week of logged_at (session time zone) and cell, with
    a 95% interval, the rank inside the week and the week's control-cell mean, to
    see whether effects drift as the term goes on.  Rows without logged_at form
    week NULL.  As in attempts_by_roster, D is first reduced per participant."""
    keys = ["week", "cell", "cell_order"]
    dated = sessions.withColumn("week", F.date_trunc("week", F.col("logged_at")).cast("date"))
    return _ranked_within(_pooled_by(_participant_moments(dated, keys), keys), "week", design)


def solve_rate_by_week(sessions: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Percent of attempted sessions solved per cell within each week of the term, with a
    95% interval, the rank inside the week and the week's control-cell percentage, to see
    whether effects on solving drift.  Weeks start on Monday in UTC, whatever the session's
    time zone; rows without logged_at form week NULL."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("logged_at") / F.lit(86_400_000_000)).cast("int"))
    counts = sessions.where(F.col("attempts") > 0).groupBy(
        F.trunc(day, "week").alias("week"), "cell", "cell_order").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("solved").alias("solved"))
    rate = counts.withColumn("solve_pct", 100.0 * F.col("solved") / F.col("n"))
    # The sample variance of values that are 100 or 0 follows from their mean.
    variance = F.col("solve_pct") * (100.0 - F.col("solve_pct")) / (F.col("n") - 1)
    return rate.select(
        "week", "cell", rank_column("solve_pct", partition=["week"]).alias("position"), "n", "solved", "solve_pct",
        F.when(F.col("n") > 1, F.lit(Z95) * F.sqrt(variance)).otherwise(F.lit(0.0)).alias("ci95"),
        value_of_key("solve_pct", "cell", design.control, partition=["week"]).alias("control_solve_pct"))


def late_arrival_profile(sessions: DataFrame) -> DataFrame:
    """Rows per cell by whole days between logged_at and ingested_at (NULL when
    logged_at is missing), with each bucket's share of the cell's rows: how late
    exports arrive, which sizes the lateness a stream must accept."""
    days = F.floor((F.unix_micros("ingested_at") - F.unix_micros("logged_at")) / F.lit(86_400_000_000))
    counts = sessions.groupBy("cell", "cell_order", days.cast("int").alias("days_late")).agg(
        F.count(F.lit(1)).alias("rows"))
    per_cell = Window.partitionBy("cell")
    return counts.select("cell", "cell_order", "days_late", "rows",
                         (100.0 * F.col("rows") / F.sum("rows").over(per_cell)).alias("share_pct"))


def response_timing(survey: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Minutes from opening to submitting the questionnaire per cell of U.

    Times are parsed from the browser date text with their own UTC offsets.
    Responses without a submit time count in `responses` only; a submit time
    before the entry time (two clocks or zone labels that disagree) counts in
    `inconsistent` and is left out of the statistics.  Minutes are continuous, so
    the median and 90th percentile use percentile_approx (bounded memory per cell,
    rank error 1/accuracy).
    """
    raw = ((F.unix_micros(browser_timestamp("submit_time")) - F.unix_micros(browser_timestamp("entry_time")))
           / F.lit(60_000_000.0))
    timed = survey.select("cell", "cell_order", raw.alias("_raw"),
                          F.when(raw >= 0, raw).alias("minutes"))
    return timed.groupBy("cell", "cell_order").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count("minutes").alias("timed"),
        F.count_if(F.col("_raw") < 0).alias("inconsistent"),
        F.avg("minutes").alias("mean_minutes"),
        F.percentile_approx("minutes", 0.5, accuracy).alias("median_minutes"),
        F.percentile_approx("minutes", 0.9, accuracy).alias("p90_minutes"),
    )
