"""Jobs over a folder of study tables: each function takes (spark, data_dir),
reads the raw tables it needs from `<data_dir>/<table>.parquet`, prepares the
clean tables and returns the analysis as a lazy DataFrame.

Raw tables: judge_sessions, legacy_sessions, sus_responses, exercise_configs,
export_files, enrollments and exercise_variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab import releases
from factorlab.design import DEFAULT_DESIGN
from factorlab.operators.assignment import assignment_load, balanced_assignment, continue_assignment
from factorlab.operators.upsert import merge_latest
from factorlab.plans.build import build_study_results
from factorlab.sources.exports import clean_exports, scan_exports
from factorlab.storage import job_folder, run_folder, table_version, write_table
from factorlab.operators.treatment import participant_treatment
from factorlab.plans import cells, cohorts, difficulty, distributions, exercises, inference, learning, monthly, overview, participants, survey
from factorlab.plans.master import merge_sources
from factorlab.sources.catalog import load_catalog
from factorlab.sources.sessions import clean_sessions, sessions_both_dialects
from factorlab.sources.survey import load_survey, survey_quarantine
from factorlab.sources.tables import read_table


def catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog of the present config files."""
    return load_catalog(read_table(spark, data_dir, "exercise_configs"))


def sessions_table(spark: SparkSession, data_dir: str, names: bool = True) -> DataFrame:
    """S; names=False skips the catalog lookup for analyses that never use exercise names."""
    raw = read_table(spark, data_dir, "judge_sessions")
    if not names:
        return clean_sessions(raw, None, DEFAULT_DESIGN, "judge_sessions", names=False)
    return clean_sessions(raw, catalog_table(spark, data_dir), DEFAULT_DESIGN, "judge_sessions")


def _s_c(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """S with names and the catalog it was named from (one catalog plan for both)."""
    catalog = catalog_table(spark, data_dir)
    raw = read_table(spark, data_dir, "judge_sessions")
    return clean_sessions(raw, catalog, DEFAULT_DESIGN, "judge_sessions"), catalog


def survey_table(spark: SparkSession, data_dir: str, sessions: DataFrame | None = None) -> DataFrame:
    s = sessions_table(spark, data_dir, names=False) if sessions is None else sessions
    return load_survey(read_table(spark, data_dir, "sus_responses"), s)


def _measures_u(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The measures of each participant by cell, and U.  The measures are stored first, so the
    sessions are read once."""
    measures = cells.participant_measures(sessions_table(spark, data_dir, names=False))
    people = write_table(measures, f"{run_folder(spark, 'participants')}/measures")
    treatment = participant_treatment(people, rows=F.col("rows"))
    return people, load_survey(read_table(spark, data_dir, "sus_responses"), None, treatment=treatment)


def _people_u(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The totals of each participant, and U with their treatment.  The totals are stored
    first, so the sessions are read once."""
    totals = participants.participant_totals(sessions_table(spark, data_dir, names=False))
    people = write_table(totals, f"{run_folder(spark, 'participants')}/totals")
    return people, load_survey(read_table(spark, data_dir, "sus_responses"), None, treatment=people)


def _trend_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame | None]:
    people, u = _people_u(spark, data_dir)
    return {"sessions": None, "survey": u, "metrics": people.where("attempted > 0")}


# Loading -------------------------------------------------------------------

def catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_table(spark, data_dir)


def sessions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions_table(spark, data_dir)


def sessions_both_dialects_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions_both_dialects(read_table(spark, data_dir, "judge_sessions"),
                                  read_table(spark, data_dir, "legacy_sessions"),
                                  catalog_table(spark, data_dir))


def survey_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_table(spark, data_dir)


def survey_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_quarantine(read_table(spark, data_dir, "sus_responses"), sessions_table(spark, data_dir, names=False))


def participant_treatment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return participant_treatment(sessions_table(spark, data_dir, names=False))


# Cells ---------------------------------------------------------------------

def attempts_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.attempts_by_cell(sessions_table(spark, data_dir, names=False))


def attempts_and_solve_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.attempts_and_solve_rate(sessions_table(spark, data_dir, names=False))


def attempts_and_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.attempts_and_effort(sessions_table(spark, data_dir, names=False))


def effort_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.effort_by_cell(sessions_table(spark, data_dir, names=False))


def solve_rate_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.solve_rate_by_cell(sessions_table(spark, data_dir, names=False))


def solve_vs_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.solve_vs_attempts(sessions_table(spark, data_dir, names=False))


def participants_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.participants_by_cell(sessions_table(spark, data_dir, names=False))


def cells_present(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.cells_present(sessions_table(spark, data_dir, names=False))


def attempts_main_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.attempts_main_effects(sessions_table(spark, data_dir, names=False))


def attempts_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.attempts_interactions(sessions_table(spark, data_dir, names=False))


# Distributions -------------------------------------------------------------

def attempts_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.attempts_distribution(sessions_table(spark, data_dir, names=False))


def attempts_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.attempts_outliers(sessions_table(spark, data_dir, names=False))


def attempts_outliers_by_problem(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.attempts_outliers_by_problem(sessions_table(spark, data_dir))


def attempts_by_problem(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.attempts_by_problem(*_s_c(spark, data_dir))


def attempts_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.attempts_quartiles_approx(sessions_table(spark, data_dir))


def sus_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.sus_distribution(survey_table(spark, data_dir))


def sus_scores_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.sus_scores_by_cell(survey_table(spark, data_dir))


def sus_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.sus_density(survey_table(spark, data_dir))


# Survey --------------------------------------------------------------------

def sus_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.sus_by_cell(survey_table(spark, data_dir))


def sus_main_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.sus_main_effects(survey_table(spark, data_dir))


def sus_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.sus_bands(survey_table(spark, data_dir))


def sus_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.sus_classification(survey_table(spark, data_dir))


def sus_item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.sus_item_means(survey_table(spark, data_dir))


def sus_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.sus_reliability(survey_table(spark, data_dir))


def attempts_and_sus(spark: SparkSession, data_dir: str) -> DataFrame:
    people, u = _measures_u(spark, data_dir)
    return survey.attempts_and_sus(None, u, measures=cells.cell_measures(None, people))


def sus_per_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    people, u = _measures_u(spark, data_dir)
    return survey.sus_per_attempt(None, u, measures=cells.cell_measures(None, people))


def sus_per_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    people, u = _measures_u(spark, data_dir)
    return survey.sus_per_effort(None, u, measures=cells.cell_measures(None, people))


# Participants --------------------------------------------------------------

def participant_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return participants.participant_metrics(sessions_table(spark, data_dir, names=False))


def attempts_vs_sus(spark: SparkSession, data_dir: str) -> DataFrame:
    return participants.attempts_vs_sus(**_trend_inputs(spark, data_dir))


def attempts_vs_sus_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return participants.attempts_vs_sus_line(**_trend_inputs(spark, data_dir))


def effort_vs_sus(spark: SparkSession, data_dir: str) -> DataFrame:
    return participants.effort_vs_sus(**_trend_inputs(spark, data_dir))


def effort_vs_sus_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return participants.effort_vs_sus_line(**_trend_inputs(spark, data_dir))


def sus_trend_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return participants.sus_trend_panels(**_trend_inputs(spark, data_dir))


def participant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return participants.participant_profile(*_people_u(spark, data_dir))


def mixed_treatment_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return participants.mixed_treatment_participants(sessions_table(spark, data_dir, names=False))


# Exercises and overview ----------------------------------------------------

def exercise_names(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "judge_sessions").select(F.col("problem").alias("problem_id"))
    return exercises.exercise_names(raw, catalog_table(spark, data_dir))


def exercise_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return exercises.exercise_summary(*_s_c(spark, data_dir))


def attempts_by_cell_and_problem(spark: SparkSession, data_dir: str) -> DataFrame:
    return exercises.attempts_by_cell_and_problem(sessions_table(spark, data_dir))


def study_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    people, u = _measures_u(spark, data_dir)
    return overview.study_overview(None, u, people)


def sample_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    counted = overview.cell_participants(sessions_table(spark, data_dir, names=False))
    people = write_table(counted, f"{run_folder(spark, 'participants')}/by-cell")
    treatment = participant_treatment(people, rows=F.col("rows"))
    u = load_survey(read_table(spark, data_dir, "sus_responses"), None, treatment=treatment)
    return overview.sample_sizes(None, u, people)


def participants_by_cell_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.participants_by_cell_approx(sessions_table(spark, data_dir, names=False))


def cell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    people, u = _measures_u(spark, data_dir)
    return overview.cell_summary(None, u, measures=cells.cell_measures(None, people))


# Stored tables ---------------------------------------------------------------

def sessions_load_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """S written as a table in a fresh run folder, read back."""
    return write_table(sessions_table(spark, data_dir), f"{run_folder(spark, 'sessions')}/sessions")


def survey_load_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """U written as a table in a fresh run folder, read back."""
    return write_table(survey_table(spark, data_dir), f"{run_folder(spark, 'survey')}/survey")


def survey_quarantine_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined responses written as their own table, read back."""
    return write_table(survey_quarantine_load(spark, data_dir), f"{run_folder(spark, 'survey')}/quarantine")


def export_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_exports(read_table(spark, data_dir, "export_files"))


def export_sessions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean export rows written as a table in a fresh run folder, read back."""
    rows = clean_exports(scan_exports(read_table(spark, data_dir, "export_files")), catalog_table(spark, data_dir))
    return write_table(rows, f"{run_folder(spark, 'export_sessions')}/sessions")


def sessions_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The judge log, the older export and the uploaded files merged into a fresh run folder, read back."""
    legacy = read_table(spark, data_dir, "legacy_sessions").withColumnRenamed("exported_at", "ingested_at")
    sources = {"judge": sessions_table(spark, data_dir, names=False),
               "legacy": clean_sessions(legacy, None, DEFAULT_DESIGN, "legacy_sessions", names=False),
               "upload": clean_exports(scan_exports(read_table(spark, data_dir, "export_files")))}
    return merge_sources(sources, catalog_table(spark, data_dir), run_folder(spark, "sessions_master"))


def study_results_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every analysis written to the input folder's result tables, replacing those of an
    earlier run; one row per written table."""
    run = job_folder(spark, "study_results", data_dir)
    return build_study_results(read_table(spark, data_dir, "judge_sessions"),
                               read_table(spark, data_dir, "sus_responses"),
                               read_table(spark, data_dir, "exercise_configs"),
                               f"{run}/results", f"{run}/work")


# Tests and models ------------------------------------------------------------

def treatment_tukey(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.treatment_tukey(sessions_table(spark, data_dir, names=False))


def attempts_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.attempts_factor_model(sessions_table(spark, data_dir), run_folder(spark, "attempts_factor_model"))


def solve_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.solve_factor_model(sessions_table(spark, data_dir), run_folder(spark, "solve_factor_model"))


def exercise_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    return difficulty.exercise_difficulty(sessions_table(spark, data_dir), run_folder(spark, "exercise_difficulty"))


def attempts_variance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return difficulty.attempts_variance_shares(sessions_table(spark, data_dir), run_folder(spark, "attempts_variance_shares"))


def sus_factorial_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.sus_factorial_anova(survey_table(spark, data_dir))


# Solving and learning ---------------------------------------------------------

def attempts_to_solve(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.attempts_to_solve(sessions_table(spark, data_dir, names=False))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.learning_curve(sessions_table(spark, data_dir, names=False), run_folder(spark, "learning_curve"))


def attempts_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.attempts_sensitivity(sessions_table(spark, data_dir, names=False), run_folder(spark, "attempts_sensitivity"))


# Assignment ------------------------------------------------------------------

ASSIGNMENT_SEED = "0"


def balanced_assignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced_assignment(read_table(spark, data_dir, "enrollments"),
                               read_table(spark, data_dir, "exercise_variants"), ASSIGNMENT_SEED)


def assignment_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    variants = read_table(spark, data_dir, "exercise_variants")
    assigned = balanced_assignment(read_table(spark, data_dir, "enrollments"), variants, ASSIGNMENT_SEED)
    return assignment_load(assigned, variants)


def continue_assignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts assigned into a store kept per input folder, so a rerun resumes."""
    return continue_assignment(read_table(spark, data_dir, "enrollments"),
                               read_table(spark, data_dir, "exercise_variants"),
                               job_folder(spark, "continue_assignment", data_dir), ASSIGNMENT_SEED)


# Upsert ----------------------------------------------------------------------

UPSERT_KEYS = ("participant_id", "problem_id")
UPSERT_ORDER = ("logged_at", "ingested_at")


def sessions_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge S into a stored table keyed on (participant_id, problem_id), one batch
    per calendar quarter of ingestion, in ingestion order.  The stored table belongs to
    the present input files; when those change, a new one is merged from all rows."""
    s = sessions_table(spark, data_dir).drop("cell_order")
    version = table_version(spark, f"{data_dir}/judge_sessions.parquet")
    table = f"{job_folder(spark, 'sessions_upsert_latest', data_dir)}/{version}"
    quarter = F.concat_ws("-Q", F.year("ingested_at").cast("string"), F.quarter("ingested_at").cast("string"))
    quarters = [r[0] for r in s.select(quarter.alias("q")).distinct().orderBy("q").collect()]
    current = merge_latest(s.limit(0), table, "empty", UPSERT_KEYS, UPSERT_ORDER)
    for q in quarters:
        current = merge_latest(s.where(quarter == F.lit(q)), table, f"ingested {q}", UPSERT_KEYS, UPSERT_ORDER)
    cols = ["participant_id", "problem_id", "hide_tests", "show_tries", "try_timer", "attempts", "solved", "cell",
            "problem_name", "logged_at", "ingested_at", "versions"]
    return current.select(*cols)


# Releases ---------------------------------------------------------------------------

def study_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the results of every month so far and return all current releases."""
    store = job_folder(spark, "study_releases", data_dir)
    releases.publish(monthly.results_by_month(sessions_table(spark, data_dir, names=False)), store)
    return releases.published(spark, store)


# Sections, cohorts, lateness and timing ----------------------------------------------

def attempts_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.attempts_by_section(sessions_table(spark, data_dir, names=False),
                                       read_table(spark, data_dir, "enrollments"))


def attempts_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.attempts_by_cohort(sessions_table(spark, data_dir, names=False),
                                      read_table(spark, data_dir, "enrollments"))


def attempts_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.attempts_by_week(sessions_table(spark, data_dir, names=False))


def solve_rate_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.solve_rate_by_week(sessions_table(spark, data_dir, names=False))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.late_arrival_profile(sessions_table(spark, data_dir, names=False))


def response_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.response_timing(survey_table(spark, data_dir))


def legacy_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return exercises.legacy_overlap(sessions_both_dialects(read_table(spark, data_dir, "judge_sessions"),
                                                           read_table(spark, data_dir, "legacy_sessions"),
                                                           catalog_table(spark, data_dir)))
