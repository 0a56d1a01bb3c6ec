"""The study build: load catalog, sessions and survey once, then write every
analysis as its own table."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame

from factorlab import releases
from factorlab.design import DEFAULT_SCALE
from factorlab.plans import cells, distributions, overview, participants, survey
from factorlab.sources.catalog import load_catalog
from factorlab.sources.csv_tables import read_csv_table
from factorlab.sources.sessions import clean_sessions, normalize_columns
from factorlab.sources.survey import load_survey, survey_responses
from factorlab.storage import write_table

# Tables written at the same time.  Each analysis is a small job over stored
# intermediates, and Spark runs jobs submitted from separate threads side by
# side, so several at once keep the executors busy instead of idling between
# the few stages of each job.
CONCURRENT_WRITES = 8


@dataclass(frozen=True)
class Shared:
    """Stored inputs and intermediates every analysis of the build reads.

    sessions (S) and survey (U) are the clean tables; measures has one row per
    cell, cell_counts and name_counts one row per (group, attempts value), and
    metrics one row per participant, so only a handful of passes touch S.
    """

    sessions: DataFrame
    survey: DataFrame
    catalog: DataFrame
    measures: DataFrame
    cell_counts: DataFrame
    name_counts: DataFrame
    metrics: DataFrame


Analysis = Callable[[Shared], DataFrame]

# Every analysis written by the build, in the order of the study report.
ANALYSES: dict[str, Analysis] = {
    "study_overview": lambda x: overview.study_overview(x.sessions, x.survey),
    "participants_by_cell": lambda x: cells.participants_by_cell(measures=x.measures),
    "attempts_by_cell": lambda x: cells.attempts_by_cell(measures=x.measures),
    "attempts_main_effects": lambda x: cells.attempts_main_effects(measures=x.measures),
    "attempts_distribution": lambda x: distributions.attempts_distribution(counts=x.cell_counts),
    "attempts_outliers": lambda x: distributions.attempts_outliers(counts=x.cell_counts),
    "attempts_by_problem": lambda x: distributions.attempts_by_problem(None, x.catalog, counts=x.name_counts),
    "attempts_interactions": lambda x: cells.attempts_interactions(measures=x.measures),
    "solve_rate_by_cell": lambda x: cells.solve_rate_by_cell(measures=x.measures),
    "solve_vs_attempts": lambda x: cells.solve_vs_attempts(measures=x.measures),
    "attempts_and_solve_rate": lambda x: cells.attempts_and_solve_rate(measures=x.measures),
    "effort_by_cell": lambda x: cells.effort_by_cell(measures=x.measures),
    "sus_by_cell": lambda x: survey.sus_by_cell(x.survey),
    "sus_main_effects": lambda x: survey.sus_main_effects(x.survey),
    "sus_distribution": lambda x: distributions.sus_distribution(x.survey),
    "sus_scores_by_cell": lambda x: distributions.sus_scores_by_cell(x.survey),
    "sus_density": lambda x: distributions.sus_density(x.survey),
    "sus_classification": lambda x: survey.sus_classification(x.survey),
    "sus_item_means": lambda x: survey.sus_item_means(x.survey),
    "attempts_and_sus": lambda x: survey.attempts_and_sus(None, x.survey, measures=x.measures),
    "attempts_vs_sus": lambda x: participants.attempts_vs_sus(None, x.survey, metrics=x.metrics),
    "attempts_vs_sus_line": lambda x: participants.attempts_vs_sus_line(None, x.survey, metrics=x.metrics),
    "effort_vs_sus": lambda x: participants.effort_vs_sus(None, x.survey, metrics=x.metrics),
    "effort_vs_sus_line": lambda x: participants.effort_vs_sus_line(None, x.survey, metrics=x.metrics),
    "attempts_and_effort": lambda x: cells.attempts_and_effort(measures=x.measures),
    "attempts_outliers_by_problem": lambda x: distributions.attempts_outliers_by_problem(counts=x.name_counts),
    "sus_per_attempt": lambda x: survey.sus_per_attempt(None, x.survey, measures=x.measures),
    "sus_per_effort": lambda x: survey.sus_per_effort(None, x.survey, measures=x.measures),
    "sus_trend_panels": lambda x: participants.sus_trend_panels(None, x.survey, metrics=x.metrics),
}


def _store_all(tables: dict[str, DataFrame], work: str, concurrency: int) -> dict[str, DataFrame]:
    """Write independent tables to `<work>/<name>` side by side; each read back."""
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        futures = {name: pool.submit(write_table, df, f"{work}/{name}") for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def _written_rows(df: DataFrame, path: str) -> int:
    """Write df to path and count the stored rows (read from the Parquet footers)."""
    return write_table(df, path).count()


def prepare_shared(sessions_raw: DataFrame, survey_raw: DataFrame, configs: DataFrame, work_dir: str,
                   concurrency: int = CONCURRENT_WRITES) -> Shared:
    """Build and store the catalog, S, U and the shared intermediates under work_dir.

    Each is written once and read back, which cuts the lineage: later analyses
    start from stored rows, and a lost executor costs only the step it was on.
    U and the four intermediates depend only on the stored S, so they are
    written side by side.
    """
    work = work_dir.rstrip("/")
    catalog = write_table(load_catalog(configs), f"{work}/catalog")
    s = write_table(clean_sessions(sessions_raw, catalog), f"{work}/sessions")
    stored = _store_all({
        "survey": load_survey(survey_raw, s),
        "cell_measures": cells.cell_measures(s),
        "cell_counts": distributions.attempt_counts(s, ("cell", "cell_order")),
        "name_counts": distributions.attempt_counts(s, ("problem_name",)),
        "participant_metrics": participants.participant_metrics(s),
    }, work, concurrency)
    return Shared(
        sessions=s, survey=stored["survey"], catalog=catalog, measures=stored["cell_measures"],
        cell_counts=stored["cell_counts"], name_counts=stored["name_counts"],
        metrics=stored["participant_metrics"],
    )


def build_study_results(sessions_raw: DataFrame, survey_raw: DataFrame, configs: DataFrame,
                        out_dir: str, work_dir: str, concurrency: int = CONCURRENT_WRITES,
                        analyses: dict[str, Analysis] = ANALYSES) -> DataFrame:
    """Write every analysis as a table of a new build under out_dir and return
    (analysis, row_count) per written table, in report order.

    The build becomes current once all of its tables are written, so readers of
    `releases.current_table(spark, out_dir, analysis)` never see tables of two
    builds, and one that stops halfway leaves the earlier results readable.

    Required input columns are checked before anything is read or written.  The
    catalog, the clean sessions S, the scored survey U and the shared per-cell,
    per-value and per-participant intermediates are computed once (see
    prepare_shared); each analysis then reads those small stored tables, and up
    to `concurrency` analyses are written at the same time.
    """
    normalize_columns(sessions_raw, source="sessions")
    survey_responses(survey_raw, DEFAULT_SCALE)
    spark = sessions_raw.sparkSession
    shared = prepare_shared(sessions_raw, survey_raw, configs, work_dir, concurrency)
    build = releases.new_build(out_dir)
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        futures = {name: pool.submit(_written_rows, analysis(shared), f"{build}/{name}")
                   for name, analysis in analyses.items()}
        counts = [(name, futures[name].result()) for name in analyses]
    releases.commit_build(spark, out_dir, build)
    return spark.createDataFrame(counts, "analysis string, row_count bigint")


def build_from_csv(sessions_path: str, survey_path: str, configs: DataFrame, out_dir: str, work_dir: str) -> DataFrame:
    """The study build from its two CSV files (or folders of them); returns the cell summary.

    Every analysis is written as by build_study_results, and the summary of each treatment
    cell beside them.  A missing column fails before anything is written."""
    spark = configs.sparkSession
    summary = {"cell_summary": lambda x: overview.cell_summary(None, x.survey, measures=x.measures)}
    build_study_results(read_csv_table(spark, sessions_path), read_csv_table(spark, survey_path), configs, out_dir, work_dir,
                        analyses=ANALYSES | summary)
    return releases.current_table(spark, out_dir, "cell_summary")
