"""The session fact table S: one clean row per exported session row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.design import DEFAULT_DESIGN, Design
from factorlab.functions.cells import cell_label, cell_order
from factorlab.functions.names import humanize_id
from factorlab.functions.parsing import parse_flag, truncated_count
from factorlab.operators.joins import lookup_join
from factorlab.sources.tables import MissingColumnsError

# Accepted header spellings of the two key columns, per clean name.
KEY_SPELLINGS = {"participant_id": ("user", "carnet"), "problem_id": ("problem", "problem_id")}

SESSION_COLUMNS = [
    "participant_id", "problem_id", "hide_tests", "show_tries", "try_timer", "attempts",
    "solved", "cell", "cell_order", "problem_name", "logged_at", "ingested_at",
]


def normalize_columns(raw: DataFrame, design: Design = DEFAULT_DESIGN, source: str = "sessions") -> DataFrame:
    """Rename either header dialect (user/problem or carnet/problem_id) to
    participant_id and problem_id, and check that every required column exists.

    Names absent in one spelling are not an error; a column missing under every
    spelling is, and the error lists all of them before any row is read.
    """
    renames, missing = {}, []
    for clean, spellings in KEY_SPELLINGS.items():
        found = [s for s in (*spellings, clean) if s in raw.columns]
        if not found:
            missing.append("/".join(spellings))
        elif found[0] != clean:
            renames[found[0]] = clean
    missing += [c for c in (*design.factors, "attempts", "solved") if c not in raw.columns]
    if missing:
        raise MissingColumnsError(f"{source} lacks required column(s): {', '.join(missing)}")
    return raw.withColumnsRenamed(renames) if renames else raw


def problem_name_column(has_catalog: bool) -> F.Column:
    """Catalog title, else the humanised id; the raw id when there is no catalog."""
    if not has_catalog:
        return F.col("problem_id")
    title = F.col("catalog_title")
    # CASE WHEN keeps the humanising lazy: only rows without a title pay for it.
    return F.when(title.isNull(), humanize_id("problem_id")).otherwise(title)


def with_problem_names(df: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """df with the display name of its problem_id: a many-to-one join on the exact id, broadcast when small."""
    has_catalog = False
    if catalog is not None:
        titles = catalog.select("problem_id", F.col("problem_name").alias("catalog_title"))
        n = titles.count()
        has_catalog = n > 0
        if has_catalog:
            df = lookup_join(df, titles, "problem_id", "left", small_rows=n)
    return df.withColumn("problem_name", problem_name_column(has_catalog)).drop("catalog_title")


def clean_sessions(raw: DataFrame, catalog: DataFrame | None = None,
                   design: Design = DEFAULT_DESIGN, source: str = "sessions",
                   extra: tuple[str, ...] = ("logged_at", "ingested_at"), names: bool = True) -> DataFrame:
    """Type and label raw session rows; no row is dropped or merged.

    Flags are parsed with parse_flag, attempts with truncated_count; cell and
    cell_order follow the design; problem_name comes from the catalog (joined
    many-to-one on the exact id, broadcast when small) or is the humanised id.
    Columns listed in `extra` pass through when present (NULL otherwise).
    names=False leaves out problem_name (and the catalog lookup) for analyses
    that only group by cell or participant.
    """
    df = normalize_columns(raw, design, source)
    typed = {f: parse_flag(f) for f in (*design.factors, "solved")}
    df = df.select(
        F.col("participant_id").cast("bigint").alias("participant_id"),
        F.col("problem_id").cast("string").alias("problem_id"),
        *[typed[f].alias(f) for f in design.factors],
        truncated_count("attempts").alias("attempts"),
        typed["solved"].alias("solved"),
        *[(F.col(c) if c in df.columns else F.lit(None).cast("timestamp")).alias(c) for c in extra],
    )
    df = df.withColumn("cell", cell_label(design)).withColumn("cell_order", cell_order("cell", design))
    if not names:
        return df.select("participant_id", "problem_id", *design.factors, "attempts", "solved", "cell",
                         "cell_order", *extra)
    df = with_problem_names(df, catalog)
    return df.select(
        "participant_id", "problem_id", *design.factors, "attempts", "solved", "cell",
        "cell_order", "problem_name", *extra,
    )


def attempted(sessions: DataFrame) -> DataFrame:
    """D: the session rows with at least one attempt, the base of attempt metrics."""
    return sessions.where(F.col("attempts") > 0)


def sessions_both_dialects(judge: DataFrame, legacy: DataFrame, catalog: DataFrame | None = None,
                           design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Clean the current export and the older export (carnet/problem_id header)
    into one table; nothing is dropped or merged.  source tells them apart;
    legacy rows have no logged_at and take exported_at as ingested_at."""
    old = legacy
    if "ingested_at" not in old.columns and "exported_at" in old.columns:
        old = old.withColumnRenamed("exported_at", "ingested_at")
    a = clean_sessions(judge, catalog, design, "judge_sessions").select(F.lit("judge").alias("source"), *SESSION_COLUMNS)
    b = clean_sessions(old, catalog, design, "legacy_sessions").select(F.lit("legacy").alias("source"), *SESSION_COLUMNS)
    return a.unionByName(b)
