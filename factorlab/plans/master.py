"""One row per participant and exercise from all session sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.design import DEFAULT_DESIGN, Design
from factorlab.sources.sessions import with_problem_names
from factorlab.storage import write_table

# Best source first.
SOURCES = ("judge", "legacy", "upload")
# What makes a row the latest of its source.  Sources lack some of these, which are then NULL for all of their rows.
LATEST = {"logged_at": "timestamp", "ingested_at": "timestamp", "file_path": "string", "line_no": "int"}


def merge_sources(sources: dict[str, DataFrame], catalog: DataFrame | None, out_dir: str, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Merge clean session rows, given for each of SOURCES, and return the merged table.

    A pair of participant and exercise takes the latest row of the best source that has it; of
    equally late rows the one with most attempts, then a solved one, then the first cell.
    The table also tells how many rows the pair has, in which sources, and whether all agree
    on the treatment.  It is written to `<out_dir>/merged`.  Rows without a participant or an
    exercise go to `<out_dir>/unmatched`, so both tables account for every row.

    Each task reduces its rows to one per pair before they are shuffled."""
    def rows_of(name: str) -> DataFrame:
        df = sources[name]
        latest = [(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in LATEST.items()]
        return df.select(F.lit(name).alias("source"), F.lit(-SOURCES.index(name)).alias("priority"), "participant_id", "problem_id",
                         *design.factors, "attempts", "solved", "cell", "cell_order", *latest)

    rows = reduce(DataFrame.unionByName, [rows_of(name) for name in SOURCES])
    known = F.col("participant_id").isNotNull() & F.coalesce(F.col("problem_id").rlike(r"\S"), F.lit(False))
    write_table(rows.where(~known).drop("priority"), f"{out_dir}/unmatched")
    best = F.max(F.struct("priority", *LATEST, "attempts", "solved", (-F.col("cell_order")).alias("first_cell"), "source", "cell", *design.factors))
    merged = rows.where(known).groupBy("participant_id", "problem_id").agg(
        best.alias("best"), F.count(F.lit(1)).alias("rows"), (F.min("cell") == F.max("cell")).alias("cells_agree"),
        *[F.bool_or(F.col("source") == name).alias(f"in_{name}") for name in SOURCES])
    merged = with_problem_names(merged, catalog).select(
        "participant_id", "problem_id", "problem_name", "best.source", *[f"best.{f}" for f in design.factors], "best.cell", "best.attempts",
        "best.solved", "rows", F.array_compact(F.array(*[F.when(F.col(f"in_{name}"), name) for name in SOURCES])).alias("sources"), "cells_agree")
    return write_table(merged, f"{out_dir}/merged")
