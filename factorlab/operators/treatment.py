"""The treatment the survey attributes to each participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlab.design import DEFAULT_DESIGN, Design
from factorlab.functions.cells import cell_label, cell_order


def participant_treatment(sessions: DataFrame, design: Design = DEFAULT_DESIGN, rows: Column | None = None) -> DataFrame:
    """Majority value of each factor over a participant's session rows.

    A factor is on when it is on in more than half of the rows, so an exact tie
    gives off.  The vote is a count, which aggregates partially on the map side,
    so a participant holding a large share of the rows does not create a hot task.
    cell may be a combination none of the participant's rows has.  tied lists the
    letters of the factors whose vote was exactly half.  `rows` says how many session
    rows a row of `sessions` stands for, where they were counted before.

    Returns participant_id, sessions, the factor flags, cell, cell_order, tied.
    """
    rows = F.lit(1) if rows is None else rows
    votes = (
        sessions.where(F.col("participant_id").isNotNull())
        .groupBy("participant_id")
        .agg(F.sum(rows).alias("sessions"),
             *[F.sum(F.when(F.col(f), rows).otherwise(0)).alias(f"_on_{f}") for f in design.factors])
    )
    majority = {f: (F.col(f"_on_{f}") * 2 > F.col("sessions")) for f in design.factors}
    ties = [F.when(F.col(f"_on_{f}") * 2 == F.col("sessions"), F.lit(l)).otherwise(F.lit(""))
            for f, l in zip(design.factors, design.letters)]
    out = votes.select(
        "participant_id", "sessions",
        *[majority[f].alias(f) for f in design.factors],
        F.concat(*ties).alias("tied"),
    )
    out = out.withColumn("cell", cell_label(design)).withColumn("cell_order", cell_order("cell", design))
    return out.select("participant_id", "sessions", *design.factors, "cell", "cell_order", "tied")
