"""The scored survey U and its quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.design import DEFAULT_DESIGN, DEFAULT_SCALE, Design, Scale
from factorlab.functions.parsing import parse_decimal
from factorlab.functions.scoring import sus_score
from factorlab.operators.joins import partitioned
from factorlab.operators.treatment import participant_treatment
from factorlab.sources.tables import require_columns

PASS_THROUGH = ("grupo", "entry_time", "submit_time")


def survey_responses(raw: DataFrame, scale: Scale = DEFAULT_SCALE) -> DataFrame:
    """The raw responses with the participant column named participant_id (from
    user or carnet); fails with the missing names before reading any row."""
    if "participant_id" not in raw.columns and "user" in raw.columns:
        raw = raw.withColumnRenamed("user", "participant_id")
    elif "participant_id" not in raw.columns and "carnet" in raw.columns:
        raw = raw.withColumnRenamed("carnet", "participant_id")
    require_columns(raw, ["participant_id", *scale.items], "survey")
    return raw


def parse_items(raw: DataFrame, scale: Scale = DEFAULT_SCALE) -> DataFrame:
    """Read each item as a finite decimal (else NULL) and add the score.

    Values outside the answer range are kept; `submitted` is not consulted.
    """
    raw = survey_responses(raw, scale)
    keep = [F.col(c).cast("string").alias(c) if c in raw.columns else F.lit(None).cast("string").alias(c)
            for c in PASS_THROUGH]
    items = [parse_decimal(q).alias(q) for q in scale.items]
    parsed = raw.select(F.col("participant_id").cast("bigint").alias("participant_id"), *keep, *items)
    return parsed.withColumn("sus", sus_score(scale))


def load_survey(raw: DataFrame, sessions: DataFrame | None, design: Design = DEFAULT_DESIGN,
                scale: Scale = DEFAULT_SCALE, treatment: DataFrame | None = None) -> DataFrame:
    """U: every complete response whose participant has session rows, scored and
    given the participant's majority treatment.  Repeated responses are all kept.

    The treatment comes from `sessions` unless it is given.  It has one row per participant, so this is a shuffle join of
    two participant-sized inputs on participant_id.
    """
    treatment = participant_treatment(sessions, design) if treatment is None else treatment
    scored = parse_items(raw, scale).dropna(subset=list(scale.items))
    out = scored.join(partitioned(treatment.select("participant_id", *design.factors, "cell", "cell_order")),
                      "participant_id", "inner")
    return out.select("participant_id", *PASS_THROUGH, *scale.items, "sus", *design.factors,
                      "cell", "cell_order")


def survey_quarantine(raw: DataFrame, sessions: DataFrame, design: Design = DEFAULT_DESIGN,
                      scale: Scale = DEFAULT_SCALE, treatment: DataFrame | None = None) -> DataFrame:
    """Every response that load_survey drops, with the reason.

    'incomplete' when an item is not a finite number (bad_items lists them in item
    order); otherwise 'no_sessions' when the participant has no session rows.
    Scored plus quarantined rows equal the input rows.
    """
    treatment = participant_treatment(sessions, design) if treatment is None else treatment
    parsed = parse_items(raw, scale)
    bad = F.filter(F.array(*[F.when(F.col(q).isNull(), F.lit(q)) for q in scale.items]),
                   lambda x: x.isNotNull())
    parsed = parsed.withColumn("bad_items", bad)
    incomplete = parsed.where(F.size("bad_items") > 0).withColumn("reason", F.lit("incomplete"))
    complete = parsed.where(F.size("bad_items") == 0)
    orphans = (complete.join(partitioned(treatment.select("participant_id")), "participant_id", "left_anti")
               .withColumn("reason", F.lit("no_sessions")))
    cols = ["participant_id", "grupo", "entry_time", "reason", "bad_items"]
    return incomplete.select(*cols).unionByName(orphans.select(*cols))
