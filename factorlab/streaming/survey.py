"""Streaming scoring of questionnaire responses.

A response's treatment is the majority of all of its participant's sessions, and
sessions may arrive after the response, so the scored table cannot be appended
once and for all.  One stream stores the parsed responses.  Another keeps every
participant's factor votes in Spark's state store and stores the new totals of
those it has just seen, so a micro-batch touches only its own participants.  Once
both have read what has arrived, responses and latest votes are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorlab.design import DEFAULT_DESIGN, DEFAULT_SCALE, Design, Scale
from factorlab.functions.cells import cell_label, cell_order
from factorlab.operators.joins import partitioned
from factorlab.sources.sessions import clean_sessions
from factorlab.sources.survey import parse_items
from factorlab.storage import read_if_exists, write_table
from factorlab.streaming.sessions import session_stream


def live_treatment(spark: SparkSession, state: str, design: Design = DEFAULT_DESIGN) -> DataFrame | None:
    """The majority treatment of everyone with sessions so far (participant_id, cell, cell_order),
    or None before the first session.  A participant's votes only grow, so the row with most
    sessions is the latest."""
    votes = read_if_exists(spark, f"{state}/votes")
    if votes is None:
        return None
    counts = F.struct(*[f"on_{f}" for f in design.factors])
    latest = votes.groupBy("participant_id").agg(F.max("rows").alias("rows"), F.max_by(counts, "rows").alias("on"))
    flags = {f: F.col(f"on.on_{f}") * 2 > F.col("rows") for f in design.factors}
    return latest.select("participant_id", cell_label(design, flags).alias("cell")).withColumn(
        "cell_order", cell_order("cell", design))


def publish_scores(spark: SparkSession, state: str, design: Design = DEFAULT_DESIGN) -> None:
    """Replace `<state>/scored` and `<state>/quarantine` by what the stored responses and votes say.

    Every response is in one of them: quarantined as 'incomplete' when an item is no number,
    as 'no_sessions' when its participant has none yet, and scored otherwise."""
    responses = read_if_exists(spark, f"{state}/responses")
    if responses is None:
        return
    treatment = live_treatment(spark, state, design)
    if treatment is None:
        treatment = spark.createDataFrame([], "participant_id bigint, cell string, cell_order int")
    joined = responses.join(partitioned(treatment), "participant_id", "left")
    complete, known = F.size("bad_items") == 0, F.col("cell").isNotNull()
    write_table(joined.where(complete & known).select("participant_id", "grupo", "entry_time", "sus", "cell", "cell_order"),
                f"{state}/scored")
    reason = F.when(complete, "no_sessions").otherwise("incomplete").alias("reason")
    write_table(joined.where(~(complete & known)).select("participant_id", "grupo", "entry_time", reason, "bad_items"),
                f"{state}/quarantine")


def score_survey_stream(spark: SparkSession, responses_source: str, responses_schema: StructType,
                        sessions_source: str, sessions_schema: StructType, state: str, checkpoint: str,
                        files_per_trigger: int = 1, design: Design = DEFAULT_DESIGN,
                        scale: Scale = DEFAULT_SCALE) -> None:
    """Read the responses and sessions that have arrived since the last run, side by side, then
    bring `<state>/scored` and `<state>/quarantine` up to date.

    A micro-batch that is run again after a stop replaces its own rows, so none is lost or doubled."""
    arriving = spark.readStream.schema(responses_schema).option("maxFilesPerTrigger", files_per_trigger).parquet(responses_source)
    bad = F.filter(F.array(*[F.when(F.col(q).isNull(), F.lit(q)) for q in scale.items]), lambda x: x.isNotNull())
    responses = parse_items(arriving, scale).select("participant_id", "grupo", "entry_time", "sus", bad.alias("bad_items"))
    sessions = clean_sessions(session_stream(spark, sessions_source, sessions_schema, files_per_trigger), None, design,
                              "session stream", names=False)
    votes = sessions.where(F.col("participant_id").isNotNull()).groupBy("participant_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(f)).alias(f"on_{f}") for f in design.factors])

    def store(name: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{state}/{name}/batch_id={batch_id}")
        return write

    running = [stream.writeStream.outputMode(mode).foreachBatch(store(name)).trigger(availableNow=True)
               .option("checkpointLocation", f"{checkpoint}/{name}").start()
               for name, stream, mode in (("responses", responses, "append"), ("votes", votes, "update"))]
    for query in running:
        query.awaitTermination()
    publish_scores(spark, state, design)
