"""Approximate numbers of active participants, kept current as session logs arrive.

Every day has one summary: its number of sessions and a HyperLogLog sketch of its
participants.  Sketches can be merged, so the participants of a week, or of the whole
study, are estimated from the summaries of its days, without going back to the sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from factorlab.sources.sessions import normalize_columns
from factorlab.streaming.sessions import session_stream

# log2 of a sketch's registers: a standard error of about 0.8 % in up to 16 KB a day.
SKETCH_SIZE = 14


def summarize_activity(spark: SparkSession, source: str, schema: StructType, store: str, checkpoint: str,
                       files_per_trigger: int = 1) -> StreamingQuery:
    """Add the session files under `source` that are new since the last run to the summaries of their days.

    Days are UTC days of logged_at, so late rows change the summary of the day they belong to.
    Rows without a participant or a time are left out.  Spark's state store holds the summaries;
    each micro-batch reads its own rows and stores the summaries that they changed, and one that
    is run again after a stop replaces its own."""
    rows = normalize_columns(session_stream(spark, source, schema, files_per_trigger))
    rows = rows.where(F.col("participant_id").isNotNull() & F.col("logged_at").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("logged_at") / 86400).cast("int"))
    days = rows.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.hll_sketch_agg(F.col("participant_id").cast("bigint"), SKETCH_SIZE).alias("sketch"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")

    return (days.writeStream.outputMode("update").foreachBatch(write).trigger(availableNow=True)
            .option("checkpointLocation", checkpoint).start())


def active_participants(spark: SparkSession, store: str) -> DataFrame:
    """One row per day with sessions: their number, and about how many participants were active
    that day, in the seven days up to it, and on all days up to it.

    A day's latest summary is the one with most sessions.  The windows run over one row per
    calendar day, which one task can hold for any study."""
    days = spark.read.parquet(store).groupBy("day").agg(
        F.max("sessions").alias("sessions"), F.max_by("sketch", "sessions").alias("sketch"))
    by_day = Window.orderBy(F.unix_date("day"))

    def estimate(first: int) -> F.Column:
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(by_day.rangeBetween(first, Window.currentRow)))

    return days.select("day", "sessions", F.hll_sketch_estimate("sketch").alias("active_day"), estimate(-6).alias("active_week"),
                       estimate(Window.unboundedPreceding).alias("active_to_date"))
