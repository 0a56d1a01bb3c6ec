"""Streaming ingestion of session exports and the live per-cell attempts table.

Both jobs read a folder of Parquet export files as a file stream, clean each
micro-batch with the same rules as the batch loader (the catalog is a static
table joined to the stream), keep their progress in a checkpoint folder and
never drop late rows: there is no watermark, since every row counts however late
it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from factorlab.design import DEFAULT_DESIGN, Design
from factorlab.operators.stats import pooled_mean_ci, rank_column, value_of_key
from factorlab.sources.sessions import clean_sessions
from factorlab.storage import write_table


def session_stream(spark: SparkSession, source: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """The raw export files under `source` as a stream, a few files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source))


def ingest_sessions(spark: SparkSession, source: str, schema: StructType, catalog: DataFrame | None,
                    output: str, checkpoint: str, files_per_trigger: int = 1,
                    available_now: bool = True, design: Design = DEFAULT_DESIGN) -> StreamingQuery:
    """Append the clean rows of every arriving export file to the Parquet table at
    `output`.  The file sink records each committed micro-batch in the table's
    metadata log and the checkpoint records the files already read, so a stop and
    restart neither loses nor repeats rows."""
    clean = clean_sessions(session_stream(spark, source, schema, files_per_trigger), catalog, design,
                           "session stream")
    writer = (clean.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _cell_result(totals: DataFrame, design: Design) -> DataFrame:
    """The flagship per-cell table from each cell's totals."""
    mean, ci = pooled_mean_ci()
    out = totals.select("cell", "cell_order", "n", mean.alias("mean_attempts"), ci.alias("ci95"), "participants")
    out = out.withColumn("position", rank_column("mean_attempts")) \
             .withColumn("control_mean", value_of_key("mean_attempts", "cell", design.control))
    return out.select("cell", "position", "n", "mean_attempts", "ci95", "control_mean", "participants")


def live_attempts_by_cell(spark: SparkSession, source: str, schema: StructType, catalog: DataFrame | None,
                          state: str, checkpoint: str, files_per_trigger: int = 1,
                          available_now: bool = True, design: Design = DEFAULT_DESIGN) -> StreamingQuery:
    """Keep the flagship attempts-by-cell table current while sessions arrive.

    Spark's state store remembers which participants each cell has had, so a batch
    reads its own rows and the totals that the batch before it left (one row per
    cell), however long the stream has run.  A batch that is run again after a
    restart replaces its own totals, so nothing is counted twice.  After each batch
    the table at `<state>/result` is replaced.
    """
    rows = clean_sessions(session_stream(spark, source, schema, files_per_trigger), catalog, design,
                          "session stream")
    rows = rows.where(F.col("attempts") > 0)
    # A participant's first row in a cell goes on once more, without its attempts.
    first = rows.where(F.col("participant_id").isNotNull()).dropDuplicates(["cell", "participant_id"])
    rows = rows.select("cell", "cell_order", "attempts").unionByName(
        first.select("cell", "cell_order", F.lit(None).cast("bigint").alias("attempts")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        a = F.col("attempts").cast("double")
        totals = batch.groupBy("cell", "cell_order").agg(
            F.count(a).alias("n"), F.sum(a).alias("s"), F.sum(a * a).alias("ss"),
            F.count_if(a.isNull()).alias("participants"))
        if batch_id:
            totals = totals.unionByName(session.read.parquet(f"{state}/totals/{batch_id - 1}")).groupBy(
                "cell", "cell_order").agg(*[F.sum(c).alias(c) for c in ("n", "s", "ss", "participants")])
        stored = write_table(totals, f"{state}/totals/{batch_id}")
        write_table(_cell_result(stored, design), f"{state}/result")

    writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
