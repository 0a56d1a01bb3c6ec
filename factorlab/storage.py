"""Where jobs keep the tables they write.

Jobs that must write (the clean fact table, stream state, assignment stores,
result tables) place their folders under the cluster's shared checkpoint folder,
read from the session (spark.checkpoint.dir, or the folder given to
SparkContext.setCheckpointDir).  A job never falls back to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by the session.

    On a cluster an unset folder is an error.  A local-mode session (one machine)
    without one gets a fresh temporary folder as its checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("no shared folder: set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="factorlab-"))
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def source_key(path: str) -> str:
    """A short stable name for an input folder, so state kept for it survives restarts."""
    return hashlib.md5(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def table_version(spark: SparkSession, path: str) -> str:
    """A short name for the present files of a table: their paths, sizes and modification times."""
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime").collect()
    return hashlib.md5(repr(sorted(map(tuple, files))).encode("utf-8")).hexdigest()[:12]


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder for the state of `job` over the inputs in data_dir."""
    return f"{shared_folder(spark)}/factorlab/{job}/{source_key(data_dir)}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for the outputs of one run of `job`."""
    return f"{shared_folder(spark)}/factorlab/{job}/run-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write df as Parquet at path and return the table read back from it, so later
    steps start from the stored rows instead of recomputing the lineage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at path, or None when nothing has been written there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
