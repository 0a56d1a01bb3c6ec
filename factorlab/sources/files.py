"""Folders of raw files as (file_path, body) tables.

The catalog and the CSV exports are read from tables of file bytes so that the
decoding rules (per-file encoding, JSON validity) stay column expressions.  These
helpers build such a table from a folder with Spark's binaryFile source, so one
task reads each file and the folder may hold any number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _underscored_folders(spark: SparkSession, root: str) -> list[str]:
    """Every folder under `root`, at any depth, whose name starts with "_"."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    top, files, found = system.makeQualified(path).toString(), system.listFiles(path, True), set()
    while files.hasNext():
        folders = files.next().getPath().getParent().toString()[len(top):].strip("/").split("/")
        for depth, name in enumerate(folders, 1):
            if name.startswith("."):
                break
            if name.startswith("_"):
                found.add("/".join([top, *folders[:depth]]))
    return sorted(found)


def read_file_table(spark: SparkSession, root: str, name_glob: str | None = None, underscored: bool = False) -> DataFrame:
    """Every file under `root` (at any depth) as (file_path, body), with file_path
    relative to root.  name_glob filters on the file name (for example
    "config.json" or "*.csv").

    Spark's file listing skips names starting with "_" or ".".  With `underscored`,
    folders starting with "_" are found first, by listing the tree once more on the
    driver, and read too; use it for catalogs, not for folders of millions of files.
    Empty files give no row.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    files = reader.load([root, *(_underscored_folders(spark, root) if underscored else [])])
    anchor = root.rstrip("/").split(":", 1)[-1] if root.startswith(("file:", "hdfs:", "s3a:", "abfss:", "gs:")) \
        else root.rstrip("/")
    start = F.instr(F.col("path"), F.lit(anchor)) + F.lit(len(anchor) + 1)
    relative = F.col("path").substr(start, F.length("path"))
    return files.select(relative.alias("file_path"), F.col("content").alias("body"))
