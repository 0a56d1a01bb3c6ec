"""The study's own CSV files as tables of text.

Files of one table may differ in encoding, header and column order.  A first pass over the
lines finds what each file needs; files that need the same are then read together by
Spark's CSV source, which splits a large file over many tasks.  Files whose quoted fields
hold line breaks are split as well, by `csv_records`; only a file with stray quotes, whose
records can't be told without reading it from its start, is parsed by one task as a stream.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.functions.parsing import parse_whole_number
from factorlab.sources.csv_records import quoted_records

#: Columns that hold whole numbers and times; all others stay text.
WHOLE_NUMBERS = ("user", "carnet", "participant_id")
TIMES = ("logged_at", "ingested_at")


def _file_needs(spark: SparkSession, path: str) -> DataFrame:
    """(header, encoding, multi_line, files): the files of each way of reading.

    A file is UTF-8 when all its lines are valid UTF-8 (no character of it contains the byte
    of a line break), else Latin-1.  An odd number of quotes in a line tells that a quoted
    field may go on in the next.  Quotes are paired when their number is even in the file and
    none stands between two ordinary characters.

    The encoding comes from a set, not from bool_and: with a set among them, Spark keeps the
    aggregates of each file in a hash table, where the header's text would make it sort all lines."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("place"))
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    stray = F.col("value").contains('"') & F.col("value").rlike(r'[^",\r]"[^",\r]')
    files = lines.groupBy("file").agg(
        F.min_by("value", "place").alias("header"),
        F.when(F.size(F.collect_set(F.when(~F.is_valid_utf8("value"), True))) == 0, "UTF-8").otherwise("ISO-8859-1").alias("encoding"),
        F.bool_or(quotes % 2 == 1).alias("multi_line"),
        ((F.sum(quotes) % 2 == 0) & ~F.bool_or(stray)).alias("paired"))
    return files.groupBy("header", "encoding", "multi_line", "paired").agg(F.sort_array(F.collect_list("file")).alias("files"))


def _parse(records: DataFrame, columns: list[str], encoding: str) -> DataFrame:
    """The fields of each record as text, under the names of `columns`."""
    schema = ", ".join(f"c{i} string" for i in range(len(columns)))
    text = F.decode("record", encoding)
    return records.select(F.from_csv(text, schema, {"quote": '"', "escape": '"', "multiLine": "true"}).alias("r")).select("r.*").toDF(*columns)


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a CSV file, or of a folder of them, with columns by header name.

    Quoted fields may hold commas, doubled quotes and line breaks at any length.  Empty
    fields are NULL, and so are columns that a file lacks.  Participant ids become whole
    numbers and times timestamps (NULL where the text is neither)."""
    tables = []
    for needs in _file_needs(spark, path).orderBy("header", "encoding", "multi_line", "paired").collect():
        files = [unquote(f) for f in needs.files]
        table = spark.read.csv(files, header=True, encoding=needs.encoding, multiLine=needs.multi_line, quote='"', escape='"')
        if needs.multi_line and needs.paired:
            table = _parse(quoted_records(spark, files), table.columns, needs.encoding)
        names = [c.removeprefix("\ufeff") for c in table.columns]
        table = table.toDF(*names)
        tables.append(table.select(*[
            parse_whole_number(c).alias(c) if c in WHOLE_NUMBERS else F.col(c).try_cast("timestamp").alias(c) if c in TIMES
            else F.nullif(F.col(c), F.lit("")).alias(c) for c in names]))
    if not tables:
        return spark.createDataFrame([], "value string").drop("value")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
