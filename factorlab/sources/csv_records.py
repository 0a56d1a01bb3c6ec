"""Records of CSV files whose quoted fields hold line breaks, read by many tasks.

Whether a line starts inside a quoted field depends on all quotes before it, and of those
only on whether their number is odd.  So one pass counts the quotes of each part of a file
that Spark gives to a task, a running sum over these few counts tells how each part begins,
and a second pass puts its lines together into records.  A record that crosses into other
parts comes out in fragments, at most two for each part, which are joined by file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Kinds of output: the end (or middle) of a record begun in an earlier part, a whole record,
#: and the beginning of one that the next part continues.
CONTINUED, WHOLE, BEGUN = 0, 1, 2
SCHEMA = "file string, start long, kind int, record binary"


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from lines (file, start, inside, line), which come in order within a part."""
    part, kind, inside, header, lines = None, WHOLE, False, False, []
    for batch in batches:
        odd = pc.bit_wise_and(pc.count_substring(batch["line"], '"'), 1).to_pylist()
        out: list[tuple] = []
        for file, start, opened, line, flips in zip(*(batch[c].to_pylist() for c in ("file", "start", "inside", "line")), odd):
            if (file, start) != part:
                if lines:
                    out.append((*part, BEGUN if kind == WHOLE else CONTINUED, b"\n".join(lines)))
                part, kind, inside, header, lines = (file, start), CONTINUED if opened else WHOLE, opened, start == 0, []
            lines.append(line)
            inside ^= bool(flips)
            if not inside:
                record = b"\n".join(lines).removesuffix(b"\r")
                if not header and (kind == CONTINUED or record.strip()):
                    out.append((file, start, kind, record))
                kind, header, lines = WHOLE, False, []
        yield _table(out)
    if lines:
        yield _table([(*part, BEGUN if kind == WHOLE else CONTINUED, b"\n".join(lines))])


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int32(), pa.binary()))],
                                      names=["file", "start", "kind", "record"])


def quoted_records(spark: SparkSession, files: list[str]) -> DataFrame:
    """(record): the bytes of every record after the header line of each file, without its line end.

    Records end with a line feed, or carriage return and line feed, outside quotes.  Quotes
    must pair up: doubled within quoted fields, and absent from others.  Blank records are left out."""
    lines = spark.read.text(files, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary").alias("line"), F.col("value"))
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes")).select(
        "file", "start", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    # One small row for each part of a file: some 80 MB for 100 TB in parts of 128 MB.
    placed = lines.join(F.broadcast(parts), ["file", "start"]).select("file", "start", "inside", "line")
    records = placed.mapInArrow(_assemble, SCHEMA)

    number = F.sum((F.col("kind") == BEGUN).cast("int")).over(Window.partitionBy("file").orderBy("start", "kind"))
    fragments = F.array_sort(F.collect_list(F.struct("start", "kind", F.col("record").cast("string").alias("text"))))
    crossing = records.where(F.col("kind") != WHOLE).withColumn("number", number).groupBy("file", "number").agg(
        F.array_join(F.transform(fragments, lambda f: f["text"]), "\n").cast("binary").alias("record"))
    return records.where(F.col("kind") == WHOLE).select("record").union(crossing.select("record"))
