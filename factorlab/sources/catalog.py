"""The exercise catalog, built from raw config.json files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlab.functions.names import humanize_id
from factorlab.functions.parsing import strip_text

CATALOG_COLUMNS = ["problem_id", "problem_name", "exercise_path", "catalog_order"]

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _written_id(text: Column, value: Column) -> Column:
    """The id as the file writes it: reading JSON shortens a number such as 1.50."""
    written = F.regexp_extract_all(text, F.lit(r'"id"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda x: x.try_cast("double") == value.try_cast("double"))
    return F.coalesce(F.try_element_at(same, F.lit(-1)), value)


def load_catalog(configs: DataFrame) -> DataFrame:
    """Build the catalog from a table of files `(file_path, body)`.

    Only files named config.json count, at any depth.  A file is skipped when its
    bytes are not valid UTF-8, are not JSON, or hold JSON other than an object, or
    when its id is missing, null or blank.  The id is the `id` field as text
    (numbers keep their digits), stripped; the name is the stripped `title`, or
    the humanised id when the title is missing or blank.  exercise_path is the
    file's folder.  When ids repeat, the first file in path order wins, comparing
    paths component by component (so "a/b" precedes "a-b"); catalog_order numbers
    the kept entries from 1 in that order.

    The catalog is a small dimension (one row per exercise), so the final
    numbering is a single ordered window over the deduplicated entries.
    """
    parts = F.split(F.col("file_path"), "/")
    text = F.col("body").cast("string")
    # Inside an array, text after the object makes the whole array invalid.
    entries = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<id: string, title: string>>", _STRICT_JSON)
    fields = F.get(entries, F.lit(0))
    files = (
        configs
        .select("file_path", "body")
        .where(F.element_at(parts, -1) == F.lit("config.json"))
        .where(F.is_valid_utf8(text))
        .where(strip_text(text).startswith("{") & strip_text(text).endswith("}") & (F.size(entries) == 1))
        .select(
            parts.alias("path_key"),
            strip_text(_written_id(text, fields["id"])).alias("problem_id"),
            strip_text(fields["title"]).alias("title"),
            F.when(F.size(parts) > 1, F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/"))
            .otherwise(F.lit(".")).alias("exercise_path"),
        )
        .where(F.col("problem_id").isNotNull() & (F.col("problem_id") != ""))
    )
    first = (
        files.groupBy("problem_id")
        .agg(F.min_by(F.struct("title", "exercise_path", "path_key"), F.col("path_key")).alias("f"))
        .select(
            "problem_id",
            F.when(F.col("f.title").isNotNull() & (F.col("f.title") != ""), F.col("f.title"))
            .otherwise(humanize_id("problem_id")).alias("problem_name"),
            F.col("f.exercise_path").alias("exercise_path"),
            F.col("f.path_key").alias("path_key"),
        )
    )
    order = Window.orderBy("path_key")
    return first.select(
        "problem_id", "problem_name", "exercise_path",
        F.row_number().over(order).cast("int").alias("catalog_order"),
    )
