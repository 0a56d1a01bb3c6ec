"""Session exports uploaded as CSV files, stored as a table of (file_path, body)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlab.design import DEFAULT_DESIGN, Design
from factorlab.functions.parsing import parse_whole_number
from factorlab.sources.sessions import clean_sessions

# Header names read from every export, in output order; the first two accept
# either dialect.
FIELDS = {
    "participant_text": ("user", "carnet"),
    "problem_text": ("problem", "problem_id"),
    "hide_tests": ("hide_tests",),
    "show_tries": ("show_tries",),
    "try_timer": ("try_timer",),
    "attempts": ("attempts",),
    "solved": ("solved",),
    "note": ("note",),
}

_CSV_OPTIONS = {"quote": '"', "escape": '"'}
# Appended to a line as one more field, so that its place tells how many fields the line has.
_END = "\x1fend of line\x1f"


def decode_text(body: Column) -> Column:
    """UTF-8 when every byte sequence is valid UTF-8 (a leading byte-order mark is
    dropped), else Latin-1; decided per file."""
    utf8 = F.is_valid_utf8(body.cast("string"))
    text = F.when(utf8, F.decode(body, "UTF-8")).otherwise(F.decode(body, "ISO-8859-1"))
    return F.regexp_replace(text, "^\ufeff", "")


def _fields(line: Column, width: int) -> Column:
    """The CSV fields of one line as an array of `width` strings.

    Quoted fields may hold commas and doubled quotes.  An empty field is the empty
    string; positions past the end of the line are NULL.
    """
    schema = ", ".join(f"c{i} string" for i in range(width + 1))
    parsed = F.from_csv(F.concat(line, F.lit("," + _END)), schema, _CSV_OPTIONS)
    values = F.array(*[F.coalesce(parsed[f"c{i}"], F.lit("")) for i in range(width + 1)])

    def present(found: Column) -> Column:
        fields = F.coalesce(F.nullif(F.array_position(found, _END), F.lit(0)), F.lit(width + 1)) - 1
        return F.transform(found, lambda x, i: F.when(i < fields, x))

    return F.slice(F.transform(F.array(values), present)[0], 1, width)


def scan_exports(files: DataFrame) -> DataFrame:
    """One string row per data line of every uploaded CSV file.

    Each file is decoded on its own, split on LF or CRLF, and its first line read
    as the header; blank lines are skipped and line_no counts the data lines from
    1.  Values are taken by header name and kept exactly as decoded.  Each file is
    one row of the input, so files are spread over tasks like any table rows.
    """
    lines = F.transform(F.split(decode_text(F.col("body")), "\n"),
                        lambda l: F.regexp_replace(l, "\r$", ""))
    split = files.select("file_path", lines.alias("_lines"))
    split = split.select("file_path", F.element_at("_lines", 1).alias("_header"),
                         F.filter(F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0))),
                                  lambda l: l != "").alias("_data"))
    width_row = split.agg(F.max(F.size(F.split("_header", ",", -1)))).first()
    width = max(1, int(width_row[0] or 1))
    rows = split.select("file_path", _fields(F.col("_header"), width).alias("_names"),
                        F.posexplode("_data").alias("_pos", "_line"))
    rows = rows.select("file_path", (F.col("_pos") + 1).cast("int").alias("line_no"), "_names",
                       _fields(F.col("_line"), width).alias("_values"))

    def pick(names: tuple[str, ...]) -> Column:
        idx = F.coalesce(*[F.nullif(F.array_position("_names", n), F.lit(0)) for n in names])
        return F.when(idx.isNotNull(), F.element_at("_values", idx.cast("int")))

    return rows.select("file_path", "line_no", *[pick(n).alias(out) for out, n in FIELDS.items()])


def clean_exports(scanned: DataFrame, catalog: DataFrame | None = None,
                  design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Clean scanned export rows with the session rules; one row per data line.

    participant_id is the stripped participant text read as a whole number (NULL
    otherwise); problem_id is the problem text as is; note keeps its decoded text.
    """
    typed = scanned.select(
        "file_path", "line_no",
        parse_whole_number("participant_text").alias("participant_id"),
        F.col("problem_text").alias("problem_id"),
        *design.factors, "attempts", "solved", "note",
    )
    return clean_sessions(typed, catalog, design, "export_files", extra=("file_path", "line_no", "note")).select(
        "file_path", "line_no", "participant_id", "problem_id", *design.factors, "attempts", "solved", "cell",
        "cell_order", "problem_name", "note")
