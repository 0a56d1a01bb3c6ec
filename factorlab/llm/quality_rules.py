"""Quality rules for documents, with boilerplate found by line frequency across documents.

Per document: word and symbol counts, repeated lines, and words inside word windows
that recur.  Across documents: normalised lines are hashed and counted by the distinct
documents of the same host that hold them; lines above the limit are boilerplate, and a
document left with too few words without them is rejected.

Everything is a DataFrame expression.  Per-document figures are computed inside the row,
so only line hashes are shuffled, counted partially on each task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = "[#*$%&|<>]"
#: A line in more than this many distinct documents of a host is boilerplate, however large the host is.
MAX_LINE_DOCUMENTS = 20
#: A document needs this share of its words, outside boilerplate lines, to stay.
MIN_KEPT_SHARE = 0.3


def _bind(value: Column, body) -> Column:
    """body(value) with `value` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than space, tab and line ends."""
    return F.array_remove(F.split(text, r"[ \t-\r]+"), "")


def repeated_window_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """Words lying in a window of `width` words that occurs twice or more in the document."""

    def repeated(hashes: Column) -> Column:
        numbered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _bind(numbered, lambda s: covered(F.array_sort(F.transform(
            F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])),
            lambda x: x["i"]))))

    def covered(starts: Column) -> Column:
        # each window adds the words up to the next repeated window's start
        return _bind(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(p, i + 1) - x, F.lit(width)))),
            F.lit(0).cast("long"), lambda total, x: total + x))

    def count(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(w) - width + 1), lambda i: F.xxhash64(F.slice(w, i, width)))
        return _bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), repeated(h)).otherwise(0))

    return F.when(F.size(words) > width, _bind(words, count)).otherwise(F.lit(0)).cast("long")


def base_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    worded = docs.select(F.col(id_col), text.alias("text"), words_of(text).alias("words"))
    measured = worded.select(
        id_col,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", r"[ \t-\r]+", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _bind(F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
              lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def _single_spaced(line: Column) -> Column:
    return F.trim(F.regexp_replace(line, r"[ \t-\r]+", " "))


def normalised_lines(text: Column) -> Column:
    """(h, n) for each line with a word: a hash of its lower-cased words joined by single spaces, and its words."""
    lines = F.transform(F.split(F.lower(text), "\n"), _single_spaced)
    return F.transform(F.filter(lines, lambda line: line != ""), lambda line: F.struct(
        F.xxhash64(line).alias("h"), (F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1).alias("n")))


def boilerplate_lines(lines: DataFrame, max_documents: int = MAX_LINE_DOCUMENTS) -> DataFrame:
    """(host, h) of the lines that are frequent in their host, from rows (host, copy, lines).

    Documents with equal text (`copy`) count once, so a much copied text is not taken for boilerplate."""
    line = F.explode(F.array_distinct(F.transform("lines", lambda x: x["h"])))
    held = lines.select("host", "copy", line.alias("h")).distinct().groupBy("host", "h").agg(F.count("*").alias("documents"))
    return held.where(F.col("documents") > max_documents).select("host", "h")


def boilerplate_in_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                             max_documents: int = MAX_LINE_DOCUMENTS) -> DataFrame:
    """(id, h, n) for each boilerplate line of each document: its hash and its words."""
    lines = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(host_col)).alias("host"),
                        F.xxhash64(F.col(text_col)).alias("copy"),
                        normalised_lines(F.coalesce(F.col(text_col), F.lit(""))).alias("lines"))
    each = lines.select("id", "host", F.explode("lines").alias("line")).select("id", "host", "line.h", "line.n")
    return each.join(boilerplate_lines(lines, max_documents), ["host", "h"]).select("id", "h", "n")


def remove_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                       max_documents: int = MAX_LINE_DOCUMENTS) -> DataFrame:
    """docs without the boilerplate lines in their texts; all other lines and columns stay as they are.

    doc_id must be unique."""
    found = boilerplate_in_documents(docs, id_col, text_col, host_col, max_documents)
    removed = found.groupBy("id").agg(F.collect_set("h").alias("hashes")).alias("removed")
    text, hashes = F.col(f"docs.{text_col}"), F.col("removed.hashes")
    left = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(hashes, F.xxhash64(_single_spaced(F.lower(line)))))
    cleaned = F.when(hashes.isNull(), text).otherwise(F.array_join(left, "\n")).alias(text_col)
    joined = docs.alias("docs").join(removed, F.col(f"docs.{id_col}") == F.col("removed.id"), "left")
    return joined.select(*[cleaned if c == text_col else F.col(f"docs.{c}") for c in docs.columns])


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    max_documents: int = MAX_LINE_DOCUMENTS, min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """The base measures of each document, then boilerplate_words and kept.

    A document is kept when it passes the base rules and `remove_boilerplate` leaves at least
    `min_kept_share` of its words.  Null text has no words and fails; a null host is a
    host of its own.  doc_id must be unique: rows that repeat one share its boilerplate words."""
    found = boilerplate_in_documents(docs, id_col, text_col, host_col, max_documents)
    lost = found.groupBy("id").agg(F.sum("n").cast("long").alias("boilerplate_words"))
    base = base_measures(docs, id_col, text_col)
    judged = base.join(lost.withColumnRenamed("id", id_col), id_col, "left")
    lost_words = F.coalesce(F.col("boilerplate_words"), F.lit(0).cast("long"))
    left = F.col("n_words") - lost_words
    return judged.select(*base.columns, lost_words.alias("boilerplate_words"),
                         (~F.col("base_failed") & (left >= min_kept_share * F.col("n_words"))).alias("kept"))
