"""Stupid-backoff language-model scores for documents, from bigrams counted over all of them.

A word scores count(previous, word) / count(previous) when that pair occurs at least
MIN_COUNT times in the corpus, and BACKOFF * count(word) / all words otherwise.  A
document's score is the sum of the logarithms.

Documents are gathered into pages of about PAGE_WORDS words, and each page counts its own
words and bigrams.  These n-grams are keyed by 64-bit hashes and partitioned by them.  One
task owns each partition: it adds up the counts of all pages and answers every page with the
totals of the n-grams that it sent.  The page then scores its documents.  Every word has its
own count, no table of words is sent to all tasks, and a frequent n-gram costs its owner one
entry a page, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from factorlab.llm.batches import map_batches, result_schema
from factorlab.storage import run_folder, write_table

BACKOFF = 0.4
MIN_COUNT = 2
#: Bigrams that one task owns, about.
PARTITION_BIGRAMS = 3_000_000
#: Words after which a page is closed; a document is never split.
PAGE_WORDS = 500_000
#: Makes one key of two words' hashes; odd, so that no bit of the first is lost.
PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, split at ASCII white space, A-Z in lower case."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed: all lowest bytes first, then the next ones, so that unused bytes take no space."""
    planes = values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, length: int) -> np.ndarray:
    """The `length` numbers that `pack` compressed."""
    planes = np.frombuffer(pa.decompress(data, 8 * length, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, length).T).view(np.uint64).ravel()


class WordPlaces(dict):
    """Numbers words in the order in which they are first asked for; 0 opens a document."""

    def __init__(self):
        super().__init__({b"": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


@dataclass
class Page:
    """The n-grams of some documents: hashes of the distinct words, the place of every word in them, words per document."""

    words: np.ndarray
    places: np.ndarray
    lengths: np.ndarray
    partitions: int

    @classmethod
    def of(cls, row: dict, partitions: int) -> Page:
        lengths = unpack(row["lengths"], len(row["docs"])).astype(np.int64)
        places = unpack(row["places"], lengths.sum()).astype(np.int64)
        return cls(np.frombuffer(row["words"], np.uint64), places, lengths, partitions)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct bigrams as previous * words + word, which of them each word ends, and how often each occurs."""
        before = np.roll(self.places, 1)
        before[(np.cumsum(self.lengths) - self.lengths)[self.lengths > 0]] = 0
        return np.unique(before * len(self.words) + self.places, return_inverse=True, return_counts=True)

    @cached_property
    def keys(self) -> np.ndarray:
        """The keys of the distinct words, then of the distinct bigrams."""
        before, word = np.divmod(self.pairs[0], len(self.words))
        return np.concatenate([self.words, self.words[before] * PAIR_FACTOR + self.words[word]])

    @property
    def counts(self) -> np.ndarray:
        """How often each key occurs here; a document with words opens once."""
        single = np.bincount(self.places, minlength=len(self.words))
        single[0] = np.count_nonzero(self.lengths)
        return np.concatenate([single, self.pairs[2]])

    @cached_property
    def dealt(self) -> tuple[np.ndarray, np.ndarray]:
        """The order of the keys, and how many belong to each partition, a range of keys."""
        part = self.keys // np.uint64((1 << 64) // self.partitions + 1) if self.partitions > 1 else np.zeros(len(self.keys))
        return np.argsort(self.keys), np.bincount(part.astype(np.int64), minlength=self.partitions)


def word_pages(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(page, n_words, docs, lengths, words, places): the documents' words, as `Page` reads them."""

    def run(batches: Iterator[list[list]]) -> Iterable[dict]:
        page = TaskContext.get().partitionId() << 32
        ids, lines, places, held = [], [], WordPlaces(), 0

        def row() -> dict:
            hashes = b"".join(blake2b(word, digest_size=8).digest() for word in places)
            return {"page": [page], "n_words": [held], "docs": [ids], "lengths": [pack(np.array([len(x) for x in lines]))],
                    "words": [hashes], "places": [pack(np.concatenate(lines))]}

        for batch in batches:
            for key, text in zip(*batch):
                found = words_of(text)
                ids.append(key)
                lines.append(np.fromiter(map(places.__getitem__, found), np.int32, len(found)))
                held += len(found)
                if held >= PAGE_WORDS:
                    yield row()
                    page, ids, lines, places, held = page + 1, [], [], WordPlaces(), 0
        if ids:
            yield row()

    schema = StructType([StructField("page", LongType()), StructField("n_words", LongType()), StructField("docs", ArrayType(docs.schema[id_col].dataType)),
                         *(StructField(c, BinaryType()) for c in ("lengths", "words", "places"))])
    return map_batches(docs, [id_col, text_col], run, schema)


def page_counts(pages: DataFrame, partitions: int) -> DataFrame:
    """(part, page, n, keys, counts): for each page and partition the n n-grams of the page that belong there, each once.

    Keys are sorted and stored as the steps between them, which are shorter."""
    names = ["page", "docs", "lengths", "words", "places"]

    def run(batches: Iterator[list[list]]) -> Iterable[dict]:
        for row in (dict(zip(names, values)) for batch in batches for values in zip(*batch)):
            page = Page.of(row, partitions)
            order, sizes = page.dealt
            keys, counts, ends = page.keys[order], page.counts[order], np.cumsum(sizes)
            full = np.flatnonzero(sizes)
            spans = [slice(ends[k] - sizes[k], ends[k]) for k in full]
            yield {"part": full, "page": [row["page"]] * len(full), "n": sizes[full],
                   "keys": [pack(np.diff(keys[s], prepend=np.uint64(0))) for s in spans], "counts": [pack(counts[s]) for s in spans]}

    return map_batches(pages, names, run, StructType.fromDDL("part long, page long, n long, keys binary, counts binary"))


def add_counts(table: pa.Table) -> pa.Table:
    """The corpus totals of the n-grams of one partition, for each page in the order in which it sent them."""
    sizes = table["n"].to_numpy()
    keys = np.concatenate([np.cumsum(unpack(k.as_py(), n)) for k, n in zip(table["keys"], sizes)])
    counts = np.concatenate([unpack(c.as_py(), n) for c, n in zip(table["counts"], sizes)])
    _, place = np.unique(keys, return_inverse=True)
    answers = np.split(np.bincount(place, counts)[place], np.cumsum(sizes)[:-1])
    return pa.table({"part": table["part"], "page": table["page"], "totals": pa.array(map(pack, answers), pa.binary())})


def score_documents(docs: DataFrame, min_count: int = MIN_COUNT, backoff: float = BACKOFF,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document id: n_words, n_backed_off, log_score and mean_log_score.

    Null text and texts without words score 0 over 0 words, with a null mean.  Rows that
    repeat an id are scored as one document.  Every word of every text is counted and scored."""
    pages = write_table(word_pages(docs, id_col, text_col), f"{run_folder(docs.sparkSession, 'language-model')}/pages")
    total = pages.agg(F.sum("n_words")).first()[0] or 0
    partitions = max(1, ceil(total / PARTITION_BIGRAMS))
    schema = result_schema(docs, "n_words long, n_backed_off long, log_score double", id_col)
    arrow = to_arrow_schema(schema)

    def score(paged: pa.Table, answers: pa.Table) -> pa.Table:
        row = paged.to_pylist()[0]
        page = Page.of(row, partitions)
        order, sizes = page.dealt
        totals = np.empty(len(order), np.int64)
        parts = sorted(zip(answers["part"].to_pylist(), answers["totals"].to_pylist()))
        totals[order] = np.concatenate([unpack(data, sizes[part]) for part, data in parts])
        pairs, ended, _ = page.pairs
        before, word = np.divmod(pairs, len(page.words))
        n = totals[len(page.words):]
        seen = n >= min_count
        value = np.where(seen, np.log(n / totals[before]), np.log(backoff * totals[word] / max(total, 1)))
        owner, many = np.repeat(np.arange(len(page.lengths)), page.lengths), len(page.lengths)
        return pa.table({id_col: pa.array(row["docs"], arrow.field(id_col).type), "n_words": page.lengths,
                         "n_backed_off": np.bincount(owner, ~seen[ended], many).astype(np.int64),
                         "log_score": np.bincount(owner, value[ended], many)}, schema=arrow)

    answers = page_counts(pages, partitions).groupBy("part").applyInArrow(add_counts, "part long, page long, totals binary")
    scored = pages.drop("n_words").groupBy("page").cogroup(answers.groupBy("page")).applyInArrow(score, schema)
    summed = scored.groupBy(id_col).agg(*[F.sum(c).alias(c) for c in schema.names[1:]])
    return summed.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
