"""Byte-level BPE encoding and decoding.

A split pattern cuts a text into pre-tokens, and each pre-token is merged by itself.  Long
texts are cut into overlapping chunks that different tasks pre-tokenise from an arbitrary
start.  Two neighbouring chunks agree from the first boundary on that both find in their
overlap: there they are stitched, and every chunk encodes the pieces between its two
stitches.  Decoding concatenates the bytes of the tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from factorlab.llm.batches import map_batches, result_schema, worker_cache

#: How the rank files for English and for many languages expect a text to be split.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts with more bytes are cut into chunks of so many characters, and OVERLAP more.
CHUNK_CHARS = 1 << 15
OVERLAP = 1 << 10
#: Boundaries this close to a chunk's end may depend on the text after it.
UNSURE = 16
#: Pre-tokens that a worker keeps with their ids, and the longest of them.
MAX_PIECES = 300_000
MAX_PIECE_CHARS = 64


class BytePairs(dict):
    """Ids by pre-token, as 4-byte little-endian integers."""

    def __init__(self, ranks: bytes):
        """ranks: lines of a token's bytes in base64 and its id, which is also its merge rank."""
        import regex
        import tiktoken

        super().__init__()
        rank_of = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}
        self.token_of = [b""] * (max(rank_of.values()) + 1)
        for token, i in rank_of.items():
            self.token_of[i] = token
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        #: Merges the whole of its argument as one pre-token.
        self.merge = tiktoken.Encoding("pre-token", pat_str="(?s).+", mergeable_ranks=rank_of, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.merge(piece), "<u4").tobytes()
        if len(piece) <= MAX_PIECE_CHARS:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.pieces(text)))

    def encode_chunk(self, text: str, stride: int | None) -> dict:
        """Encode a chunk whose successor starts `stride` characters later (None: the last chunk).

        seam: where the successor takes over, counted from its start; None where no boundary
        is shared.  starts and skips: the boundaries in the overlap with the chunk before, and
        how many bytes of ids come before each."""
        pieces = self.pieces(text)
        ends = list(accumulate(map(len, pieces)))
        seam, used = None, len(pieces)
        if stride is not None:
            following = {0, *accumulate(map(len, self.pieces(text[stride:])))}
            used, seam = next(((k, end - stride) for k, end in enumerate(ends, 1)
                               if end <= len(text) - UNSURE and end - stride in following), (0, None))
        ids = list(map(self.__getitem__, pieces[:used]))
        early = sum(end <= OVERLAP for end in ends[:used])
        return {"ids": b"".join(ids), "seam": seam, "starts": [0, *ends[:early]],
                "skips": [0, *accumulate(map(len, ids[:early]))]}

    def stitch(self, chunks: list[dict]) -> bytes:
        """The ids of a text from its chunks in order, each as `encode_chunk` gives it, with its own text."""
        out, at = [], 0
        for k, chunk in enumerate(chunks):
            if chunk["seam"] is None and k + 1 < len(chunks):
                # nothing shared, as within a pre-token longer than the overlap: read on without chunks
                return b"".join(out) + self.encode("".join(c["text"] for c in chunks[k:])[at:])
            out.append(chunk["ids"][chunk["skips"][chunk["starts"].index(at)]:])
            at = chunk["seam"]
        return b"".join(out)


@worker_cache
def byte_pairs(ranks: bytes) -> BytePairs:
    """The encoder for the content of a rank file, built once for each Python worker."""
    return BytePairs(ranks)


def _token_lists(encoded: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0] + [len(ids) // 4 for ids in encoded], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(encoded), "<i4"))


def _cut(docs: DataFrame, id_col: str, text_col: str, chunk_chars: int) -> DataFrame:
    """(id, text_hash, chunk, last, text): each text in chunks that overlap the next."""

    def run(batches: Iterator[list[list]]) -> Iterable[dict]:
        for ids, texts, hashes in batches:
            for doc, text, mixed in zip(ids, texts, hashes):
                starts = range(0, len(text), chunk_chars)
                for k, start in enumerate(starts):
                    yield {id_col: [doc], "text_hash": [mixed], "chunk": [k], "last": [k + 1 == len(starts)],
                           "text": [text[start:start + chunk_chars + min(OVERLAP, chunk_chars)]]}

    hashed = docs.select(id_col, text_col, F.xxhash64(text_col).alias("text_hash"))
    return map_batches(hashed, [id_col, text_col, "text_hash"], run,
                       result_schema(docs, "text_hash long, chunk int, last boolean, text string", id_col))


def _encode_long(docs: DataFrame, ranks: bytes, id_col: str, text_col: str, chunk_chars: int) -> DataFrame:
    """(id, ids) of long texts: their chunks are encoded in parallel, then stitched by document."""

    def encode(batches: Iterator[list[list]]) -> Iterable[dict]:
        for columns in batches:
            for doc, mixed, k, last, text in zip(*columns):
                found = byte_pairs(ranks).encode_chunk(text, None if last else chunk_chars)
                row = {id_col: doc, "text_hash": mixed, "chunk": k, "text": text[:chunk_chars]} | found
                yield {name: [value] for name, value in row.items()}

    fields = "text_hash long, chunk int, text string, ids binary, seam int, starts array<int>, skips array<int>"
    schema = result_schema(docs, "ids array<int>", id_col)
    arrow = to_arrow_schema(schema)

    def stitch(table: pa.Table) -> pa.Table:
        chunks = sorted(table.to_pylist(), key=lambda c: c["chunk"])
        copies = sum(c["chunk"] == 0 for c in chunks)  # a repeated row repeats its chunks
        ids = byte_pairs(ranks).stitch(chunks[::copies])
        return pa.table([[chunks[0][id_col]] * copies, _token_lists([ids] * copies)], schema=arrow)

    spread = _cut(docs, id_col, text_col, chunk_chars).repartition(id_col, "text_hash", "chunk")
    encoded = map_batches(spread, spread.columns, encode, result_schema(docs, fields, id_col))
    return encoded.groupBy(id_col, "text_hash").applyInArrow(stitch, schema)


def encode_documents(docs: DataFrame, ranks: bytes, chunk_chars: int = CHUNK_CHARS, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per row of docs: its id and ids, the tokens of the whole text.

    `ranks` is the content of a rank file.  Strings of special tokens are ordinary text.  Null
    text counts as empty, which has no tokens.  Repeated rows are each encoded, an empty table
    gives no rows, and other columns are not read.  Letters that are newer than the Unicode
    tables of one of the libraries used may be split differently than by the other."""

    def run(batches: Iterator[list[list]]) -> Iterable[dict]:
        for ids, texts in batches:
            yield {id_col: ids, "ids": _token_lists([byte_pairs(ranks).encode(t) if t else b"" for t in texts])}

    is_long = F.coalesce(F.octet_length(text_col) > chunk_chars, F.lit(False))
    short = map_batches(docs.where(~is_long), [id_col, text_col], run, result_schema(docs, "ids array<int>", id_col))
    return short.union(_encode_long(docs.where(is_long), ranks, id_col, text_col, chunk_chars))


def decode_documents(encoded: DataFrame, ranks: bytes, ids_col: str = "ids") -> DataFrame:
    """`encoded` with its token ids replaced by `decoded`, their bytes; null ids stay null.

    The bytes of a cut sequence of ids need not be valid UTF-8."""
    kept = [c for c in encoded.columns if c != ids_col]
    schema = StructType([encoded.schema[c] for c in kept] + [StructField("decoded", BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = byte_pairs(ranks).token_of.__getitem__
        for batch in batches:
            *others, lists = batch.columns
            ids, ends = lists.values.to_numpy(), lists.offsets.to_pylist()
            decoded = [b"".join(map(token, ids[a:b].tolist())) if full else None
                       for a, b, full in zip(ends, ends[1:], lists.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([*others, pa.array(decoded, pa.binary())], schema=arrow)

    return encoded.select(*kept, ids_col).mapInArrow(run, schema)
