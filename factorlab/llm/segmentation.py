"""N-best SentencePiece segmentation, and decoding.

A text's pieces form a lattice whose paths are its segmentations, scored by the sum of
the pieces' scores.  No piece reaches across the start of a word or a line end, so the
lattice is a chain of small ones.  A forward Viterbi pass gives the best score up to each
position (and the runner-up's at the end); those scores are exact heuristics for a
backward A* search, which therefore yields a segment's paths in order of score.  The
document's n best paths differ from its best only in the n - 1 segments with the closest
runner-up, so only those are searched.

Most of the time goes into words not met before.  Those of a block of documents take the
forward pass together, by length; rare lengths take it one by one, with the same result.
"""

from __future__ import annotations

import gc
import re
import zlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush, nsmallest
from itertools import count, islice
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorlab.llm.batches import map_batches, result_schema, worker_cache
from factorlab.llm.piece_columns import MAX_CHARS, MIN_SEGMENTS, PieceColumns

SPACE = "▁"
#: Segments of a text with plain blanks, which take less memory than the model's.
SEGMENTS = re.compile(" +[^ \n]*|[^ \n]+|\n")
#: Segments a worker keeps, how many of the first ones stay when these are full (frequent words come early),
#: and segments of which it keeps the n best paths.
MAX_SEGMENTS = 700_000
LASTING_SEGMENTS = 450_000
MAX_SEARCHED = 50_000
#: Characters of texts whose segments are looked up together.
MAX_BLOCK_CHARS = 4_000_000
#: How far below the worst piece a character without one scores.
UNKNOWN_PENALTY = 10.0
#: Models give pieces that encoding should avoid a score of about -1e9.
NEVER = -1e8


def split_segments(text: str) -> list[str]:
    """SEGMENTS of a text; without runs of blanks plain splitting finds them faster, with empty ones between."""
    if "  " in text or "\0" in text:
        return SEGMENTS.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


class PieceLattice(dict):
    """Best path by segment: (score, loss of the runner-up, ids as 4-byte little-endian integers)."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: dict[int, int], plain: list[int]):
        """pieces, scores: by id.  byte_ids: the piece of each byte value.  plain: ids that match text."""
        super().__init__()
        self.byte_ids = byte_ids
        text_of = [p.replace(SPACE, " ").encode("utf-8") for p in pieces]
        self.searched: dict[tuple[str, int], list[tuple[float, bytes]]] = {}
        for value, i in byte_ids.items():
            text_of[i] = bytes([value])
        self.text_of = pa.array(text_of, pa.large_binary())
        self.unknown = min((scores[i] for i in plain if scores[i] > NEVER), default=0.0) - UNKNOWN_PENALTY
        #: Pieces as a tree of characters; the key "" holds a piece's (score, ids).
        self.tree: dict = {}
        for i in plain:
            node = self.tree
            for char in pieces[i]:
                node = node.setdefault(char, {})
            node[""] = (scores[i], i.to_bytes(4, "little"))
        self.piece = {pieces[i]: (scores[i], i.to_bytes(4, "little")) for i in plain}
        self.longest = max(map(len, self.piece), default=1)
        self.columns = PieceColumns({pieces[i]: (scores[i], i) for i in plain})
        #: Neighbouring characters within pieces; between any others a segment can be cut.
        self.joined = {piece[k:k + 2] for piece in self.piece for k in range(len(piece) - 1)}

    def edges(self, text: str, at: int) -> list[tuple[int, float, bytes]]:
        """(end, score, ids) of each piece starting at `at`; a character without one becomes its bytes."""
        found, node = [], self.tree
        for end in range(at, len(text)):
            node = node.get(text[end])
            if node is None:
                break
            if "" in node:
                found.append((end + 1, *node[""]))
        if not found or found[0][0] > at + 1:
            ids = b"".join(self.byte_ids[b].to_bytes(4, "little") for b in text[at].encode("utf-8", "replace"))
            found.append((at + 1, self.unknown, ids))
        return found

    def arriving(self, text: str, end: int) -> Iterator[tuple[int, float, bytes]]:
        """(start, score, ids) of each piece ending at `end`, as `edges` gives them from their start."""
        for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
            found = self.piece.get(text[start:end])
            if found:
                yield start, *found
            elif start == end - 1:
                yield start, *self.edges(text, start)[-1][1:]

    def forward(self, text: str) -> tuple[list[float], float, list[tuple[int, bytes]]]:
        """Best score to each position, the runner-up's score at the end, and the last edge of each best path."""
        size, tree = len(text), self.tree
        best, second, last = [-inf] * (size + 1), [-inf] * (size + 1), [None] * (size + 1)
        best[0] = 0.0
        for at in range(size):
            first, other, node = best[at], second[at], tree.get(text[at])
            edges = ()
            if node is None or "" not in node:
                edges, node = self.edges(text, at), None
            end = at
            while node is not None:  # the common case, without building a list of edges
                end += 1
                if "" in node:
                    score, ids = node[""]
                    total = first + score
                    if total > best[end]:
                        behind = other + score
                        second[end] = behind if behind > best[end] else best[end]
                        best[end], last[end] = total, (at, ids)
                    elif total > second[end]:
                        second[end] = total
                node = node.get(text[end]) if end < size else None
            for end, score, ids in edges:
                second[end] = max(second[end], min(best[end], first + score), other + score)
                if first + score > best[end]:
                    best[end], last[end] = first + score, (at, ids)
        return best, second[-1], last

    def make_room(self) -> None:
        if len(self) > MAX_SEGMENTS:
            for late in list(islice(self, LASTING_SEGMENTS, None)):
                del self[late]

    def best_of_each(self, segments: list[str]) -> list[tuple[float, float, bytes]]:
        """The best path of each of distinct segments; new ones are searched many of one length at a time."""
        self.make_room()
        found = list(map(self.get, segments))
        by_length: dict[int, list[int]] = {}
        for i, known in enumerate(found):
            if known is None:
                by_length.setdefault(len(segments[i]), []).append(i)
        for size, new in by_length.items():
            step = MAX_CHARS // max(size, 1)
            if size and min(step, len(new)) >= MIN_SEGMENTS:
                for k in range(0, len(new), step):
                    some = new[k:k + step]
                    columns, *paths = self.columns.best_paths([segments[i].replace(" ", SPACE) for i in some])
                    for column, path in zip(columns, zip(*paths)):
                        found[some[column]] = self[segments[some[column]]] = path
        return [known or self[segment] for known, segment in zip(found, segments)]

    def __missing__(self, segment: str) -> tuple[float, float, bytes]:
        self.make_room()
        text = segment.replace(" ", SPACE)
        word = self.get(segment[:-1]) if text[-2:] not in self.joined else None
        if word:  # a known word and a mark after it
            _, score, ids = self.edges(text, len(text) - 1)[0]
            found = (word[0] + score, word[1], word[2] + ids)
        else:
            best, second, last = self.forward(text)
            path, at = [], len(text)
            while at:
                at, ids = last[at]
                path.append(ids)
            found = (best[-1], best[-1] - second, b"".join(reversed(path)))
        self[segment] = found
        return found

    def search(self, text: str, n: int) -> list[tuple[float, bytes]]:
        """The n best paths of one segment as (loss against the best, ids), by backward A*.

        The bounds are exact, so each open end leads to a path of its own with that loss, and
        only as many ends stay open as paths are missing.  An end links to the piece after it."""
        best, _, _ = self.forward(text)
        order, found = count(), []
        heap = [(-best[-1], next(order), len(text), 0.0, None)]
        while heap and len(found) < n:
            bound, _, at, behind, link = heappop(heap)
            if at == 0:
                path = []
                while link:
                    ids, link = link
                    path.append(ids)
                found.append((bound + best[-1], b"".join(path)))
                continue
            for start, score, ids in self.arriving(text, at):
                heappush(heap, (-(best[start] + behind + score), next(order), start, behind + score, (ids, link)))
            if len(heap) > n - len(found):
                heap = nsmallest(n - len(found), heap)
        return found

    def options(self, segment: str, n: int) -> list[tuple[float, bytes]]:
        """`search` for a segment with plain blanks; the closest runners-up are often the same words."""
        found = self.searched.get((segment, n))
        if found is None:
            found = self.search(segment.replace(" ", SPACE), n)
            if len(segment) <= 100:
                if len(self.searched) >= MAX_SEARCHED:
                    self.searched.clear()
                self.searched[segment, n] = found
        return found

    def n_best(self, text: str, n: int) -> list[tuple[float, bytes]]:
        """The n best segmentations of a whole text as (score, ids), best first."""
        return next(self.n_best_of_each([text], n))

    def n_best_of_each(self, texts: list[str], n: int) -> Iterator[list[tuple[float, bytes]]]:
        """`n_best` of each text; a segment that occurs in many places is looked up once."""
        if len(texts) > 1 and sum(map(len, texts)) > MAX_BLOCK_CHARS:
            half = len(texts) // 2
            yield from self.n_best_of_each(texts[:half], n)
            yield from self.n_best_of_each(texts[half:], n)
            return
        parts = [pa.array(split_segments(" " + text.replace(SPACE, " ")) if text else [], pa.large_string()) for text in texts]
        coded = pa.concat_arrays(parts).dictionary_encode()
        segments = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # to_pylist takes ten times as long
        codes = coded.indices.to_numpy()
        best_scores, runner_up_losses, best_paths = zip(*self.best_of_each(segments)) if segments else ((), (), ())
        scores, losses, paths = np.array(best_scores), np.array(runner_up_losses), pa.array(best_paths, pa.large_binary())
        stop = 0
        for part in parts:
            start, stop = stop, stop + len(part)
            if start == stop:
                yield [(0.0, b"")]
                continue
            here = codes[start:stop]
            best = paths.take(pa.array(here))
            ends, ids = np.frombuffer(best.buffers()[1], "<i8"), best.buffers()[2].to_pybytes()
            total, left = float(scores[here].sum()), losses[here]
            combined: list[tuple[float, dict]] = [(0.0, {})]
            for _ in range(min(n - 1, len(here))):
                at = int(left.argmin())
                if left[at] < inf:
                    left[at] = inf
                    options = self.options(segments[here[at]], n)
                    combined = nsmallest(n, ((a + b, chosen | {at: path}) for a, chosen in combined for b, path in options),
                                         key=lambda x: x[0])
            out = []
            for loss, chosen in combined:
                joined, done = [], 0
                for at in sorted(chosen):
                    joined += ids[done:ends[at]], chosen[at]
                    done = ends[at + 1]
                out.append((total - loss, b"".join([*joined, ids[done:ends[len(here)]]])))
            yield out

    def decode(self, ids: bytes) -> str:
        """The text of a segmentation, without the blank that encoding adds in front."""
        pieces = self.text_of.take(pa.array(np.frombuffer(ids, "<u4")))
        raw = pieces.buffers()[2]  # Arrow keeps the pieces' bytes one after the other
        return str(raw, "utf-8", "replace").replace(SPACE, " ")[1:] if raw else ""


@worker_cache
def piece_lattice(model: bytes) -> PieceLattice:
    """The lattice of a serialised SentencePiece model with byte pieces, built once for each Python worker."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    every = range(sp.get_piece_size())
    pieces = [sp.id_to_piece(i) for i in every]
    byte_ids = {int(pieces[i][1:-1], 16): i for i in every if sp.is_byte(i)}
    plain = [i for i in every if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
    return PieceLattice(pieces, [sp.get_score(i) for i in every], byte_ids, plain)


def segment_documents(docs: DataFrame, model: bytes, n: int = 3,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document and segmentation, best first: its id, rank (from 1), score,
    n_pieces, ids_crc32, round_trip (the ids decode to the text) and ids.

    The best segmentation has the highest sum of piece scores.  For a model trained by merging
    pairs that need not be the library's encoding, which merges the best pair again and again.
    Null text counts as empty, which has one segmentation without pieces.  A text with fewer
    than n segmentations has as many rows as it has; equal scores are all listed."""

    def run(batches: Iterator[list[list]]) -> Iterable[dict]:
        gc.disable()  # the segments kept hold no cycles, and looking through them again and again is slow
        lattice = piece_lattice(model)
        for all_ids, all_texts in batches:
            for k in range(0, len(all_ids), 500):
                texts = [text or "" for text in all_texts[k:k + 500]]
                rows = [(doc, rank, score, len(ids) // 4, zlib.crc32(ids), lattice.decode(ids) == text, ids)
                        for doc, text, found in zip(all_ids[k:k + 500], texts, lattice.n_best_of_each(texts, n))
                        for rank, (score, ids) in enumerate(found, 1)]
                *columns, paths = map(list, zip(*rows))
                table = dict(zip((id_col, "rank", "score", "n_pieces", "ids_crc32", "round_trip"), columns))
                ends = np.cumsum([0, *table["n_pieces"]], dtype="int32")
                yield table | {"ids": pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(paths), "<i4"))}

    columns = "rank int, score double, n_pieces long, ids_crc32 long, round_trip boolean, ids array<int>"
    return map_batches(docs, [id_col, text_col], run, result_schema(docs, columns, id_col))
