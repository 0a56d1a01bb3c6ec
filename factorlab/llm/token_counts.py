"""Count SentencePiece BPE tokens with a finite-state transducer compiled from the model.

Byte-pair encoding has a prefix property: the encoding of a prefix ends in one token,
and what comes before that token is the encoding of the shorter prefix.  Which token
ends the next prefix depends only on the last tokens at the few positions from which a
piece may still grow.  Those positions are the transducer's state.  Each transition
carries the change in the number of emitted tokens; states and transitions are compiled
when a text first needs them and kept for all later texts.

A document is read in chunks.  A chunk's state map is its head (characters before the
first point where the state is known whatever came before), the tokens between that
point and the last such point, and the characters after it.  Maps compose associatively,
so chunks are counted independently and joined by a scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame

from factorlab.llm.batches import map_batches, result_schema, worker_cache

SPACE = "▁"  # how the model writes a blank
CHUNK_CHARS = 1 << 16
#: Compiled states, and counted segments, that a worker keeps before it starts afresh.
MAX_STATES = 400_000
MAX_SEGMENTS = 600_000


class Transducer:
    """`count(text)` gives the tokens of a text without a leading blank being added."""

    def __init__(self, ranks: dict[str, int]):
        """ranks: merge priority by piece, lower first.  Characters outside it become one token a byte."""
        self.ranks = ranks
        self.growing = {p[:k] for p in ranks for k in range(1, len(p))}
        self._reset()

    def _reset(self) -> None:
        self.states: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.moves: dict[tuple[int, str], tuple[int, int]] = {}
        self.adjacent: dict[tuple, bool] = {}
        self.start = self._number((("", None, 0),))

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def merge(self, text: str) -> list[str]:
        """Byte-pair encoding by repeated merging: the best-ranked pair first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [self.ranks.get(a + b) for a, b in zip(parts, parts[1:])]
            best = min((r for r in pairs if r is not None), default=None)
            if best is None:
                break
            k = pairs.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _stands(self, before: str | None, token: str) -> bool:
        """Whether `token` stays whole right after the token `before`."""
        key = (before, token)
        if key not in self.adjacent:
            self.adjacent[key] = self.merge((before or "") + token) == ([before, token] if before else [token])
        return self.adjacent[key]

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        """The transition on `char`: next state, and by how much the token count changes."""
        if char not in self.ranks:
            move = (self.start, len(char.encode("utf-8", "replace")))
        else:
            # A state lists (suffix, the token before it, tokens up to there less those now).
            open_ends = self.states[state]
            token, gained = next((suffix + char, n + 1) for suffix, before, n in open_ends
                                 if suffix + char in self.ranks and self._stands(before, suffix + char))
            grown = [(suffix + char, before, n - gained) for suffix, before, n in open_ends if suffix + char in self.growing]
            move = (self._number((*grown, ("", token, 0))), gained)
        self.moves[state, char] = move
        return move

    def count(self, text: str) -> int:
        if len(self.states) > MAX_STATES:
            self._reset()
        state, total, moves = self.start, 0, self.moves
        for char in text:
            state, gained = moves.get((state, char)) or self._compile(state, char)
            total += gained
        return total


class SegmentCounts(dict):
    """Tokens by segment, counted when first asked for."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, segment: str) -> int:
        if len(self) > MAX_SEGMENTS:
            self.clear()
        self[segment] = n = self.transducer.count(segment)
        return n


class TokenCounter:
    """Counts the tokens the SentencePiece library gives for a BPE model with byte fallback."""

    #: The state is the start state before a blank that follows another character (no piece
    #: holds a blank there), and around a line end (never part of a piece).
    SEGMENTS = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")

    def __init__(self, ranks: dict[str, int]):
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in ranks):
            raise ValueError("the model has pieces that reach across words or lines")
        self.counts = SegmentCounts(Transducer(ranks))

    def state_map(self, chunk: str) -> tuple[str, int | None, str]:
        """(head, tokens between, tail) of a chunk; None between: the chunk has no known point."""
        segments = self.SEGMENTS.findall(chunk)
        if len(segments) < 2:
            return chunk, None, ""
        return segments[0], sum(map(self.counts.__getitem__, segments[1:-1])), segments[-1]

    def compose(self, a: tuple, b: tuple) -> tuple:
        """The state map of two adjacent chunks."""
        if a[1] is None and b[1] is None:
            return self.state_map(a[0] + b[0])
        if a[1] is None:
            whole = self.SEGMENTS.findall(a[0] + b[0])
            return whole[0], sum(map(self.counts.__getitem__, whole[1:])) + b[1], b[2]
        whole = self.SEGMENTS.findall(a[2] + b[0])
        if b[1] is None:
            return a[0], a[1] + sum(map(self.counts.__getitem__, whole[:-1])), whole[-1]
        return a[0], a[1] + sum(map(self.counts.__getitem__, whole)) + b[1], b[2]

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        """Tokens of a whole text; none for the empty text."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        if len(text) <= chunk_chars:
            return sum(map(self.counts.__getitem__, self.SEGMENTS.findall(text)))
        maps = (self.state_map(text[k:k + chunk_chars]) for k in range(0, len(text), chunk_chars))
        head, between, tail = reduce(self.compose, maps)
        return self.counts[head] + (between or 0) + (self.counts[tail] if tail else 0)


@worker_cache
def token_counter(model: bytes) -> TokenCounter:
    """The counter for a serialised SentencePiece BPE model, compiled once for each Python worker."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = (i for i in range(pieces.get_piece_size())
             if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i)))
    return TokenCounter({pieces.id_to_piece(i): -pieces.get_score(i) for i in plain})


def count_tokens(docs: DataFrame, model: bytes, max_tokens: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: its id, n_bytes (UTF-8), n_tokens and over_limit.

    `model` is the content of a SentencePiece BPE model file.  Null text counts as empty:
    no bytes, no tokens.  Other columns are not read.  Repeated rows are each counted."""

    def run(batches: Iterator[list[list]]) -> Iterable[dict]:
        counter = token_counter(model)
        for ids, texts in batches:
            counts = [counter.count(t) if t else 0 for t in texts]
            yield {id_col: ids, "n_bytes": [len(t.encode()) if t else 0 for t in texts], "n_tokens": counts,
                   "over_limit": [n > max_tokens for n in counts]}

    return map_batches(docs, [id_col, text_col], run, result_schema(docs, "n_bytes long, n_tokens long, over_limit boolean", id_col))
