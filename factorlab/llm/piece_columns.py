"""Viterbi pass over many segments of one length at a time, a column of characters after the other."""

from __future__ import annotations

import numpy as np

#: Multiplier that spreads keys over a table, and the bits of a table's size.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
TABLE_BITS = 18
#: Characters of segments in work at a time, and fewer segments than which a column doesn't pay.
MAX_CHARS = 50_000
MIN_SEGMENTS = 24


class PieceColumns:
    """Best paths through the pieces of a model, for many segments at once."""

    def __init__(self, pieces: dict[str, tuple[float, int]]):
        """pieces: (score, id) by text."""
        nodes = {"": 0}
        keys = []
        for piece in pieces:
            for size in range(1, len(piece) + 1):
                if piece[:size] not in nodes:
                    keys.append(nodes[piece[:size - 1]] << 21 | ord(piece[size - 1]))
                    nodes[piece[:size]] = len(nodes)
        #: Characters up to each node of the tree, and score and id of the piece that it ends, if it ends one.
        self.depth = np.array([*map(len, nodes)], "int32")
        self.score = np.full(len(nodes), -np.inf)
        self.id = np.zeros(len(nodes), "<i4")
        for piece, found in pieces.items():
            if piece:
                self.score[nodes[piece]], self.id[nodes[piece]] = found
        self.longest = max(map(len, pieces), default=0)
        #: Tables from a node and a character to the next node; keys that share a place go to a further table.
        self.tables = []
        left, nodes_left = np.array(keys, "uint64"), np.arange(1, len(nodes), dtype="int32")
        while len(left):
            places, first = np.unique(self.place(left), return_index=True)
            table = np.zeros(1 << TABLE_BITS, "uint64"), np.zeros(1 << TABLE_BITS, "int32")
            table[0][places], table[1][places] = left[first], nodes_left[first]
            self.tables.append(table)
            left, nodes_left = np.delete(left, first), np.delete(nodes_left, first)

    @staticmethod
    def place(keys: np.ndarray) -> np.ndarray:
        return (keys * SPREAD >> np.uint64(64 - TABLE_BITS)).astype("int64")

    def following(self, nodes: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The node after each node and character, 0 where no piece goes on like that."""
        keys = nodes.astype("uint64") << np.uint64(21) | chars
        found = np.zeros(len(keys), "int32")
        for table, after in self.tables:
            place = self.place(keys)
            found += np.where(table[place] == keys, after[place], 0)
        return found

    def pieces_from(self, chars: np.ndarray) -> np.ndarray:
        """[k, row, column]: the node of the k + 1 characters from there on, going down; 0 if no piece starts so."""
        size, width = chars.shape
        flat = chars.ravel()
        found = np.zeros((min(size, self.longest), size * width), "int32")
        at, node = np.arange(size * width), np.zeros(size * width, "int32")
        for k, row in enumerate(found):
            inside = at < (size - k) * width
            at, node = at[inside], node[inside]
            node = self.following(node, flat[at + k * width])
            at, node = at[node > 0], node[node > 0]
            row[at] = node
        return found.reshape(-1, size, width)

    def best_paths(self, segments: list[str]) -> tuple[list[int], list[float], list[float], list[bytes]]:
        """For segments of one length: which have a piece for each of their characters, and of these the
        best score, the loss of the runner-up, and the best path's ids as 4-byte little-endian integers."""
        size = len(segments[0])
        chars = np.frombuffer("".join(segments).encode("utf-32-le"), "<u4").reshape(-1, size).T.astype("uint64")
        nodes = self.pieces_from(chars)
        known = np.flatnonzero((self.score[nodes[0]] > -np.inf).all(axis=0))
        nodes = nodes[:, :, known]
        best, second = np.full((2, size + 1, len(known)), -np.inf)
        best[0] = 0.0
        last = np.zeros((size + 1, len(known)), "int32")
        for end in range(1, size + 1):
            for k in range(min(end, len(nodes)), 0, -1):  # of equal paths the one with the longest last piece stays
                node = nodes[k - 1, end - k]
                if not node.any():
                    continue
                score = self.score[node]
                total = best[end - k] + score
                behind = np.maximum(second[end - k] + score, np.minimum(total, best[end]))
                np.maximum(second[end], behind, out=second[end])
                np.copyto(last[end], node, where=total > best[end])
                np.maximum(best[end], total, out=best[end])
        ids, columns = np.zeros((len(known), size), "<i4"), np.arange(len(known))
        at, starts = np.full(len(known), size), np.full(len(known), size)
        for place in range(size - 1, -1, -1):
            node = last[at, columns]
            ids[:, place] = self.id[node]
            starts -= at > 0
            at -= self.depth[node]
            if not at.any():
                break
        raw, ends = ids.tobytes(), range(4 * size, 4 * ids.size + 1, 4 * size)
        paths = [raw[end - 4 * (size - start):end] for start, end in zip(starts.tolist(), ends)]
        return known.tolist(), best[size].tolist(), (best[size] - second[size]).tolist(), paths
