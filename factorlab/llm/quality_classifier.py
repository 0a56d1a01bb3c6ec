"""Document quality from a small convolutional network over bytes, in NumPy.

A text's UTF-8 bytes are cut into overlapping chunks that cover it from end to end.
Learned filters slide over each chunk and keep their strongest response; the mean and the
maximum of the chunks' responses are combined into one probability.  The mean tells how
varied a text is (a chunk that repeats itself excites few filters), the maximum what
occurs in it at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from factorlab.llm.batches import map_batches, result_schema
from factorlab.llm.samples import labelled_sample

CHUNK = 256  # bytes
KERNEL = 8  # bytes a filter sees
STRIDE = 2
FILTERS = 32
EMBEDDING = 6
#: Labelled documents of each class that are learned from.
SAMPLE_PER_LABEL = 800
EPOCHS = 10
BLOCK_CHUNKS = 512


def chunks_of(text: str) -> np.ndarray:
    """The text's bytes as rows of CHUNK bytes.  Windows at every STRIDE lie whole in some row;
    the last row ends with the text.  A text shorter than a row is padded with zeros."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    if len(raw) <= CHUNK:
        return np.pad(raw, (0, CHUNK - len(raw)))[None, :]
    step = CHUNK - KERNEL + STRIDE
    starts = np.append(np.arange(0, len(raw) - CHUNK, step), len(raw) - CHUNK)
    return sliding_window_view(raw, CHUNK)[starts]


@dataclass
class ByteNetwork:
    """embedding: 256 bytes by EMBEDDING; filters: KERNEL * EMBEDDING by FILTERS; combine: mean, then maximum."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    combine: np.ndarray
    offset: np.ndarray

    @staticmethod
    def start(seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        return ByteNetwork(draw(256, EMBEDDING, scale=0.5), draw(KERNEL * EMBEDDING, FILTERS, scale=0.2),
                           np.zeros(FILTERS, np.float32), draw(2 * FILTERS, scale=0.1), np.zeros(1, np.float32))

    def responses(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each chunk, and the window where it is."""
        tops, places = [], []
        for k in range(0, len(chunks), BLOCK_CHUNKS):
            seen = self.embedding[chunks[k:k + BLOCK_CHUNKS]]
            windows = sliding_window_view(seen.reshape(len(seen), -1), KERNEL * EMBEDDING, axis=1)[:, ::STRIDE * EMBEDDING]
            out = (np.ascontiguousarray(windows).reshape(-1, KERNEL * EMBEDDING) @ self.filters).reshape(len(seen), -1, FILTERS)
            places.append(out.argmax(axis=1))
            tops.append(np.take_along_axis(out, places[-1][:, None], axis=1)[:, 0])
        return np.maximum(np.concatenate(tops) + self.bias, 0), np.concatenate(places)

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """The probability of label 1 for each text."""
        parts = [chunks_of(t) for t in texts]
        top, _ = self.responses(np.concatenate(parts))
        logits = self._pool(top, [len(p) for p in parts]) @ self.combine + self.offset
        return 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -60, 60)))

    @staticmethod
    def _pool(top: np.ndarray, counts: list[int]) -> np.ndarray:
        starts = np.cumsum([0, *counts[:-1]])
        mean = np.add.reduceat(top, starts) / np.array(counts, np.float32)[:, None]
        return np.concatenate([mean, np.maximum.reduceat(top, starts)], axis=1)

    def gradients(self, parts: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss, in the order of the fields."""
        chunks, counts = np.concatenate(parts), [len(p) for p in parts]
        top, place = self.responses(chunks)
        pooled = self._pool(top, counts)
        error = (1 / (1 + np.exp(-np.clip(pooled @ self.combine + self.offset, -60, 60))) - labels) / len(labels)
        doc = np.repeat(np.arange(len(counts)), counts)
        strongest = top == pooled[doc, FILTERS:]
        size = np.array(counts, np.float32)[doc, None]
        back = error[doc, None] * (self.combine[:FILTERS] / size + self.combine[FILTERS:] * strongest) * (top > 0)
        at = place[:, :, None] * STRIDE + np.arange(KERNEL)
        seen = chunks[np.arange(len(chunks))[:, None, None], at]  # chunk, filter, byte
        to_filters = np.einsum("cf,cfx->xf", back, self.embedding[seen].reshape(*back.shape, -1))
        to_bytes = back[:, :, None, None] * self.filters.T.reshape(FILTERS, KERNEL, EMBEDDING)
        to_embedding = np.stack([np.bincount(seen.ravel(), to_bytes[..., e].ravel(), 256) for e in range(EMBEDDING)], axis=1)
        return [to_embedding, to_filters, back.sum(axis=0), pooled.T @ error, error.sum(keepdims=True)]


def fit(texts: list[str], labels: list[int], epochs: int = EPOCHS, seed: int = 7) -> ByteNetwork:
    """Train with Adam on whole texts, 32 at a time.  Without texts the network is left untrained."""
    network, rng = ByteNetwork.start(seed), np.random.default_rng(seed)
    parts, labels = [chunks_of(t) for t in texts], np.array(labels, np.float32)
    fields = [network.embedding, network.filters, network.bias, network.combine, network.offset]
    means, squares = [np.zeros_like(f) for f in fields], [np.zeros_like(f) for f in fields]
    steps, step = epochs * -(-len(texts) // 32), 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for k in range(0, len(order), 32):
            step += 1
            rate = 0.01 * (1 - step / (steps + 1))
            found = network.gradients([parts[i] for i in order[k:k + 32]], labels[order[k:k + 32]])
            for field, mean, square, g in zip(fields, means, squares, found):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                field -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def learn_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", per_label: int = SAMPLE_PER_LABEL,
                  id_col: str = "doc_id", text_col: str = "text") -> ByteNetwork:
    """Fit on up to per_label documents of each label (0 or 1) that `labels` gives by id; documents
    without text or label are not used."""
    rows = labelled_sample(docs, labels, label_col, per_label, id_col=id_col, text_col=text_col)
    return fit([t for t, _ in rows], [label for _, label in rows])


def score_quality(docs: DataFrame, network: ByteNetwork, threshold: float = 0.3,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: its id, score (probability of label 1) and predicted (1 from the threshold on).

    Whole texts are read; null text is scored as the empty text."""

    def run(batches: Iterator[list[list]]) -> Iterable[dict]:
        for ids, texts in batches:
            scores = [float(p) for k in range(0, len(ids), 100)
                      for p in network.probabilities([t or "" for t in texts[k:k + 100]])]
            yield {id_col: ids, "score": scores, "predicted": [int(s >= threshold) for s in scores]}

    return map_batches(docs, [id_col, text_col], run, result_schema(docs, "score double, predicted int", id_col))
