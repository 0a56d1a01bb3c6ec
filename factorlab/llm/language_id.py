"""Language identification with a string kernel.

Two texts are as similar as the character n-grams (n = 1 to 3) present in both, each
length weighing the same.  A few texts of each language serve as landmarks (the Nyström
approximation); one-versus-rest kernel ridge regression on the similarities to them
gives a score for each language.  Presence vectors are hashed to a fixed width, so a
block of documents is scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorlab.llm.batches import map_batches, result_schema, start_operator
from factorlab.llm.samples import labelled_sample

GRAM_SIZES = (1, 2, 3)
HASH_BITS = 12
#: Documents of each language that are learned from, and how many of them are landmarks.
SAMPLE_PER_LANGUAGE = 300
LANDMARKS_PER_LANGUAGE = 32
RIDGE = 0.1
UNDETERMINED = "und"
BLOCK_ROWS = 256


def presence(texts: list[str]) -> np.ndarray:
    """One row for each text: its n-grams, by hash, scaled to length 1 within each n."""
    width = 1 << HASH_BITS
    rows = np.zeros((len(texts), len(GRAM_SIZES), width), dtype=np.float32)
    for row, text in zip(rows, texts):
        chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        mixed = np.zeros(len(chars), dtype=np.uint32)
        for k, size in enumerate(GRAM_SIZES):
            if len(chars) < size:
                break
            mixed = (mixed[:len(chars) - size + 1] + chars[size - 1:]) * np.uint32(2654435761)
            mixed ^= mixed >> np.uint32(15)
            row[k, mixed & np.uint32(width - 1)] = 1.0
    rows /= np.sqrt(np.maximum(rows.sum(axis=2, keepdims=True), 1.0))
    return rows.reshape(len(texts), -1)


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """One-versus-rest scores by text and language: about 1 for the language, 0 for others."""
        return presence(texts) @ self.landmarks.T / len(GRAM_SIZES) @ self.weights

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language and a score from 0 to 1; undetermined (score 0) without a letter."""
        names, sure = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        usable = [i for i, t in enumerate(texts) if t and self.languages and any(map(str.isalpha, t))]
        for k in range(0, len(usable), BLOCK_ROWS):
            block = usable[k:k + BLOCK_ROWS]
            scores = self.scores([texts[i] for i in block])
            for i, best, score in zip(block, scores.argmax(axis=1), scores.max(axis=1).clip(0, 1)):
                names[i], sure[i] = self.languages[best], float(score)
        return names, sure


def fit(texts: list[str], labels: list[str]) -> LanguageModel:
    """Kernel ridge regression on the landmarks: the first texts of each language."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)))
    grams, labels = presence(texts), np.array(labels)
    chosen = np.concatenate([np.flatnonzero(labels == x)[:LANDMARKS_PER_LANGUAGE] for x in languages])
    landmarks = grams[chosen]
    kernel = (grams @ landmarks.T / len(GRAM_SIZES)).astype(np.float64)
    target = (labels[:, None] == np.array(languages)[None, :]).astype(np.float64)
    weigh = 1 / (target.sum(axis=0)[target.argmax(axis=1)])[:, None]  # each language counts the same
    among = kernel[chosen]
    system = kernel.T @ (weigh * kernel) + RIDGE * (among + 1e-6 * np.eye(len(chosen))) / len(texts)
    return LanguageModel(languages, landmarks, np.linalg.lstsq(system, kernel.T @ (weigh * target), rcond=None)[0].astype(np.float32))


def learn_languages(docs: DataFrame, label_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE,
                    id_col: str = "doc_id", text_col: str = "text") -> LanguageModel:
    """Fit on up to per_language documents of each label; rows without text or label are not used."""
    rows = labelled_sample(docs, docs, label_col, per_language, id_col=id_col, text_col=text_col)
    return fit([t for t, _ in rows], [label for _, label in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: its id, lang_pred and score.

    Whole texts are read; null text and text without a letter give `und` with score 0."""

    def run(batches: Iterator[list[list]]) -> Iterable[dict]:
        for ids, texts in batches:
            names, scores = model.predict(texts)
            yield {id_col: ids, "lang_pred": names, "score": scores}

    return map_batches(docs, [id_col, text_col], run, result_schema(docs, "lang_pred string, score double", id_col))


def keep_known_languages(docs: DataFrame, model: LanguageModel, min_score: float, text_col: str = "text") -> DataFrame:
    """The rows of docs, all columns as they are, whose language is found with at least min_score.

    They are filtered where they are read.  A model that has met no language can't tell any:
    then only texts without a letter are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_operator(__name__)
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            if model.languages:
                kept = [name != UNDETERMINED and score >= min_score for name, score in zip(*model.predict(texts))]
            else:
                kept = [bool(t) and any(map(str.isalpha, t)) for t in texts]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
