"""Language identification with a string kernel.

Two texts are similar when they share character n-grams. The kernel is the
blended spectrum of lengths one to four over presence (each n-gram counts
once), normalised by the sizes of both sets. A set of landmark texts gives the
Nyström approximation of the kernel, and ridge regression on it learns one
score per language against the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.staging import sample_ids
from candlewick.llm.text_arrays import TextBlock, blocks, map_texts

LENGTHS = (1, 2, 3, 4)
BITS = 14  # n-grams are hashed to 2**BITS places
ROWS = 256  # texts in one matrix product
UNKNOWN = "und"
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)


def presence(block: TextBlock) -> np.ndarray:
    """One row per text with 1 at the place of every n-gram that it holds.

    All that is not a letter counts as one separator, so that numbers, marks
    and line breaks do not tell languages apart.
    """
    codes = block.codes
    letter = (codes >= 0xC0) | ((codes | 32) - 97 < 26)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the first separator after a word stays
    codes = np.where(letter, codes, 32).astype(np.uint32)[keep]
    row = np.repeat(np.arange(len(block), dtype=np.int64), np.diff(block.offsets))[keep]
    out = np.zeros((len(block), 1 << BITS), np.uint8)
    flat = out.reshape(-1)
    value = np.zeros(len(codes), np.uint32)
    for n, factor in zip(LENGTHS, _MULTIPLIERS, strict=True):
        m = len(codes) - n + 1
        if m <= 0:
            break
        value = (value[:m] ^ codes[n - 1:]) * np.uint32(factor)
        value ^= value >> np.uint32(15)
        place = (value * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BITS)
        same = row[:m] == row[n - 1:]
        flat[(row[:m] * (1 << BITS) + place)[same]] = 1
    return out


@dataclass
class LanguageModel:
    """Landmark n-gram sets and the weights of each language on their kernel."""

    languages: list[str]
    landmarks: np.ndarray  # landmarks x places
    weights: np.ndarray  # landmarks x languages
    sharpness: float = 8.0

    def kernel(self, sets: np.ndarray) -> np.ndarray:
        x = sets.astype(np.float32)
        size = np.sqrt(np.maximum(x.sum(1), 1))
        own = np.sqrt(np.maximum(self.landmarks.sum(1), 1))
        return (x @ self.landmarks.T) / size[:, None] / own[None, :]

    def predict(self, texts: Sequence[str | None]) -> dict[str, object]:
        """The best language of each text and its share of the softmax over all."""
        names, scores = [], []
        for block in blocks(texts, lower=True):
            sets = presence(block)
            for at in range(0, len(sets), ROWS):
                if not self.languages:
                    names += [UNKNOWN] * len(sets[at:at + ROWS])
                    scores += [0.0] * len(sets[at:at + ROWS])
                    continue
                margin = self.kernel(sets[at:at + ROWS]) @ self.weights * self.sharpness
                share = np.exp(margin - margin.max(1, keepdims=True))
                share /= share.sum(1, keepdims=True)
                best = share.argmax(1)
                names += [self.languages[i] for i in best]
                scores += share[np.arange(len(best)), best].tolist()
        for i, text in enumerate(texts):
            if not text or not any(map(str.isalpha, text)):
                names[i], scores[i] = UNKNOWN, 0.0
        return {"lang_pred": names, "score": scores}


def fit(texts: Sequence[str], languages: Sequence[str], landmarks_per_language: int = 32,
        ridge: float = 1e-3) -> LanguageModel:
    """Fit on texts of known language; the first ones of each are its landmarks."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((0, 1 << BITS), np.float32), np.zeros((0, 0), np.float32))
    sets = np.concatenate([presence(b) for b in blocks(texts, lower=True)])
    label = np.array([names.index(x) for x in languages])
    chosen = np.concatenate([np.flatnonzero(label == i)[:landmarks_per_language] for i in range(len(names))])
    model = LanguageModel(names, sets[chosen].astype(np.float32), np.zeros((len(chosen), len(names)), np.float32))
    k = np.concatenate([model.kernel(sets[i:i + ROWS]) for i in range(0, len(sets), ROWS)]).astype(np.float64)
    target = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    weight = 1 / np.bincount(label)[label][:, None]  # every language counts the same
    left = k.T @ (k * weight) + ridge * k[chosen] / len(chosen) + 1e-9 * np.eye(len(chosen))
    model.weights = np.linalg.solve(left, k.T @ (target * weight)).astype(np.float32)
    return model


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          per_language: int = 256) -> LanguageModel:
    """Fit on at most ``per_language`` whole texts of each language in ``docs``.

    Rows without text, language or id teach nothing. The sample is bounded by
    that parameter, so it is broadcast to find its texts in one scan.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    ids = sample_ids(known.select(id_col, lang_col), id_col, [lang_col], per_language).select(id_col)
    rows = (known.select(id_col, text_col, lang_col).join(F.broadcast(ids), id_col, "left_semi")
            .toPandas().sort_values([id_col, text_col]))
    rows = rows[np.array([any(map(str.isalpha, t)) for t in rows[text_col]], bool)]
    return fit(rows[text_col].tolist(), rows[lang_col].tolist())


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text",
             keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Predict the language of every whole text.

    Returns the columns ``keep``, then ``lang_pred`` and ``score`` (0 to 1). A
    text that is null or has no letter gets ``und`` and 0. Repeated rows each
    get their own result; an empty table gives an empty one; kept columns named
    like the new ones are replaced.
    """
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return map_texts(docs, text_col, fields, lambda: model.predict, keep)
