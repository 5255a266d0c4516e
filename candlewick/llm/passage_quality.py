"""Document quality from its passages, by attention-based multiple-instance learning.

A document is a bag of passages of 64 words and only the whole bag has a label.
Every passage is encoded from the shapes of its characters and the words that
it repeats; gated attention learns which passages decide, and a logistic layer
scores their weighted mean. Training runs in NumPy on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.calibration import CUT, best_threshold, scores
from candlewick.llm.staging import sample_ids
from candlewick.llm.text_arrays import TextBlock, blocks, map_texts, mix, mix_within, runs

WORDS = 64  # words in a passage
HIDDEN = 16
#: Character classes: other, space, small letter, capital, digit, sentence mark, exclamation, symbol.
CLASSES = 8
FEATURES = CLASSES * CLASSES + 4


def _class_table() -> np.ndarray:
    table = np.zeros(0xC1, np.uint8)
    for kind, chars in enumerate((" \t\n\v\f\r", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "0123456789", ".,;:'\"()-?", "!", "#*$%&|<>@=+/\\_~^{}[]"), 1):
        table[[ord(c) for c in chars]] = kind
    table[0xC0] = 2  # letters beyond ASCII
    return table


_CLASS = _class_table()


def passages(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and where each text's passages start.

    A text without words has one passage of zeros.
    """
    starts, ends = runs(~block.is_space())
    owner = block.text_of(starts)
    first = np.searchsorted(owner, np.arange(len(block) + 1))
    counts = np.maximum(-(-np.diff(first) // WORDS), 1)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    out = np.zeros((bounds[-1], FEATURES), np.float32)
    if not len(starts):
        return out, bounds
    at = bounds[owner] + (np.arange(len(owner)) - first[owner]) // WORDS
    lengths = np.diff(np.append(starts, len(block.codes)))
    kinds = _CLASS[np.minimum(block.codes[starts[0]:], 0xC0)]
    pairs = kinds.astype(np.int64)
    pairs[:-1] = pairs[:-1] * CLASSES + kinds[1:]
    pairs[-1] = pairs[-1] * CLASSES + 1
    n_pairs = CLASSES * CLASSES
    found = np.bincount(np.repeat(at, lengths) * n_pairs + pairs, minlength=len(out) * n_pairs)
    found = found.reshape(len(out), n_pairs)
    out[:, :n_pairs] = np.sqrt(found / np.maximum(found.sum(1, keepdims=True), 1))
    words = np.bincount(at, minlength=len(out))
    many = np.maximum(words, 1)
    # Words in three-word windows that the text holds elsewhere too, and repeated words in a passage.
    word = block.hashes(starts, ends)
    window = word.copy()
    window[:-2] += mix(word[1:-1] + np.uint64(1)) + mix(word[2:] + np.uint64(2))
    for column, key in ((0, mix_within(window, owner)), (1, mix_within(word, at))):
        order = np.argsort(key, kind="stable")
        again = np.zeros(len(key), bool)
        again[order[1:]] = key[order][1:] == key[order][:-1]
        out[:, n_pairs + column] = np.bincount(at[again], minlength=len(out)) / many
    out[:, n_pairs + 2] = np.bincount(at, weights=ends - starts, minlength=len(out)) / many / 10
    out[:, n_pairs + 3] = words / WORDS
    return out, bounds


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]
    threshold: float = 0.0

    def forward(self, x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = (x - self.centre) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        tanh, gate = np.tanh(h @ w["attend"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        energy = (tanh * gate) @ w["pick"]
        bag = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        part = np.exp(energy - np.maximum.reduceat(energy, bounds[:-1])[bag])
        attention = part / np.add.reduceat(part, bounds[:-1])[bag]
        mean = np.add.reduceat(attention[:, None] * h, bounds[:-1])
        return {"x": x, "h": h, "tanh": tanh, "gate": gate, "bag": bag, "attention": attention, "mean": mean,
                "odds": mean @ w["judge"] + w["bias"][0]}

    def gradient(self, f: dict[str, np.ndarray], error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the loss whose derivative by each document's log-odds is ``error``."""
        w, bag, a = self.weights, f["bag"], f["attention"][:, None]
        d_mean = error[:, None] * w["judge"]
        d_energy = f["attention"] * ((f["h"] - f["mean"][bag]) * d_mean[bag]).sum(1)
        d_tanh = d_energy[:, None] * w["pick"] * f["gate"] * (1 - f["tanh"] ** 2)
        d_gate = d_energy[:, None] * w["pick"] * f["tanh"] * f["gate"] * (1 - f["gate"])
        d_h = (a * d_mean[bag] + d_tanh @ w["attend"].T + d_gate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"judge": f["mean"].T @ error, "bias": np.array([error.sum()]),
                "pick": (f["tanh"] * f["gate"]).T @ d_energy, "attend": f["h"].T @ d_tanh,
                "gate": f["h"].T @ d_gate, "encode": f["x"].T @ d_h, "encode_bias": d_h.sum(0)}

    def score(self, texts: Sequence[str | None]) -> dict[str, object]:
        odds = np.concatenate([self.forward(*passages(b))["odds"] for b in blocks(texts)])
        score = scores(odds.astype(np.float64), self.threshold)
        return {"score": score, "predicted": (score >= CUT).astype(np.int32)}


def fit(texts: Sequence[str | None], good: Sequence[int], steps: int = 600, rate: float = 0.01,
        seed: int = 5) -> QualityModel:
    """Train on texts labelled 1 (good) or 0. With labels of one kind only, every text gets that kind."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "attend": (HIDDEN, HIDDEN),
              "gate": (HIDDEN, HIDDEN), "pick": (HIDDEN,), "judge": (HIDDEN,), "bias": (1,)}
    weights = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) * ("bias" not in k) for k, s in shapes.items()}
    model = QualityModel(np.zeros(FEATURES), np.ones(FEATURES), weights)
    label = np.asarray(good, int)
    if len(set(label.tolist())) < 2:
        weights["judge"][:] = 0
        weights["bias"][0] = -6.0 if len(label) and not label.any() else 6.0
        return model
    bags: list[np.ndarray] = []
    for block in blocks(texts):
        x, bounds = passages(block)
        bags += np.split(x, bounds[1:-1])
    held = np.arange(len(bags)) % 4 == 3
    learn = np.flatnonzero(~held)
    every = np.concatenate([bags[i] for i in learn])
    model.centre, model.scale = every.mean(0), every.std(0) + 0.02
    weight = 0.5 / np.bincount(label, minlength=2)[label] * len(label)
    ends = lambda rows: np.concatenate(([0], np.cumsum([len(bags[i]) for i in rows])))
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(1, steps + 1):
        rows = rng.choice(learn, min(128, len(learn)), replace=False)
        f = model.forward(np.concatenate([bags[i] for i in rows]), ends(rows))
        error = (1 / (1 + np.exp(-np.clip(f["odds"], -30, 30))) - label[rows]) * weight[rows] / len(rows)
        for k, g in model.gradient(f, error).items():
            g = g + 1e-4 * weights[k]
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            weights[k] -= (rate * first[k] / (1 - 0.9 ** step)
                           / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8))
    rows = np.flatnonzero(held)
    if label[rows].any():
        model.threshold = best_threshold(model.forward(np.concatenate([bags[i] for i in rows]), ends(rows))["odds"],
                                         label[rows])
    return model


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", text_col: str = "text",
          id_col: str = "doc_id", rows: Column | None = None, per_label: int = 2000) -> QualityModel:
    """Train on at most ``per_label`` whole texts of each label.

    ``rows`` limits the labels that may be learnt from. Labels other than 0 and
    1 and labels without a text are left out.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("__label"))
    if rows is not None:
        known = known.where(rows)
    chosen = sample_ids(known, id_col, ["__label"], per_label)
    found = (docs.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).alias("__text"))
             .join(F.broadcast(chosen), id_col).toPandas().sort_values([id_col, "__text"]))
    found = found.iloc[np.random.default_rng(1).permutation(len(found))]
    return fit(found["__text"].tolist(), found["__label"].tolist())


def score(docs: DataFrame, model: QualityModel, text_col: str = "text",
          keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Score every whole text.

    Returns the columns ``keep``, then ``score`` (0 to 1; higher is likelier
    good) and ``predicted`` (1 from a score of 0.3). A null or empty text is
    scored as one passage without words. Repeated rows each get their own
    result; an empty table gives an empty one; kept columns named like the new
    ones are replaced.
    """
    fields = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return map_texts(docs, text_col, fields, lambda: model.score, keep)
