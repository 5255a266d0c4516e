"""Toxicity scores from a small convolutional text classifier.

Words are hashed to embeddings; convolution filters one, two and three words
wide slide over the text, the strongest response of each is kept, and a
logistic layer weighs them. It learns from every labelled text, in parts that
train side by side. The
decision threshold differs by language, and texts tell their own language by
the words they use, so no label or column is needed to score one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.calibration import CUT, best_threshold, scores
from candlewick.llm.staging import likely_in, stage
from candlewick.llm.text_arrays import TextBlock, blocks, map_texts, runs, slices

BITS = 17  # words are hashed to 2**BITS embeddings
SIZE = 8  # numbers in an embedding
WIDTHS = (1, 2, 3)  # words that a filter sees
FILTERS = 6  # filters of each width
STEMS = (4, 5, 6)  # a word is also known by its first letters, which endings leave alone


def word_ids(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of each word (itself and its stems), and where each text's words start."""
    codes = block.codes
    starts, ends = runs((codes >= 0xC0) | ((codes | 32) - 97 < 26) | (codes - 48 < 10))
    spans = [ends, *(np.minimum(starts + n, ends) for n in STEMS)]
    ids = np.stack([block.hashes(starts, e) >> np.uint64(64 - BITS) for e in spans], axis=1).astype(np.int32)
    return ids, np.searchsorted(starts, block.offsets)


@dataclass
class ToxicityModel:
    embeddings: np.ndarray  # places x SIZE
    filters: list[np.ndarray]  # for each width: width * SIZE x FILTERS
    weights: np.ndarray  # one per filter
    bias: float
    tongue: np.ndarray  # places x languages: how much a word speaks for each language
    thresholds: np.ndarray  # log-odds at which each language's texts count as toxic

    def responses(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The embedding of each word, and for each width the response of every filter from that word on."""
        words = self.embeddings[ids].sum(1)
        words = np.concatenate([words, np.zeros((max(WIDTHS), SIZE), np.float32)])
        last = np.zeros(len(ids) + 1, bool)
        last[bounds[1:]] = True  # a word that starts another text
        found = []
        for width, filters in zip(WIDTHS, self.filters, strict=True):
            response = words[:len(ids)] @ filters[:SIZE]
            cut = np.zeros(len(ids), bool)
            for o in range(1, width):
                cut[:len(ids) - o + 1] |= last[o:]
                part = words[o:len(ids) + o] @ filters[o * SIZE:(o + 1) * SIZE]
                part[cut] = 0
                response += part
            found.append(response)
        return words, found

    def pooled(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each text; 0 where it never responds."""
        out = np.zeros((len(bounds) - 1, FILTERS * len(WIDTHS)), np.float32)
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            out[full] = np.maximum(np.concatenate([np.maximum.reduceat(r, bounds[:-1][full]) for r in self.responses(ids, bounds)[1]], axis=1), 0)
        return out

    def log_odds(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return self.pooled(ids, bounds) @ self.weights + self.bias

    def language(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The language that the words of each text speak for most."""
        out = np.zeros((len(bounds) - 1, self.tongue.shape[1]), np.float32)
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            out[full] = np.add.reduceat(self.tongue[ids[:, 0]], bounds[:-1][full])
        return out.argmax(1)

    def numbers(self) -> np.ndarray:
        """All that training changes as rows of SIZE numbers: the embeddings, then everything else."""
        rest = np.concatenate([*(w.ravel() for w in self.filters), self.weights, [self.bias]])
        return np.concatenate([self.embeddings, np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)]).astype(float)

    def take(self, numbers: np.ndarray) -> None:
        """Set what :meth:`numbers` gives."""
        self.embeddings[:] = numbers[:len(self.embeddings)]
        rest = numbers[len(self.embeddings):].ravel()
        for part in (*self.filters, self.weights):
            part[:] = rest[:part.size].reshape(part.shape)
            rest = rest[part.size:]
        self.bias = float(rest[0])

    def judge(self, texts: Sequence[str | None]) -> dict[str, np.ndarray]:
        """Log-odds and language of each text."""
        found = [(self.log_odds(*words), self.language(*words)) for words in map(word_ids, blocks(texts, lower=True))]
        odds, speaks = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0), np.zeros(0, int))
        return {"odds": odds.astype(float), "speaks": speaks.astype(np.int32)}

    def score(self, texts: Sequence[str | None]) -> dict[str, object]:
        found = self.judge(texts)
        score = scores(found["odds"], self.thresholds[found["speaks"]])
        return {"score": score, "predicted": (score >= CUT).astype(np.int32)}


def _association(texts_with: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How far each word's share of toxic texts lies beyond chance, in standard errors."""
    n = np.maximum(n, 1)
    share = (texts_with.sum(0) + 0.5) / (n.sum() + 1)
    return (texts_with[1] / n[1] - texts_with[0] / n[0]) / np.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1]))


def _word_languages(spoken: np.ndarray) -> np.ndarray:
    """Log-likelihood of each word in each language, relative to their mean."""
    count = spoken.T + 0.1
    logs = np.log(count / count.sum(0))
    return (logs - logs.mean(1, keepdims=True)).astype(np.float32)


def count_words(texts: Sequence[str | None], label: np.ndarray, language: np.ndarray, n_languages: int) -> np.ndarray:
    """For each word: texts with label 0 and 1 that hold it, then how often each language uses it.

    A label or language below 0 isn't counted.
    """
    count = np.zeros((2 + n_languages, 1 << BITS))
    for own, toxic, spoken in zip(_words_of(texts), label, language, strict=True):
        if toxic >= 0:
            count[toxic, np.unique(own)] += 1
        if spoken >= 0:
            np.add.at(count[2 + spoken], own[:, 0], 1)
    return count


def _words_of(texts: Sequence[str | None]) -> list[np.ndarray]:
    ids: list[np.ndarray] = []
    for block in blocks(texts, lower=True):
        own, bounds = word_ids(block)
        ids += np.split(own, bounds[1:-1])
    return ids


def start(count: np.ndarray, n: np.ndarray, seed: int = 7) -> ToxicityModel:
    """The model before training, from the counts of ``count_words`` and the number of texts with either label.

    The first number of an embedding starts as the word's association with toxic texts, which the
    first filter of each width passes on. If only one label is known, that is what the model predicts.
    """
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.01, (1 << BITS, SIZE)).astype(np.float32)
    filters = [rng.normal(0, 0.3, (w * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights = np.full(FILTERS * len(WIDTHS), 0.1, np.float32)
    model = ToxicityModel(embeddings, filters, weights, -2.0, _word_languages(count[2:]), np.zeros(len(count) - 2))
    if not n.all():
        model.weights[:] = 0
        model.bias = 6.0 if n[1] else -6.0
        return model
    embeddings[:, 0] += np.clip(_association(count[:2], n) - 4, 0, 8) / 4
    for w in filters:
        w[0, 0] = 1.0
    return model


def descend(model: ToxicityModel, texts: Sequence[str | None], label: np.ndarray, toxic_share: float,
            epochs: int = 6, rate: float = 0.05, seed: int = 7) -> None:
    """Train ``model`` on texts by stochastic gradient descent; both labels weigh the same in all."""
    ids, rng = _words_of(texts), np.random.default_rng(seed)
    filled = np.array([len(own) > 0 for own in ids], bool)
    embeddings, filters, weights = model.embeddings, model.filters, model.weights
    balance = np.where(label == 1, 0.5 / toxic_share, 0.5 / (1 - toxic_share))
    speed = {"bias": 1e-8, "weights": np.full(len(weights), 1e-8), "filters": [np.full(w.shape, 1e-8) for w in filters],
             "embeddings": np.full((1 << BITS, 1), 1e-6, np.float32)}
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(ids)), max(1, len(ids) // 32)):
            size = len(batch)
            batch = batch[filled[batch]]
            if not len(batch):
                continue
            words_in = np.concatenate([ids[i] for i in batch])
            bounds = np.concatenate(([0], np.cumsum([len(ids[i]) for i in batch])))
            words, responses = model.responses(words_in, bounds)
            # Where each filter responds most, and how strongly.
            at = np.stack([np.concatenate([r[a:b].argmax(0) for r in responses]) + a for a, b in zip(bounds, bounds[1:])])
            peak = np.concatenate([r[at[:, k * FILTERS:(k + 1) * FILTERS], np.arange(FILTERS)] for k, r in enumerate(responses)], axis=1)
            peak = np.maximum(peak, 0)
            p = 1 / (1 + np.exp(-np.clip(peak @ weights + model.bias, -30, 30)))
            error = (p - label[batch]) * balance[batch] / size
            g_bias, g_weights, g_filters = error.sum(), error @ peak, [np.zeros(w.shape) for w in filters]
            back = error[:, None] * weights * (peak > 0)
            places, grads = [], []
            for k, (width, w) in enumerate(zip(WIDTHS, filters, strict=True)):
                text, f = np.nonzero(back[:, k * FILTERS:(k + 1) * FILTERS])
                b, start_at = back[text, k * FILTERS + f], at[text, k * FILTERS + f]
                for o in range(width):
                    inside = start_at + o < bounds[text + 1]
                    here, own, share = start_at[inside] + o, f[inside], b[inside, None]
                    np.add.at(g_filters[k][o * SIZE:(o + 1) * SIZE].T, own, share * words[here])
                    places.append(words_in[here].ravel())
                    grads.append(np.repeat(share * w[o * SIZE:(o + 1) * SIZE, own].T, words_in.shape[1], axis=0))
            for value, grad, sums in ((weights, g_weights, speed["weights"]),
                                      *zip(filters, g_filters, speed["filters"], strict=True)):
                grad = grad + 1e-4 * value
                sums += grad ** 2
                value -= rate * grad / np.sqrt(sums)
            speed["bias"] += g_bias ** 2
            model.bias -= rate * g_bias / np.sqrt(speed["bias"])
            if sum(map(len, places)):
                rows, inverse = np.unique(np.concatenate(places), return_inverse=True)
                total = np.zeros((len(rows), SIZE), np.float32)
                np.add.at(total, inverse, np.concatenate(grads))
                speed["embeddings"][rows] += (total ** 2).sum(1, keepdims=True)
                embeddings[rows] -= rate * total / np.sqrt(speed["embeddings"][rows])


def _place_thresholds(model: ToxicityModel, speaks: np.ndarray, odds: np.ndarray, label: np.ndarray, count: np.ndarray) -> None:
    """Set the threshold of each language that has enough texts of both kinds, and a common one for the others."""
    overall = best_threshold(odds, label, count) if label.any() else 0.0
    for k in range(len(model.thresholds)):
        own = speaks == k
        toxic = count[own & (label == 1)].sum()
        enough = min(toxic, count[own].sum() - toxic) >= 10
        model.thresholds[k] = best_threshold(odds[own], label[own], count[own]) if enough else overall


def fit(texts: Sequence[str | None], toxic: Sequence[int], languages: Sequence[str | None]) -> ToxicityModel:
    """Train on a few texts labelled 0 or 1, without Spark. A language may be null; at least one label of each
    kind is needed for a threshold, and without any toxic label every score is near 0."""
    label, held = np.asarray(toxic, int), np.arange(len(texts)) % 3 == 2
    names = sorted({x for x in languages if x is not None}) or [""]
    spoken = np.array([names.index(x) if x is not None else -1 for x in languages], int)
    n = np.bincount(label[~held], minlength=2)
    model = start(count_words(texts, np.where(held, -1, label), spoken, len(names)), n)
    if n.all():
        descend(model, [t for t, h in zip(texts, held) if not h], label[~held], n[1] / n.sum())
        found = model.judge([t for t, h in zip(texts, held) if h])
        _place_thresholds(model, found["speaks"], found["odds"], label[held], np.ones(held.sum()))
    return model


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", text_col: str = "text",
          lang_col: str = "lang", id_col: str = "doc_id", rows: Column | None = None,
          part_size: int = 3000) -> ToxicityModel:
    """Train on all texts with label 0 or 1.

    Words are counted over all of them. From there, parts of about ``part_size`` texts
    train the model side by side, and what they changed is averaged: for the embedding of
    a word, over the parts that hold it. A third of the texts is held back; their scores
    place the thresholds. Only counts and changes by word reach the driver, as Arrow columns,
    so that its share of the work stays the same however many labels there are.

    ``rows`` limits the labels that may be learnt from. Labels other than 0 and
    1 and labels without a text are left out.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("label"))
    if rows is not None:
        known = known.where(rows)
    texts = (likely_in(docs.where(F.col(text_col).isNotNull()), known, id_col)
             .select(id_col, F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
             .join(known.distinct().hint("merge"), id_col)  # labels grow with the texts, so no task gets all of them
             .select("text", "lang", "label", F.xxhash64(F.lit("part"), id_col).alias("draw")))
    texts = stage(texts.withColumn("held", F.pmod("draw", F.lit(3)) == 2), "labelled-texts")
    sizes = texts.groupBy("held", "label", "lang").count().collect()
    names = sorted({r["lang"] for r in sizes if r["lang"] is not None}) or [""]
    n = np.array([sum(r["count"] for r in sizes if not r["held"] and r["label"] == k) for k in (0, 1)])

    model = start(_count_all(texts, names), n)
    if not n.all():
        return model
    _descend_in_parts(texts.where("NOT held"), model, n, part_size)
    fields = [T.StructField("odds", T.DoubleType()), T.StructField("speaks", T.IntegerType())]
    held = (map_texts(texts.where("held"), "text", fields, lambda: model.judge, ["label"])
            .groupBy("speaks", "label", F.round("odds", 3).alias("odds")).count().toArrow().sort_by([(c, "ascending") for c in ("odds", "label", "speaks")]))
    _place_thresholds(model, *(held[c].to_numpy() for c in ("speaks", "odds", "label", "count")))
    return model


def _count_all(texts: DataFrame, names: list[str]) -> np.ndarray:
    """``count_words`` over all texts; the labels of texts that are held back don't count."""
    place = {name: i for i, name in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2 + len(names), 1 << BITS))
        for batch in slices(batches):
            text, label, lang = (c.to_pylist() for c in batch.columns)
            total += count_words(text, np.array(label), np.array([place.get(x, -1) for x in lang]), len(names))
        kind, word = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"kind": kind.astype(np.int32), "word": word.astype(np.int32), "n": total[kind, word]})

    found = (texts.select("text", F.when(F.col("held"), -1).otherwise(F.col("label")), "lang")
             .mapInArrow(count, "kind int, word int, n double").groupBy("kind", "word").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros((2 + len(names), 1 << BITS))
    out[found["kind"].to_numpy(), found["word"].to_numpy()] = found["n"].to_numpy()
    return out


def part_of(draw: str, parts: int) -> Column:
    """The part that a text trains in. Its draw is hashed again, as it has already decided what is held back."""
    return F.pmod(F.xxhash64(F.lit("descend"), draw), F.lit(parts)).cast("int")


def _descend_in_parts(texts: DataFrame, model: ToxicityModel, n: np.ndarray, part_size: int) -> None:
    """Train copies of ``model`` on parts of the texts and add the mean of their changes to it."""
    parts = int(-(-n.sum() // part_size))
    columns = [f"c{i}" for i in range(SIZE)]

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(b.num_rows for b in batches):
            return
        rows = pa.Table.from_batches(batches).sort_by([("draw", "ascending"), ("text", "ascending")])
        own = deepcopy(model)
        descend(own, rows["text"].to_pylist(), rows["label"].to_numpy(), n[1] / n.sum())
        change = own.numbers() - model.numbers()
        at = np.flatnonzero(change.any(1))
        yield pa.RecordBatch.from_pydict({"place": at.astype(np.int32)} | {c: change[at, i] for i, c in enumerate(columns)})

    found = (texts.select("text", "label", "draw").repartitionById(parts, part_of("draw", parts))
             .mapInArrow(changes, "place int, " + ", ".join(f"{c} double" for c in columns))
             .groupBy("place").agg(*(F.avg(c).alias(c) for c in columns)).toArrow())
    total = model.numbers()
    total[found["place"].to_numpy()] += np.stack([found[c].to_numpy() for c in columns], axis=1)
    model.take(total)


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
          keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Score every whole text.

    Returns the columns ``keep``, then ``score`` (0 to 1; higher is likelier
    toxic) and ``predicted`` (1 from a score of 0.3, where each language's own
    threshold is placed). Null and empty texts get the score of a text in which
    no filter responds. Repeated rows each get their own result; an empty table
    gives an empty one; kept columns named like the new ones are replaced.
    """
    fields = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return map_texts(docs, text_col, fields, lambda: model.score, keep)
