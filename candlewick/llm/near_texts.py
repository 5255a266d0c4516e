"""Near-duplicate texts by ProbMinHash over word shingles.

The shingles of a text are its runs of five words. Each shingle sends arrivals
of its own Poisson process, at a rate equal to its weight, to random registers of
a signature; a register keeps the shingle that arrives first, and a text stops as
soon as no later arrival can win one. Two signatures then agree in a register with
the probability Jaccard similarity of the texts, which is the plain Jaccard
similarity when all weights are equal.

Texts that agree in a whole band of registers are candidates. Candidates that hang
together form families, and within a family every pair is verified on its exact
shingles. Equal texts are first reduced to one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.components import components, tiles
from candlewick.llm.staging import stage
from candlewick.llm.text_arrays import TextBlock, blocks, map_texts, mix, mix_within, runs

SHINGLE = 5
BANDS, ROWS = 26, 5  # a pair of similarity 0.8 is missed about once in 30,000 times
REGISTERS = BANDS * ROWS
BLOCK = 256  # texts of a family in a block of comparisons
COLUMNS = 4096  # shingles in one matrix product


def shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle and the text it belongs to.

    A text of fewer than five words has one shingle, made of them all; a text
    without words has none.
    """
    starts, ends = runs(~block.is_space())
    words, owner = block.hashes(starts, ends), block.text_of(starts)
    n = len(words)
    first = np.searchsorted(owner, np.arange(len(block)))
    count = np.bincount(owner, minlength=len(block))
    value = np.zeros(n, np.uint64)
    for o in range(SHINGLE):
        m = max(n - o, 0)
        inside = owner[o:] == owner[:m]
        value[:m] += np.where(inside, mix(words[o:] + np.uint64(o + 1)), 0).astype(np.uint64)
    place = np.arange(n) - first[owner]
    whole = (place <= count[owner] - SHINGLE) | (place == 0)
    return mix(value[whole]), owner[whole]


def signatures(shingle: np.ndarray, owner: np.ndarray, n: int, weight_power: float = 0.0) -> np.ndarray:
    """One row of registers for each of ``n`` texts. A shingle weighs its number of
    occurrences to the power ``weight_power``: 0 counts presence alone."""
    rate = np.ones(len(shingle))
    if weight_power:
        _, first, count = np.unique(mix_within(shingle, owner), return_index=True, return_counts=True)
        shingle, owner, rate = shingle[first], owner[first], count.astype(float) ** weight_power
    arrived = np.full(n * REGISTERS, np.inf)
    winner = np.zeros(n * REGISTERS, np.uint64)
    time = np.zeros(len(shingle))
    arrivals, step = 0, 1
    while len(shingle):
        # Several arrivals of each shingle at once, more the fewer shingles still take part.
        draw = mix(shingle[:, None] + np.arange(arrivals + 1, arrivals + step + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        gap = -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53) / rate[:, None]
        at = time[:, None] + np.cumsum(gap, axis=1)
        register = owner[:, None] * REGISTERS + (mix(draw) % np.uint64(REGISTERS)).astype(np.int64)
        time = at[:, -1]
        better = at < arrived[register]
        at, register, who = at[better], register[better], np.broadcast_to(shingle[:, None], better.shape)[better]
        np.minimum.at(arrived, register, at)
        won = arrived[register] == at
        winner[register[won]] = who[won]
        last = arrived.reshape(n, REGISTERS).max(1)
        on = time < last[owner]
        shingle, owner, rate, time = shingle[on], owner[on], rate[on], time[on]
        arrivals += step
        step = int(min(64, max(1, 200_000 // max(len(shingle), 1)), 2 * step))
    return winner.reshape(n, REGISTERS)


def _bands(weight_power: float, texts: Sequence[str | None]) -> dict[str, object]:
    out: list[list[int]] = []
    factor = np.uint64(0x9E3779B97F4A7C15) ** np.arange(ROWS, dtype=np.uint64)
    for block in blocks(texts):
        shingle, owner = shingles(block)
        signature = signatures(shingle, owner, len(block), weight_power).reshape(len(block), BANDS, ROWS)
        keys = mix((signature * factor).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
        full = np.bincount(owner, minlength=len(block)) > 0
        out += [k if f else [] for k, f in zip(keys.tolist(), full, strict=True)]
    return {"bands": out}


def _shingle_sets(texts: Sequence[str | None]) -> dict[str, object]:
    out = []
    for block in blocks(texts):
        shingle, owner = shingles(block)
        parts = np.split(shingle, np.searchsorted(owner, np.arange(1, len(block))))
        out += [np.unique(p).astype("<u8").tobytes() for p in parts]
    return {"shingles": out}


def similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the sets ``left`` have at least the given Jaccard similarity with which of ``right``."""
    sizes = np.array([len(s) for s in sets])
    _, inverse, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = count[inverse] > 1
    column = (np.cumsum(count > 1) - 1)[inverse[shared]]
    owner = owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(left), len(right)), np.float32)
    last = column[-1] + 1 if len(column) else 0
    for at in range(0, last, COLUMNS):
        a, b = np.searchsorted(column, (at, at + COLUMNS))
        held = np.zeros((len(sets), min(COLUMNS, last - at)), np.float32)
        held[owner[a:b], column[a:b] - at] = 1
        common += held[left] @ held[right].T
    union = sizes[left][:, None] + sizes[right][None, :] - common
    return common >= threshold * union - 1e-6


def lowest_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected with."""
    low = np.arange(len(linked))
    while True:
        now = np.minimum(low, np.where(linked, low[None, :], len(low)).min(1, initial=len(low)))
        now = now[now]
        if (now == low).all():
            return low
        low = now


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", threshold: float = 0.8,
                    weight_power: float = 0.0) -> DataFrame:
    """Classes of texts that are equal, or linked by a Jaccard similarity of ``threshold`` or more.

    Returns one row per row of ``docs``: ``id_col``, ``class_id`` (the smallest id of
    the class) and ``kept`` (whether the row's id is that one). Rows with null texts
    or texts without words belong to no one else's class. Rows without an id take
    part in nothing: they have no class and are kept. Rows that share an id share
    its class. An empty table gives an empty one.
    """
    signed = map_texts(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), F.md5(docs[text_col]).alias("key")),
                       "text", [T.StructField("bands", T.ArrayType(T.LongType()))],
                       lambda: lambda texts: _bands(weight_power, texts), ["id", "key"])
    signed = stage(signed, "signatures")
    worded = signed.where(F.col("id").isNotNull() & (F.size("bands") > 0))
    # One text of each kind goes on.
    first = stage(worded.groupBy("key").agg(F.min("id").alias("first"), F.first("bands").alias("bands")), "texts")
    banded = first.select("first", F.explode("bands").alias("band"))
    heads = stage(banded.groupBy("band").agg(F.min("first").alias("head"), F.count("*").alias("n")).where("n > 1")
                  .select("band", "head"), "bands")
    family = components(banded.join(heads, "band").select(F.col("first").alias("a"), F.col("head").alias("b")))
    size = family.groupBy("component").agg(F.count("*").alias("n"))
    members = stage(family.join(size, "component"), "families")
    texts = (docs.select(docs[id_col].alias("node"), docs[text_col].alias("text"))
             .join(members, "node").dropDuplicates(["node"]))
    sets = map_texts(texts, "text", [T.StructField("shingles", T.BinaryType())], lambda: _shingle_sets,
                     ["component", "node", "n"])
    links = (tiles(sets, ["component"], "node", "n", BLOCK).groupBy("component", "tile_a", "tile_b")
             .applyInArrow(lambda table: _verify(table, threshold), T.StructType([
                 T.StructField("a", docs.schema[id_col].dataType), T.StructField("b", docs.schema[id_col].dataType)])))
    found = components(links)
    classes = first.select("key", "first").join(found, F.col("first") == F.col("node"), "left").select(
        "key", F.coalesce("component", "first").alias("class"))
    classes = stage(classes, "classes")
    return (signed.select("id", "key", (F.size("bands") > 0).alias("worded")).join(classes, "key", "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("worded"), F.when(F.col("id").isNotNull(), F.col("class"))).otherwise(F.col("id")).alias("class_id"))
            .withColumn("kept", F.coalesce(F.col("class_id") == F.col(id_col), F.lit(True))))


def _verify(table: pa.Table, threshold: float) -> pa.Table:
    """Links of one tile: each text with the first one that it is connected with there."""
    order = pc.sort_indices(table.column("node"))
    table = table.take(order)
    sets = [np.frombuffer(x, "<u8") for x in table.column("shingles").to_pylist()]
    part = table.column("part").to_numpy()
    a, b = table.column("tile_a")[0].as_py(), table.column("tile_b")[0].as_py()
    left, right = np.flatnonzero(part == a), np.flatnonzero(part == b)
    linked = np.zeros((len(sets), len(sets)), bool)
    if len(left) and len(right):
        linked[np.ix_(left, right)] = similar_pairs(sets, left, right, threshold)
    low = lowest_linked(linked | linked.T)
    moved = np.flatnonzero(low != np.arange(len(low)))
    nodes = table.column("node")
    return pa.table({"a": nodes.take(pa.array(moved)), "b": nodes.take(pa.array(low[moved]))})
