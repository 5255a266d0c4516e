"""Mixing sources to target weights by proportionate-fair scheduling.

The documents of each source are cut into blocks, and time into slots that take
one block. With weight w, block k of a source is released at slot k / w and due by
slot (k + 1) / w. In each slot the released block with the earliest due date goes
first. No source is then ever a whole block ahead of or behind its share.

Weights are whole numbers out of a million. The schedule therefore repeats after about a
million slots: one period of it is worked out, whatever the size of the corpus, and the
slot of any later block follows by arithmetic. Shares are kept to those rounded weights.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from candlewick.llm.staging import stage

PARTS = 1_000_000  # what all weights add up to, about; also the longest schedule


def schedule(weights: Sequence[int], blocks: Sequence[int]) -> list[np.ndarray]:
    """The slots of each source's blocks, given its weight (1 at least) and its number of blocks.

    Slots that only a source without further blocks could take stay empty.
    """
    total = sum(weights)
    slots = [np.zeros(n, np.int64) for n in blocks]
    taken = [0] * len(blocks)
    waiting = [(0, i) for i, n in enumerate(blocks) if n]  # by release
    ready: list[tuple[int, int]] = []  # by due date
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            i = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(taken[i] + 1) * total // weights[i]), i))
        i = heapq.heappop(ready)[1]
        slots[i][taken[i]] = slot
        taken[i] += 1
        if taken[i] < blocks[i]:
            heapq.heappush(waiting, (taken[i] * total // weights[i], i))
        slot += 1
    return slots


def whole_weights(sizes: Mapping[str, int], weights: Mapping[str, float] | None, power: float, period: int,
                  parts: int = PARTS) -> list[int]:
    """The sources' weights as whole numbers out of ``parts``; those without a weight share one slot in ``period``."""
    target = [max(n, 1) ** power if weights is None else max(weights.get(s, 0.0), 0.0) for s, n in sizes.items()]
    whole, without = math.fsum(target) or 1.0, sum(not t for t in target)
    return [max(round((t / whole if t else 1 / (period * without)) * parts), 1) for t in target]


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, source_col: str = "source",
                id_col: str = "doc_id", size: Column | None = None, block_size: int = 16, power: float = 0.5,
                period: int = 1000, chunks: int = 1024, parts: int = PARTS) -> DataFrame:
    """Order documents so that sources alternate by their target weights.

    Returns ``docs`` with ``mix_slot`` and ``mix_offset``; sorted by them, each stretch
    holds the sources in proportion. ``weights`` gives the target of each source;
    without it, targets are the sources' sizes to the power ``power``. ``size`` is the
    size of a row (1 by default) and a block holds ``block_size`` of it. A document
    belongs to the block in which it begins.

    All rows stay: when a source runs out, the others go on in their proportion, and the
    sources without a weight share one slot of each ``period``. Weights are rounded to whole
    numbers out of ``parts``, 1 at least, and the shares measured against those. Slots that
    a source has no more blocks for stay empty. Blocks shouldn't be smaller than documents.
    There may be many rows but not many sources: their sizes are read by the driver. Rows
    without a source form one together. Documents of a source are shuffled by a hash of their id; repeated rows
    follow each other. Input columns named like the new ones are replaced.
    """
    source = F.coalesce(F.col(source_col).cast("string"), F.lit(""))
    rows = (docs.drop("mix_slot", "mix_offset").withColumn("__source", source)
            .withColumn("__size", F.coalesce(size if size is not None else F.lit(1), F.lit(0)).cast("long"))
            .withColumn("__order", F.xxhash64(F.lit("mix"), id_col))
            .withColumn("__chunk", F.pmod("__order", F.lit(chunks))))
    # Sums of hashed chunks give every row its place in its source without sorting a source as a whole.
    sums = stage(rows.groupBy("__source", "__chunk").agg(F.sum("__size").alias("__sum")), "source-sizes")
    earlier = W.partitionBy("__source").orderBy("__chunk").rowsBetween(W.unboundedPreceding, -1)
    begins = sums.select("__source", "__chunk", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__begin"))
    sizes = {r["__source"]: r["n"] for r in sums.groupBy("__source").agg(F.sum("__sum").alias("n")).orderBy("__source").collect()}
    whole = whole_weights(sizes, weights, power, period, parts)
    slots = schedule(whole, [min(n // block_size + 1, w) for n, w in zip(sizes.values(), whole)])
    counts = [len(x) for x in slots]
    every = np.repeat(np.arange(len(counts)), counts)
    plan = docs.sparkSession.createDataFrame(pa.table({
        "__source": pa.array(list(sizes), pa.string()).take(pa.array(every)),
        "__block": pa.array(np.concatenate([np.arange(n) for n in counts] or [np.zeros(0, np.int64)])),
        "__slot": pa.array(np.concatenate(slots or [np.zeros(0, np.int64)]))}))
    weight = docs.sparkSession.createDataFrame(pa.table({"__source": pa.array(list(sizes), pa.string()), "__weight": pa.array(whole, pa.int64())}))
    before = W.partitionBy("__source", "__chunk").orderBy("__order", id_col).rowsBetween(W.unboundedPreceding, -1)
    place = F.col("__begin") + F.coalesce(F.sum("__size").over(before), F.lit(0))
    block = F.floor(F.col("mix_offset") / block_size)
    return (rows.join(begins.join(F.broadcast(weight), "__source"), ["__source", "__chunk"]).withColumn("mix_offset", place)
            .withColumn("__turn", F.floor(block / F.col("__weight"))).withColumn("__block", block % F.col("__weight"))
            .join(F.broadcast(plan), ["__source", "__block"])
            .withColumn("mix_slot", F.col("__turn") * sum(whole) + F.col("__slot"))
            .select(*(c for c in docs.columns if c not in ("mix_slot", "mix_offset")), "mix_slot", "mix_offset"))
