"""Near-duplicate embeddings by quantised products with error bounds.

Vectors are scaled to length one and rounded to 8-bit integers. Blocks of them are
multiplied as matrices, which is exact for such small integers, and the known
rounding error of each vector bounds how far a product can lie from the true
cosine. Only pairs that the bound leaves open are computed in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.components import components, tiles
from candlewick.llm.near_texts import lowest_linked
from candlewick.llm.staging import stage

BLOCK = 2048  # vectors of a label in a block of comparisons
TILE = 512  # rows in one matrix product
PAIRS = 1 << 15  # pairs recomputed at once


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors, their scales, and the length of what rounding took from each."""
    scale = np.abs(unit).max(1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which unit vectors of ``left`` and ``right`` have at least the given cosine."""
    (qa, sa, ea), (qb, sb, eb) = quantise(left), quantise(right)
    length = np.linalg.norm(qb * sb[:, None], axis=1)
    other = qb.astype(np.float32).T
    out = np.zeros((len(left), len(right)), bool)
    for at in range(0, len(left), TILE):
        rows = slice(at, at + TILE)
        cosine = (qa[rows].astype(np.float32) @ other) * (sa[rows, None] * sb)
        # |x.y - x'.y'| <= |x - x'| |y'| + |x| |y - y'|, and a little for the arithmetic itself.
        error = ea[rows, None] * length + eb + 1e-6
        out[rows] = cosine - error >= threshold
        i, j = np.nonzero(~out[rows] & (cosine + error >= threshold))
        for k in range(0, len(i), PAIRS):
            a, b = i[k:k + PAIRS] + at, j[k:k + PAIRS]
            out[a, b] = np.einsum("ij,ij->i", left[a], right[b]) >= threshold
    return out


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """For each vector of a tile, how many vectors it links with and the first one it is connected with."""
    table = table.take(pc.sort_indices(table.column("first")))
    x = table.column("vector").combine_chunks()
    x = x.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(table), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    part, copies = table.column("part").to_numpy(), table.column("copies").to_numpy()
    a, b = table.column("tile_a")[0].as_py(), table.column("tile_b")[0].as_py()
    left, right = np.flatnonzero(part == a), np.flatnonzero(part == b)
    linked = np.zeros((len(x), len(x)), bool)
    if len(left) and len(right):
        linked[np.ix_(left, right)] = linked_pairs(x[left], x[right], threshold)
    linked |= linked.T
    np.fill_diagonal(linked, False)
    first = table.column("first")
    return pa.table({"a": first, "b": first.take(pa.array(lowest_linked(linked))), "links": pa.array(linked @ copies)})


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine is ``threshold`` or more.

    Returns one row per row of ``vectors``: ``id_col``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable over links, itself included)
    and ``kept`` (whether that is its own). Vectors that are null, empty, zero or hold a null or
    non-finite number, and rows without label or id, link with nothing; so do
    vectors of different length. An empty table gives an empty one.
    """
    value = F.col("vector")
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & value.isNotNull()
              & F.forall(value, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
              & F.exists(value, lambda v: v != 0))
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
            .withColumn("usable", F.coalesce(usable, F.lit(False)))
            .withColumn("key", F.when(F.col("usable"), F.sha2(F.to_json(F.struct("label", "vector")), 256))))
    # Equal vectors are compared once and weighted by their number.
    first = stage(rows.where("usable").groupBy("key").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")),
        "vectors")
    first = first.withColumn("width", F.size("vector"))
    size = first.groupBy("label", "width").agg(F.count("*").alias("n"))
    id_type = vectors.schema[id_col].dataType
    found = (tiles(first.drop("key").join(F.broadcast(size), ["label", "width"]), ["label", "width"], "first", "n", BLOCK)
             .groupBy("label", "width", "tile_a", "tile_b").applyInArrow(
                 lambda table: _compare(table, threshold),
                 T.StructType([T.StructField("a", id_type), T.StructField("b", id_type), T.StructField("links", T.LongType())])))
    found = stage(found, "vector-links")
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    joined = components(found.select("a", "b"))
    classes = stage(first.select("key", "first", "copies").join(links, "first")
                    .join(joined, F.col("first") == F.col("node"), "left")
                    .select("key", (F.col("links") + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "first").alias("component_id")), "vector-classes")
    return (rows.select("id", "key").join(classes, "key", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
