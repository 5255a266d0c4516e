"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.staging import stage


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns ``node`` and ``component``.

    ``edges`` has columns ``a`` and ``b`` in any direction; nodes without an edge
    don't appear. Every round links each node's neighbours to its smallest one,
    first the larger neighbours, then the smaller ones, until each component is
    a star around its smallest node; the number of rounds grows with the
    logarithm of the component's size. Each round starts from written tables, so
    that its joins can split the edges of a node with very many neighbours.
    """
    a, b = F.col("a"), F.col("b")
    edges = stage(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = stage(both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low")), "edges")
        larger = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("low").alias("b"))
        edges = stage(larger.where(a != b).distinct(), "edges")
        least = stage(edges.groupBy("a").agg(F.min("b").alias("low")), "edges")
        smaller = edges.join(least, "a").select(F.when(b == F.col("low"), a).otherwise(b).alias("a"), F.col("low").alias("b"))
        edges = stage(smaller.where(a != b).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(a.alias("node"), b.alias("component")).union(
        edges.select(b.alias("node"), b.alias("component")).distinct())


def tiles(rows: DataFrame, group_cols: list[str], id_col: str, size_col: str, block: int) -> DataFrame:
    """Deal the rows of every group to tasks that compare them all with each other.

    A group of ``size_col`` rows is split into blocks of about ``block`` rows. Each
    pair of blocks is one tile; ``tile_a`` and ``tile_b`` name it and ``part`` is
    the row's own block. No task holds more than two blocks, however large the group.
    """
    n = F.ceil(F.col(size_col) / block).cast("int")
    part = F.pmod(F.xxhash64(F.lit("tile"), id_col), n).cast("int")
    return (rows.withColumn("part", part)
            .withColumn("__other", F.explode(F.sequence(F.lit(0), n - 1)))
            .withColumn("tile_a", F.least("part", "__other")).withColumn("tile_b", F.greatest("part", "__other"))
            .drop("__other", size_col))
