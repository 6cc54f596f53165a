"""Connected components of a link table by distributed union-find."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitledger.llm.tables import checkpointed

LINKS_AT_ONCE = 100_000


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of one partition: each node with its smallest known relative."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    for i in range(0, len(nodes), 100_000):
        part = nodes[i:i + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array([root(x) for x in part], pa.int64())],
                                         names=["u", "v"])


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node``, ``component`` (its smallest node).

    ``links`` has two bigint columns; direction, repeats and links of a node to
    itself don't matter, rows with a NULL end are ignored. Nodes without a link
    to another node are left out.

    Each round first contracts the links within every partition, which are as few
    as hold ``LINKS_AT_ONCE`` links each, so a small graph is done after one step.
    If trees still touch, each node hands its smallest neighbour to its larger
    ones and to its smaller ones (two aggregates joined back, so a node with very
    many links is no single task). Neither step adds links. Rounds grow with the
    logarithm of the longest chain, and what they leave is cut from its lineage
    in the shared checkpoint folder.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = checkpointed(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v"))
    size = edges.count()
    while True:
        parts = max(1, -(-size // LINKS_AT_ONCE))
        trees = checkpointed(edges.coalesce(parts).mapInArrow(_forest, "u bigint, v bigint"))
        size = trees.count()
        both = trees.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")).select("e.*")
        ends = both.groupBy("u").agg(F.count_if(F.expr("v < u")).alias("up"), F.count_if(F.expr("v > u")).alias("down"))
        if parts == 1 or ends.where("up > 1 or up > 0 and down > 0").isEmpty():
            return trees.select(F.col("u").alias("node"), F.col("v").alias("component"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = checkpointed(large.distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                              F.col("m").alias("v"))
        edges = small.distinct()
