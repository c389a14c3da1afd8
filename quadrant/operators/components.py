"""Connected components of a large set of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.session import IntermediateTables

#: So many links are left to one task, which holds them in memory.
FEW_LINKS = 100_000


def connected(links: DataFrame, tables: IntermediateTables, few: int = FEW_LINKS) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``, with one root per
    component.

    In each round every node joins its smallest neighbour or stays, and the
    links between joined nodes make a smaller graph for the next round, until no
    more than ``few`` links are left. One task connects those. Nodes should be
    hashes or names without an order along the links, so that long chains shrink
    as fast.
    """
    rounds = []
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = tables.cut(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
                            .withColumnRenamed("a", "node"))
        rounds.append(joined)
        to = lambda end: joined.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
        links, left = tables.cut_counted(
            links.join(to("a"), "a").join(to("b"), "b").where("a_root != b_root")
            .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct())
        if left <= few:
            break
    if left:
        kind = links.schema["a"].dataType.simpleString()
        rounds.append(links.coalesce(1).mapInArrow(_connect, f"node {kind}, root {kind}"))
    labels = rounds[0]
    for later in rounds[1:]:
        labels = (labels.join(later.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left")
                  .select("node", F.coalesce("next", "root").alias("root")))
    return tables.cut(labels)


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of few links with the smallest node it is connected to."""
    above: dict = {}

    def root(node):
        while above.setdefault(node, node) != node:
            above[node] = node = above[above[node]]
        return node

    kind = pa.null()
    for batch in batches:
        kind = batch.schema.field("a").type
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = sorted((root(a), root(b)))
            above[b] = a
    if above:
        yield pa.RecordBatch.from_arrays(
            [pa.array(above, kind), pa.array(map(root, above), kind)], names=["node", "root"])
