"""Connected components by star contraction.

Every step replaces the edges of a node by edges to its smallest neighbour, in
turn for its larger and its smaller neighbours.  Components shrink to stars
around their smallest node in a number of steps that grows with the logarithm of
the longest path, so chains of any length settle quickly and no limit is needed.
Minima are partial aggregates, so a node with very many neighbours costs one row
per task, and pairs of neighbours are never listed.  Each step is checkpointed in
the shared folder: a lost executor costs one step at most.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)


#: Rows of an intermediate table for each of its partitions.
_PARTITION_ROWS = 100_000


def settled(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a table and count its rows; a small table ends in few partitions, so
    that later steps don't spread a handful of rows over thousands of tasks."""
    df = df.checkpoint(eager=True)
    rows = df.count()
    return df.coalesce(rows // _PARTITION_ROWS + 1), rows


def component_labels(edges: DataFrame) -> DataFrame:
    """Components of a graph given as two columns of nodes (of one orderable type).

    Returns (node, component) for every node but the smallest of each component;
    ``component`` is that smallest node.  Edges with a NULL end and loops are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    pairs = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    pairs, rows = settled(pairs.distinct())
    before, step = None, 0
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first()
        if state == before or not state[0]:
            return pairs
        before, step = state, step + 1
        log.info("components step %d: %d edges", step, state[0])
        # No union and, after joins, one partition again: a small graph is never shuffled.
        both = pairs.select(F.inline(F.array(F.struct("node", "component"), F.struct(F.col("component").alias("node"), F.col("node").alias("component")))))
        lowest = both.groupBy("node").agg(F.min("component").alias("_low"))
        large = (
            both.where("component > node")
            .join(lowest, "node")
            .select(F.col("component").alias("node"), F.least("node", "_low").alias("component"))
        )
        large = large.coalesce(1) if rows < _PARTITION_ROWS else large
        lowest = large.groupBy("node").agg(F.min("component").alias("_low"))
        small = large.join(lowest, "node").select(
            F.explode(F.array("node", "component")).alias("node"), F.col("_low").alias("component")
        )
        small = small.coalesce(1) if rows < _PARTITION_ROWS else small
        pairs, rows = settled(small.where("node != component").distinct())


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Nodes are joined when they share a link value (a person, a review id, ...),
    and transitively.  ``nodes``: one column ``node``; ``links``: (node, link).
    Returns (node, component) with component = the smallest node of the component;
    nodes without links are their own component."""
    ensure_checkpoint_dir(nodes.sparkSession)
    shared = links.join(nodes, on="node", how="left_semi").distinct().checkpoint(eager=True)
    hubs = shared.groupBy("link").agg(F.min("node").alias("_hub"))
    labels = component_labels(shared.join(hubs, on="link").select("node", "_hub"))
    return nodes.distinct().join(labels, on="node", how="left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
