"""Traversal of chains in which each node has at most one successor.

Following one link per join would take as many joins as the longest chain has nodes. Instead:

1. Nodes with similar names, which tend to be adjacent, are grouped into bounded batches, and
   each batch contracts its non-branching paths into *runs*.
2. The much smaller graph of runs is traversed by pointer doubling (Wyllie, 1979), so the number
   of joins is logarithmic in the longest chain's length, even if nothing could be contracted.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from siftwell.operators.joins import lookup_join_materialized
from siftwell.runtime import materialize
from siftwell.session import arrow_batches_within

# A Python worker holds several copies of each batch of links. With long names, batches would reach Spark's 64 MB limit.
LINK_BATCH_BYTES = 4 * 1024 * 1024

_RUN_COLUMNS = "node string, head string, position long, exit string"
_RUN_SCHEMA = pa.schema(
    {
        "node": pa.string(),
        "head": pa.string(),
        "position": pa.int64(),
        "exit": pa.string(),
    }
)


def traverse_chains(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``(root, step, node)`` for every node on the chain from each distinct root, with 1-based steps.

    ``links`` has one ``(node, next)`` row per existing node, and ``roots`` has a ``root`` column; all
    three are strings. A chain ends at a null ``next``, or before a node that does not exist or that
    it has already visited. Chains may share nodes and have no length limit.
    """
    roots = roots.select("root").distinct()
    with arrow_batches_within(links.sparkSession, LINK_BATCH_BYTES):
        runs = materialize(_contract_runs(links, roots))
    visits = lookup_join_materialized(
        _traverse_runs(runs, roots), runs.drop("exit"), ["head"]
    )
    return visits.select(
        "root", (col("before") + col("position")).alias("step"), "node"
    )


def _contract_runs(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each node with its run's ``head`` and its ``position``; a run's last node also has the ``exit``."""
    targets = links.select(col("next").alias("node")).union(roots).dropna()
    with_in_degree = links.join(
        targets.groupBy("node").agg(count("*").alias("entries")), "node"
    )
    return (
        with_in_degree.select("node", "next", "entries")
        .orderBy("node")
        .mapInArrow(_fuse_batches, _RUN_COLUMNS)
    )


def _fuse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, next_nodes, in_degrees = (column.to_pylist() for column in batch.columns)
        successors, batch_targets = dict(zip(nodes, next_nodes)), set(next_nodes)
        # A node extends a run if its only incoming link is from this batch, so chains always enter a run at its head.
        interior = {
            node
            for node, in_degree in zip(nodes, in_degrees)
            if in_degree == 1 and node in batch_targets
        }
        records = []
        for head in (node for node in nodes if node not in interior):
            node, position = head, 1
            while successors[node] in interior:
                records.append({"node": node, "head": head, "position": position})
                node, position = successors[node], position + 1
            records.append(
                {
                    "node": node,
                    "head": head,
                    "position": position,
                    "exit": successors[node],
                }
            )
        yield pa.RecordBatch.from_pylist(records, _RUN_SCHEMA)


def _traverse_runs(runs: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``(root, head, hops, before)`` for each run on a chain; ``before`` counts the preceding nodes."""
    jumps = runs.dropna(subset="exit").select(
        "head", col("exit").alias("to"), col("position").alias("nodes")
    )
    zero = lit(0).cast("long")
    visits = roots.select(
        "root", col("root").alias("head"), zero.alias("hops"), zero.alias("before")
    )
    stride = 1
    while True:
        next_visits = lookup_join_materialized(visits, jumps, ["head"]).select(
            "root", "to", col("hops") + stride, col("before") + col("nodes")
        )
        # Keep only the first visit to each run, so that traversal terminates on cycles.
        visits = materialize(
            visits.union(next_visits)
            .groupBy("root", "head")
            .agg(F.min("hops").alias("hops"), F.min("before").alias("before"))
        )
        stride *= 2
        if visits.filter(col("hops") == stride - 1).isEmpty():
            return visits
        next_jumps = jumps.toDF("to", "beyond", "more_nodes")
        doubled = lookup_join_materialized(jumps, next_jumps, ["to"]).select(
            "head", "beyond", col("nodes") + col("more_nodes")
        )
        jumps = materialize(doubled.toDF("head", "to", "nodes"))
