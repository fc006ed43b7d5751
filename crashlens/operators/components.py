"""Connected components of a large undirected graph, by contraction.

Every task joins up the links it holds and names each node after the least node
it reaches there.  A node that several tasks saw may have several names; the
least one becomes its own, and links between its names form the next, much
smaller graph.  That graph is contracted in turn until one task can hold it
(``TASK_LINKS``).  The names are then replaced from the last level back to the
first.

A star or a clique of any size is gone after one level, since each task reduces
it to at most one name.  Long chains shrink by a constant share per level,
because from the second level on nodes are ordered by a hash that changes with
the level.  Each level's names are checkpointed to the session's checkpoint
folder, which cuts the lineage so a lost executor recomputes one level, not all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.matching import join_spreading_hot_keys
from crashlens.sources.storage import ensure_checkpoint_dir

#: Links that a task joins up at once, 16 bytes each; also bounds the one list of names that is broadcast.
TASK_LINKS = 1 << 18


def first_reachable(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For every node number, the least number that the links ``one[i] - other[i]`` reach from it."""
    least = np.arange(max(one.max(initial=-1), other.max(initial=-1)) + 1)
    while len(one):
        low = np.minimum(one, other)
        np.minimum.at(least, one, low)
        np.minimum.at(least, other, low)
        while not np.array_equal(least, least[least]):
            least = least[least]
        one, other = least[one], least[other]
        apart = one != other
        one, other = one[apart], other[apart]
    return least


def _ranks(nodes: np.ndarray, level: int) -> np.ndarray:
    """The order of nodes at a level: their own at first, then that of a hash (a bijection, so no ties)."""
    if not level:
        return nodes
    mixed = (nodes.view(np.uint64) + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def _named(links: DataFrame, level: int, task_links: int) -> DataFrame:
    """``node, rank, name`` of every node in each task's links ``a, b``, ``task_links`` at a time."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), task_links):
                part = batch.slice(at, task_links)
                if size + len(part) > task_links:
                    yield tuple(np.concatenate(column) for column in zip(*held))
                    held, size = [], 0
                held.append(tuple(column.to_numpy() for column in part.columns))
                size += len(part)
        if size:
            yield tuple(np.concatenate(column) for column in zip(*held))

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ends in chunks(batches):
            nodes, number = np.unique(np.concatenate(ends), return_inverse=True)
            order = np.argsort(_ranks(nodes, level))
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            name = nodes[order][first_reachable(*place[number].reshape(2, -1))][place]
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(_ranks(name, level)), pa.array(name)], ["node", "rank", "name"])

    return links.mapInArrow(join_up, "node long, rank long, name long")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", task_links: int = TASK_LINKS) -> DataFrame:
    """Map every node that has an edge to its component's smallest node.

    Nodes are whole numbers.  Returns ``node, component``; isolated nodes (no
    edge, or only one to themselves) are not listed, nor are edges with a null end.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select(F.col(src).cast("long").alias("a"), F.col(dst).cast("long").alias("b")).filter("a != b")
    levels = []
    while True:
        seen = _named(links, len(levels), task_links).groupBy("node")
        names = seen.agg(F.min_by("name", "rank").alias("component"), F.collect_set("name").alias("names")).checkpoint()
        levels.append(names.select("node", "component"))
        several = names.filter(F.size("names") > 1).select(F.explode("names").alias("a"), F.col("component").alias("b"))
        links = several.filter("a != b")
        left = links.count()
        if left <= task_links:
            break
    groups = levels[0]
    for level in levels[1:]:
        groups = _renamed(groups, level, join_spreading_hot_keys)
    if left:
        last = _named(links.repartition(1), 0, task_links).select("node", F.col("name").alias("component"))
        groups = _renamed(groups, F.broadcast(last), DataFrame.join)
    if len(levels) > 1:  # names were chosen by hash
        least = groups.groupBy("component").agg(F.min("node").alias("node"))
        groups = _renamed(groups, least.select(F.col("component").alias("node"), F.col("node").alias("component")), join_spreading_hot_keys)
    return groups


def _renamed(groups: DataFrame, names: DataFrame, join) -> DataFrame:
    """``groups`` with each component replaced by what ``names`` maps it to, if anything."""
    new = names.select(F.col("node").alias("component"), F.col("component").alias("_new"))
    return join(groups, new, "component", "left").select("node", F.coalesce("_new", "component").alias("component"))
