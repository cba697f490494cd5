"""Near-duplicate embeddings by dual traversal of cover trees."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.llm.common import connected_components, read_table
from episodic.operators.joins import materialize

# Vectors in a block; two blocks meet in one task.
BLOCK = 4096
# A node with so few vectors is not divided further.
LEAF = 16


@dataclass
class Node:
    """A ball around one vector that covers ``members``; children have half its radius."""

    center: int
    reach: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)


def build_tree(x: np.ndarray, members: np.ndarray, radius: float = 2.0) -> Node:
    """Cover tree over unit vectors ``x[members]``; the first member is its center.

    Every level picks centers further apart than its radius and gives each
    vector to the first center that covers it; the next level halves the radius.
    """
    away = np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (x[members] @ x[members[0]])))
    node = Node(int(members[0]), float(away.max()), members)
    while radius > node.reach:
        radius /= 2
        if radius < 1e-6:
            return node  # copies of one vector
    left = members
    while len(members) > LEAF and len(left):
        near = 2.0 - 2.0 * (x[left] @ x[left[0]]) <= radius * radius
        near[0] = True
        node.children.append(build_tree(x, left[near], radius) if near.sum() > 1 else Node(int(left[0]), 0.0, left[:1]))
        left = left[~near]
    return node


def linked_leaves(x: np.ndarray, a: Node, b: Node, similarity: float):
    """Pairs of leaves that may hold vectors with at least this cosine.

    Two nodes are dropped together when their centers are further apart than
    the distance of that cosine plus both covering radii.
    """
    limit = np.sqrt(2.0 - 2.0 * similarity) + 1e-6
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        if not a.children and not b.children:
            yield a, b
            continue
        left, right = a.children or [a], b.children or [b]
        apart = np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (x[[n.center for n in left]] @ x[[n.center for n in right]].T)))
        near = apart <= limit + np.array([n.reach for n in left])[:, None] + np.array([n.reach for n in right])
        todo += [(left[i], right[j]) for i, j in np.argwhere(np.triu(near) if a is b else near).tolist()]


def block_links(x: np.ndarray, weight: np.ndarray, second: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector, copies counted by ``weight``, and the first vector of its component.

    With two blocks (``second`` is true for vectors of the other), only links
    between them count.
    """
    n = len(x)
    links, parent = np.zeros(n, np.int64), np.arange(n)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    first = build_tree(x, np.flatnonzero(~second))
    other = build_tree(x, np.flatnonzero(second)) if second.any() else first
    for a, b in linked_leaves(x, first, other, similarity):
        p, q = a.members, b.members
        near = x[p] @ x[q].T >= similarity
        if a is b:
            np.fill_diagonal(near, False)
        links[p] += near @ weight[q]
        if a is not b:
            links[q] += near.T @ weight[p]
        open_rows = near.any(axis=1)
        while open_rows.any():  # one component of this pair of leaves at a time
            rows = np.arange(len(p)) == open_rows.argmax()
            while True:
                columns = near[rows].any(axis=0)
                more = near[:, columns].any(axis=1)
                if (more == rows).all():
                    break
                rows = more | rows
            roots = {root(i) for i in [*p[rows].tolist(), *q[columns].tolist()]}
            parent[list(roots)] = min(roots)
            open_rows &= ~rows
    return links, np.array([root(i) for i in range(n)])


def link_embeddings(vectors: DataFrame, similarity: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Vectors (``vec_id``, ``embedding``, ``label``) with equal labels are linked
    if their cosine, in double precision, reaches ``similarity``.  Equal vectors
    of a label are one node with a count.  The nodes of a label are dealt into
    blocks of about ``BLOCK``, and each pair of blocks is searched in a task of
    its own by walking two cover trees together.  A task returns one row per
    linked node, its links there and one neighbour towards its component, never
    the pairs; the parts are summed and joined across tasks.

    Vectors with a null label, null vectors, those of length zero and those with
    null or non-finite components have no links.  Rows equal in all three
    columns count as one vector.  ``kept`` marks the smallest id of a component.
    """
    total = F.aggregate("embedding", F.lit(0.0), lambda a, v: a + v.cast("double") * v.cast("double"))
    rows = vectors.select("vec_id", "embedding", "label", total.alias("square")).withColumn(
        "valid", F.coalesce(F.col("label").isNotNull() & (F.col("square") > 0) & (F.col("square") < float("inf")), F.lit(False)))
    nodes = materialize(
        rows.where("valid").select("vec_id", "label", "embedding").distinct()
        .groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight")))
    blocks = nodes.groupBy("label", F.size("embedding").alias("width")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).alias("own")
    dealt = (
        nodes.withColumn("width", F.size("embedding")).join(blocks, ["label", "width"]).select("*", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("label", "width", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                (F.col("own") > F.col("other")).alias("second"), "node", "weight", "embedding")
        # the join above may leave all pairs of blocks of a label in one partition
        .repartition("label", "width", "i", "j"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        x = np.stack(group["embedding"]).astype(np.float64)
        x /= np.sqrt((x * x).sum(axis=1))[:, None]
        second, node = group["second"].to_numpy(), group["node"].to_numpy()
        if group["i"][0] != group["j"][0] and second.all() | (~second).all():
            return pd.DataFrame({"node": node[:0], "n": node[:0], "towards": node[:0]})
        links, first = block_links(x, group["weight"].to_numpy(), second, similarity)
        found = links > 0
        return pd.DataFrame({"node": node[found], "n": links[found], "towards": node[first[found]]})

    found = materialize(dealt.groupBy("label", "width", "i", "j").applyInPandas(search, "node long, n long, towards long"))
    links = materialize(found.groupBy("node").agg(F.sum("n").alias("n")))
    roots = materialize(connected_components(found.select(F.col("node").alias("a"), F.col("towards").alias("b"))))
    classes = materialize(nodes.join(links, "node", "left").join(roots, "node", "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("component_id")))
    return (
        rows.join(classes, ["label", "embedding"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce(F.when(F.col("valid"), F.col("component_id")), "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components over the whole ``embeddings`` table."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))
