"""Exact search for the vectors of highest inner product, by dual cover trees.

Queries and data are dealt into blocks, and every pair of blocks is one task.  It
builds a cover tree over each and descends both together.  A pair of nodes is left out
if even their closest possible members, by centres and covering radii, score less than
the worst k-th score among the node's queries.  A node's children are judged together, the
most promising first, and the leaves among them are scored at once.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolake.llm.common import read

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows of a block of queries or data, and of a tree's leaf.
BLOCK, LEAF = 4096, 8
# Centres tried, and children visited, at a time.
GROUP = 64


@dataclass
class Node:
    """Points within ``radius`` of ``centre``, and the nodes that they are split into."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    def outline(self) -> tuple[np.ndarray, np.ndarray]:
        """Centres and radii of the children."""
        return np.stack([c.centre for c in self.children]), np.array([c.radius for c in self.children])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def cover_tree(points: np.ndarray, rows: np.ndarray) -> Node:
    """A tree around the first of ``rows``; each node's children lie apart by more than their scale.

    That is half the scale of the level above.  The first point that no centre so far
    covers becomes the next centre.
    """
    centre = points[rows[0]]
    if len(rows) == 1:
        return Node(rows, centre, 0.0)
    node = Node(rows, centre, float(_distances(points[rows], centre[None]).max()))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    scale, rest = 2.0 ** (np.ceil(np.log2(node.radius)) - 1), rows
    while len(rest):
        near = _distances(points[rest], points[rest[:GROUP]]) <= scale
        np.fill_diagonal(near, True)
        centres: list[int] = []
        for i in range(near.shape[1]):
            if not near[i, centres].any():
                centres.append(i)
        near = near[:, centres]
        owner = np.where(near.any(axis=1), near.argmax(axis=1), len(centres))
        order = np.argsort(owner, kind="stable")
        *parts, rest = np.split(rest[order], np.searchsorted(owner[order], np.arange(1, len(centres) + 1)))
        node.children += [cover_tree(points, part) for part in parts]
    return node


def highest(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The ``k`` best scores and ids of ``data`` for each query, its own id left out.

    Ties go to the smaller id.  Where there are fewer than ``k``, scores end in -inf.  Also
    returns how many pairs were scored.
    """
    scores = np.full((len(queries), k), -np.inf)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    if not len(queries) or not len(data):
        return scores, ids, 0
    compared = 0

    def bounds(q: Node, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """No member of ``q`` scores more with a point within ``radii`` of ``centres``."""
        most = centres @ q.centre + np.linalg.norm(q.centre) * radii
        most += (np.linalg.norm(centres, axis=1) + radii) * q.radius
        return most + 1e-9 * (1 + np.abs(most))

    def score(q: np.ndarray, d: np.ndarray) -> None:
        nonlocal compared
        compared += len(q) * len(d)
        found = queries[q] @ data[d].T
        found[query_ids[q][:, None] == data_ids[d]] = -np.inf
        # Whatever reaches the k-th score so far, of old and new together, stays.
        least = scores[q, -1]
        if len(d) > k:
            least = np.maximum(least, -np.partition(-found, k - 1, axis=1)[:, k - 1])
        row, column = np.nonzero((found >= least[:, None]) & (found > -np.inf))
        if not len(row):
            return
        changed = np.unique(row)
        row = np.concatenate([row, np.repeat(changed, k)])
        all_scores = np.concatenate([found[row[:len(column)], column], scores[q[changed]].ravel()])
        all_ids = np.concatenate([data_ids[d[column]], ids[q[changed]].ravel()])
        order = np.lexsort([all_ids, -all_scores, row])
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = place < k
        scores[q[row[best]], place[best]] = all_scores[order][best]
        ids[q[row[best]], place[best]] = all_ids[order][best]

    outlines: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def visit(q: Node, d: Node) -> None:
        if not q.children and not d.children:
            score(q.rows, d.rows)
        elif q.children and (not d.children or 2 * q.radius >= d.radius):
            for child in q.children:
                if bounds(child, d.centre[None], np.array([d.radius]))[0] >= scores[child.rows, -1].min():
                    visit(child, d)
        else:
            if id(d) not in outlines:
                outlines[id(d)] = d.outline()
            most = bounds(q, *outlines[id(d)])
            order = np.argsort(-most)
            for first in range(0, len(order), GROUP):
                worst = scores[q.rows, -1].min()
                near = [d.children[i] for i in order[first:first + GROUP] if most[i] >= worst]
                if not near:
                    break
                leaves = [c.rows for c in near if not c.children]
                if leaves and not q.children:
                    score(q.rows, np.concatenate(leaves))
                for child in near:
                    if child.children or q.children:
                        visit(q, child)

    visit(cover_tree(queries, np.arange(len(queries))), cover_tree(data, np.arange(len(data))))
    return scores, ids, compared


def _matrix(vectors: pd.Series) -> np.ndarray:
    """One row per vector; shorter ones count as zero beyond their end."""
    width = max(map(len, vectors), default=0)
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_list()).astype(float) if len(vectors) else np.zeros((0, width))
    return np.array([np.pad(v, (0, width - len(v))) for v in vectors], dtype=float)


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0,
               id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows of highest inner product.

    Components become ``floor(scale * x)`` first, so scores are whole and exact.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.
    Vectors that are null, or hold a null or a component that is not finite, take no part,
    and neither do rows without an id.  A row that repeats an id is another candidate, but
    not for a query of its id.  An empty table gives an empty result.
    """
    x = F.transform(F.col(vector_col), lambda v: F.floor(v.cast("double") * scale).cast("double"))
    usable = F.forall(F.col(vector_col), lambda v: v.isNotNull() & ~F.isnan(v)
                      & (F.abs(v) < float("inf")))
    rows = vectors.filter(usable & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), x.alias("vector"), is_query.alias("query"))
    n, n_queries = rows.agg(F.count("*"), F.count_if("query")).first()
    data_blocks, query_blocks = -(-n // BLOCK) or 1, -(-n_queries // BLOCK) or 1

    def spread(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)).cast("array<long>"))))

    data = spread(rows.withColumn("query", F.lit(False)), "d", data_blocks, "q", query_blocks)
    queries = spread(rows.filter("query").dropDuplicates(["id"]), "q", query_blocks, "d", data_blocks)

    def search(block: pd.DataFrame) -> pd.DataFrame:
        asked = block[block["query"]]
        held = block[~block["query"]]
        ids = asked["id"].to_numpy()
        both = _matrix(pd.concat([asked["vector"], held["vector"]]))
        scores, found, _ = highest(both[:len(asked)], ids, both[len(asked):], held["id"].to_numpy(), k)
        real = scores > -np.inf
        return pd.DataFrame({"query_id": np.repeat(ids, real.sum(axis=1)), "vec_id": found[real],
                             "score": scores[real].astype("int64")})

    best = data.unionByName(queries).groupBy("q", "d").applyInPandas(
        search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches, among all embeddings, of each whose id is divisible by 50."""
    vectors = read(spark, root, "embeddings", ["vec_id", "embedding"])
    return top_scores(vectors, F.col("vec_id") % 50 == 0)
