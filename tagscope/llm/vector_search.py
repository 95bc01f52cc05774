"""Exact search for the vectors with the highest inner products, in M-trees.

An M-tree needs distances.  Each vector therefore gets one more component that makes all vectors equally long;
for a query, whose extra component is 0, a smaller distance then means a higher inner product.

The vectors are dealt evenly over parts, whatever repeats among them.  Each part is one tree, stored as rows: a
node has a centre, a covering radius and the distance to its parent's centre, and a leaf holds a page of vectors.
Every query visits the nodes of a part from the nearest on.  It stops at the first that can't hold a better match,
and uses the stored parent distances to pass over nodes without computing their distance.

Queries meet the trees in blocks, so neither has to fit into memory as a whole, and only each part's best matches
are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table, store

TOP = 10
QUERY_STEP = 100
SCALE = 1024
PART_ROWS, BLOCK_QUERIES = 20_000, 1000
PAGE_ROWS, FAN_OUT = 128, 16
NODE_COLUMNS = "part int, node int, parent int, centre binary, radius double, parent_distance double, ids binary, vectors binary"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector``: each component times 1024, rounded down; vectors with missing or infinite parts go."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return vectors.where("vec_id is not null and embedding is not null").where(usable).select("vec_id", scaled.alias("vector"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal length, filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=-1))


def grow_tree(points: np.ndarray, page_rows: int = PAGE_ROWS, fan_out: int = FAN_OUT) -> Iterator[tuple]:
    """``node, parent, centre, radius, parent_distance, members`` for every node; inner nodes list no members."""
    waiting, count = [(-1, None, np.arange(len(points)))], 0
    while waiting:
        parent, above, members = waiting.pop()
        centre = points[members].mean(axis=0)
        radius = float(_distances(points[members], centre).max())
        distance = 0.0 if above is None else float(_distances(above, centre))
        node, count = count, count + 1
        if len(members) <= page_rows:
            yield node, parent, centre, radius, distance, members
            continue
        yield node, parent, centre, radius, distance, members[:0]
        pivots = points[members[:: -(-len(members) // fan_out)]]
        nearest = np.argmin((pivots**2).sum(axis=1) - 2 * points[members] @ pivots.T, axis=1)
        groups = [members[nearest == i] for i in range(len(pivots))]
        if max(map(len, groups)) > 0.9 * len(members):  # mostly copies of one vector: any even cut will do
            groups = np.array_split(members[np.argsort(nearest, kind="stable")], fan_out)
        waiting += [(node, centre, g) for g in groups if len(g)]


def index_vectors(vectors: DataFrame, width: int, longest: float, parts: int) -> DataFrame:
    """The nodes of all trees.  ``longest`` is the greatest squared length of any vector."""

    def build(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        exact = _matrix(part["vector"], width)
        ids = part["vec_id"].to_numpy(np.int64)
        lengths = (exact.astype(float) ** 2).sum(axis=1)
        points = np.column_stack([exact, np.sqrt(np.maximum(longest - lengths, 0))])
        rows = [
            (key[0], node, parent, centre.tobytes(), radius, distance, ids[m].tobytes(), exact[m].tobytes())
            for node, parent, centre, radius, distance, m in grow_tree(points)
        ]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in NODE_COLUMNS.split(", ")])

    dealt = vectors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    return store(dealt.groupBy("part").applyInPandas(build, NODE_COLUMNS), "vector-index")


class Tree:
    """One part's nodes, ready for searching."""

    def __init__(self, nodes: pd.DataFrame, width: int):
        nodes = nodes.sort_values("node")
        self.centres = np.array([np.frombuffer(c) for c in nodes["centre"]])
        self.radii, self.parent_distances = nodes["radius"].to_numpy(), nodes["parent_distance"].to_numpy()
        self.ids = [np.frombuffer(x, np.int64) for x in nodes["ids"]]
        self.pages = [np.frombuffer(x, np.int64).reshape(-1, width) for x in nodes["vectors"]]
        children = nodes.groupby("parent")["node"].apply(np.array).to_dict()
        self.children = [children.get(n, np.empty(0, int)) for n in range(len(nodes))]

    def search(self, query_id: int, query: np.ndarray, longest: float, top: int) -> list[tuple[int, int]]:
        """The ``top`` highest ``(score, -vec_id)`` of the part, the query's own row left out."""
        point = np.append(query, 0.0)
        reach = float(query.astype(float) @ query) + longest  # squared distance = reach - 2 * score
        slack = 1e-9 * (1 + reach)
        best: list[tuple[int, int]] = []
        limit = np.inf
        root = float(_distances(self.centres[0], point))
        queue = [(max(root - self.radii[0], 0.0), 0, root)]
        while queue:
            least, node, distance = heapq.heappop(queue)
            if least**2 > limit + slack:
                break
            if len(self.ids[node]):
                scores = self.pages[node] @ query
                best += [(int(s), -int(i)) for s, i in zip(scores, self.ids[node]) if i != query_id]
                best = heapq.nlargest(top, best)
                if len(best) == top:
                    limit = reach - 2 * best[-1][0]
                continue
            near = self.children[node]
            bound = np.abs(distance - self.parent_distances[near]) - self.radii[near]
            near = near[np.maximum(bound, 0) ** 2 <= limit + slack]
            exact = _distances(self.centres[near], point)
            for child, d in zip(near, exact):
                queue_least = max(float(d - self.radii[child]), 0.0)
                if queue_least**2 <= limit + slack:
                    heapq.heappush(queue, (queue_least, int(child), float(d)))
        return best


def highest_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``top`` highest inner products, ties to the smaller id.

    Both tables hold ``vec_id`` and ``vector`` (whole numbers whose products fit 64 bits; shorter vectors are
    filled up with zeros).  A query is not matched with rows of its own id; with fewer rows it gets them all.
    """
    vectors = store(vectors, "vectors")
    squared = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    rows, width, longest = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(squared)).first()
    width, longest, parts = width or 0, longest or 0.0, 8 + rows // PART_ROWS
    index = index_vectors(vectors, width, longest, parts)
    queries = store(queries, "queries")
    blocks = 1 + queries.count() // BLOCK_QUERIES
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("part", every(parts))

    def search(asked: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(nodes):
            tree = Tree(nodes, width)
            for query_id, query in zip(asked["vec_id"], _matrix(asked["vector"], width)):
                found += [(query_id, -i, score) for score, i in tree.search(query_id, query, longest, top)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    pairs = asked.groupBy("part", "block").cogroup(index.withColumn("block", every(blocks)).groupBy("part", "block"))
    found = pairs.applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = whole_vectors(read_table(spark, base_dir, "embeddings"))
    return highest_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
