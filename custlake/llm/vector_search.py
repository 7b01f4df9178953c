"""Exact top-k search by inner product with a dual traversal of cover trees.

Vectors are grouped in balls around a bounded number of centres. Every query is
first searched in its own ball; the kth score found there tells which other
balls can still hold a better partner, and only those are searched as well. A
task indexes some queries and some vectors of one ball in cover trees and walks
the two together. A pair of nodes is passed over when even its best possible
product, given both covering radii, is below the worst kth score among the
queries of the query node. The best of all balls are merged per query at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.llm.common import written

#: Vectors of either side that a task indexes.
BLOCK_CANDIDATES = 8192
BLOCK_QUERIES = 1024
#: Nodes of fewer vectors are not divided.
LEAF_VECTORS = 128
#: Balls that the vectors are grouped in, at most. Tasks are sent their centres, so this bounds what is sent.
BALLS = 256
#: Vectors that the centre of each ball is chosen from.
DRAWN_PER_BALL = 4
TOP = 5
#: Stands for a score that is not known; lower than any score.
NONE = -(2**62)
#: Rounding errors of a product, as a share of the product of both lengths.
ROUNDING = 1e-9


@dataclass
class Node:
    """A ball around a centre that covers its vectors, and the smaller balls in it."""

    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, members: np.ndarray | None = None) -> Node:
    """Index vectors (one per row). The centres of children lie more than half the node's radius apart."""
    members = np.arange(len(vectors)) if members is None else members
    centre = vectors[members[0]]
    far = np.sqrt(((vectors[members] - centre) ** 2).sum(axis=1))
    node = Node(centre, float(far.max()), members)
    if len(members) <= LEAF_VECTORS or node.radius == 0:
        return node
    left, centres = members, []
    while len(left) and len(centres) < max(2, 2 * len(members) // LEAF_VECTORS):
        centres.append(left[0])
        left = left[((vectors[left] - vectors[left[0]]) ** 2).sum(axis=1) > (node.radius / 2) ** 2]
    # Spread vectors would need a ball each: then the nearest of the centres takes those left over.
    points = vectors[centres]
    nearest = (-2 * vectors[members] @ points.T + (points**2).sum(axis=1)).argmin(axis=1)
    balls = [members[nearest == i] for i in range(len(centres))]
    if len(centres) > 1:
        node.children = [cover_tree(vectors, ball) for ball in balls if len(ball)]
    return node


class Search:
    """The best candidates of every query so far, best first, ties to the smaller id.

    Candidates that score below a query's floor are of no interest.
    """

    def __init__(
        self, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
    ):
        self.queries, self.query_ids, self.floors, self.vectors, self.ids = queries, query_ids, floors, vectors, ids
        self.scores = np.full((len(queries), k), NONE)
        self.partners = np.zeros((len(queries), k), np.int64)

    def least(self, asking: np.ndarray) -> np.ndarray:
        """What a candidate must score to be among the best of each query."""
        return np.maximum(self.scores[asking, -1], self.floors[asking])

    def compare(self, asking: np.ndarray, among: np.ndarray) -> None:
        scores = np.rint(self.queries[asking] @ self.vectors[among].T).astype(np.int64)
        scores[self.query_ids[asking][:, None] == self.ids[among][None, :]] = NONE
        good = (scores >= self.least(asking)[:, None]) & (scores > NONE)
        rows, columns = good.any(axis=1), good.any(axis=0)
        asking, scores = asking[rows], np.where(good, scores, NONE)[np.ix_(rows, columns)]
        scores = np.concatenate([self.scores[asking], scores], axis=1)
        partners = np.broadcast_to(self.ids[among[columns]], (len(asking), columns.sum()))
        partners = np.concatenate([self.partners[asking], partners], axis=1)
        best = np.lexsort((partners, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[asking] = np.take_along_axis(scores, best, axis=1)
        self.partners[asking] = np.take_along_axis(partners, best, axis=1)

    def walk(self, asking: Node, among: Node) -> None:
        """Search the pair of nodes, unless its best possible product is too small."""
        lengths = np.linalg.norm(asking.centre), np.linalg.norm(among.centre)
        reach = lengths[0] * among.radius + lengths[1] * asking.radius + asking.radius * among.radius
        most = float(asking.centre @ among.centre) + reach + ROUNDING * (lengths[0] * lengths[1] + reach)
        if most < self.least(asking.members).min():
            return
        if not asking.children and not among.children:
            self.compare(asking.members, among.members)
        elif among.children and (not asking.children or among.radius >= asking.radius):
            for child in sorted(among.children, key=lambda c: -float(asking.centre @ c.centre)):
                self.walk(asking, child)
        else:
            for child in asking.children:
                self.walk(child, among)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query ids, candidate ids, scores)."""
        row, column = np.nonzero(self.scores > NONE)
        return self.query_ids[row], self.partners[row, column], self.scores[row, column]


def _matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), size)


def _searched(k: int):
    def search(block: pa.Table) -> pa.Table:
        vectors = _matrix(block["vector"], block["size"][0].as_py())
        ids, floors = block["vec_id"].to_numpy(), block["floor"].to_numpy()
        asks = block["asks"].to_numpy().astype(bool)
        if asks.all() or not asks.any():
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        state = Search(vectors[asks], ids[asks], floors[asks], vectors[~asks], ids[~asks], k)
        state.walk(cover_tree(state.queries), cover_tree(state.vectors))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), state.found(), strict=True)))

    return search


def _search_balls(asking: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The best partners of each query (vec_id, vector, size, floor) in the ball that its row names.

    Large balls, and balls that many queries ask for, are dealt out in blocks.
    """

    def blocks(rows: DataFrame, most: int, name: str) -> DataFrame:
        return rows.groupBy("size", "ball").agg(F.expr(f"1 + count(*) div {most}").alias(name))

    dealt = blocks(asking, BLOCK_QUERIES, "_q").join(blocks(vectors, BLOCK_CANDIDATES, "_c"), ["size", "ball"])

    def side(rows: DataFrame, asks: bool) -> DataFrame:
        own, other = ("q", "c") if asks else ("c", "q")
        return rows.join(dealt, ["size", "ball"]).select(
            "size",
            "ball",
            "vec_id",
            "vector",
            "floor",
            F.lit(asks).alias("asks"),
            F.pmod(F.xxhash64("vec_id"), f"_{own}").alias(own),
            F.explode(F.expr(f"sequence(0L, _{other} - 1)")).alias(other),
        )

    both = side(asking, True).unionByName(side(vectors.withColumn("floor", F.lit(NONE)), False))
    return both.groupBy("size", "ball", "q", "c").applyInArrow(_searched(k), "query_id long, vec_id long, score long")


def _far_apart(points: np.ndarray, n: int) -> np.ndarray:
    """At most ``n`` of the points, each as far as possible from those before it, so that balls around them are small."""
    chosen = [0]
    distance = np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < n and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


def _centres(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The balls' centres, by vector length: about one for every block of vectors, BALLS at most.

    They are chosen from a few times as many vectors, drawn by hash, so that copies count once.
    """
    n = min(BALLS, 1 + vectors.count() // BLOCK_CANDIDATES)
    drawn = F.xxhash64("vector")
    rows = vectors.groupBy(F.pmod(drawn, F.lit(DRAWN_PER_BALL * n))).agg(F.min_by("vector", drawn)).collect()
    alike: dict[int, list] = {}
    for _, vector in rows:
        alike.setdefault(len(vector), []).append(vector)
    return {size: _far_apart(np.array(of_size), -(-n * len(of_size) // len(rows))) for size, of_size in alike.items()}


def _in_balls(vectors: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """Add the ball of the nearest centre, and the distance to it. Lengths without a centre form a ball -1 each."""

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            ball, distance = np.full(len(sizes), -1), np.zeros(len(sizes))
            for size in set(sizes.tolist()) & set(centres):
                rows = np.flatnonzero(sizes == size)
                mine = _matrix(batch["vector"].take(pa.array(rows)), size)
                points = centres[size]
                nearest = (-2 * mine @ points.T + (points**2).sum(axis=1)).argmin(axis=1)
                ball[rows] = nearest
                distance[rows] = np.linalg.norm(mine - points[nearest], axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ball, pa.int64()), pa.array(distance)], [*batch.schema.names, "ball", "distance"]
            )

    schema = "vec_id long, vector array<double>, size int, asks boolean, ball long, distance double"
    return vectors.mapInArrow(assigned, schema)


def _other_balls(
    queries: DataFrame, centres: dict[int, np.ndarray], radii: dict[tuple[int, int], float]
) -> DataFrame:
    """Each query once for every ball but its own that can hold a product of its floor or more."""

    def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, own, floors = (batch[name].to_numpy() for name in ("size", "ball", "floor"))
            for size in set(sizes.tolist()) & set(centres):
                rows = np.flatnonzero(sizes == size)
                mine = _matrix(batch["vector"].take(pa.array(rows)), size)
                numbers = np.array([n for n in range(len(centres[size])) if (size, n) in radii])
                points = centres[size][numbers]
                radius = np.array([radii[size, n] for n in numbers.tolist()])
                lengths = np.linalg.norm(mine, axis=1)[:, None]
                rounding = ROUNDING * lengths * (np.linalg.norm(points, axis=1) + radius)
                most = mine @ points.T + lengths * radius + rounding
                row, ball = np.nonzero((most >= floors[rows][:, None]) & (numbers != own[rows][:, None]))
                chosen = batch.select(["vec_id", "vector", "size", "floor"]).take(pa.array(rows[row]))
                yield pa.RecordBatch.from_arrays(
                    [*chosen.columns, pa.array(numbers[ball], pa.int64())], [*chosen.schema.names, "ball"]
                )

    return queries.mapInArrow(reached, "vec_id long, vector array<double>, size int, floor long, ball long")


def top_products(vectors: DataFrame, is_query: F.Column, k: int = TOP) -> DataFrame:
    """The ``k`` best partners of each query among all other rows of ``vectors``.

    ``vectors`` holds vec_id and vector (an array of whole numbers whose
    products stay exact in doubles); rows where ``is_query`` holds are the
    queries. Rows that share a query's vec_id are not its partners, and only
    vectors of one length are compared. Returns query_id, rank (from 1),
    vec_id and score; ties go to the smaller vec_id. A query row that is
    repeated counts once, a repeated partner as often as it occurs. Rows
    without a vec_id or vector take no part.
    """
    known = vectors.filter("vec_id IS NOT NULL AND vector IS NOT NULL").select(
        F.col("vec_id").cast("long"),
        F.col("vector").cast("array<double>"),
        F.size("vector").alias("size"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    centres = _centres(known)
    placed = written(_in_balls(known, centres), "vectors-in-balls")
    queries = placed.filter("asks").select("vec_id", "vector", "size", "ball").distinct()
    rank = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")

    near = written(_search_balls(queries.withColumn("floor", F.lit(NONE)), placed, k), "near-partners")
    floors = (
        near.withColumn("rank", rank).filter(F.col("rank") == k)
        .select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    )
    # One row per ball.
    balls = placed.filter("ball >= 0").groupBy("size", "ball").agg(F.max("distance")).collect()
    asking = queries.join(floors, "vec_id", "left").fillna({"floor": NONE})
    wider = written(_other_balls(asking, centres, {(r[0], r[1]): r[2] for r in balls}), "queries-by-ball")
    found = near.unionByName(_search_balls(wider, placed, k))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(embeddings: DataFrame) -> DataFrame:
    """The five best partners of every fiftieth embedding, by the product of their scaled components.

    Components become floor(256 * x). Embeddings that are null, or hold a
    null or a value that is not finite, take no part, nor do rows without a vec_id.
    """
    values = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = values.filter(F.col("vec_id").isNotNull() & finite).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * 256))
    )
    return top_products(whole, F.col("vec_id") % 50 == 0)
