"""Nearest neighbours by cosine, with a vantage-point tree per shard of vectors.

A tree splits its vectors by their distance to a vantage point. The triangle
inequality then bounds how near a branch can be to a query, and branches that
cannot improve the result are skipped. ``factor`` stretches that bound: one is
exact, more skips more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import corpus

NEIGHBOURS = 5
QUERY_STEP = 50
SHARD_ROWS = 16_384
LEAF_ROWS = 256
#: Rounding error that distances between unit vectors may carry.
SLACK = 1e-6
#: The same for cosines.
ROUNDING = 1e-9


@dataclass
class Branch:
    """A leaf, or a vantage point with an inner and an outer branch and their ranges of distance to it."""

    rows: np.ndarray
    point: int = -1
    sides: tuple = ()


def grown(unit: np.ndarray, rows: np.ndarray) -> Branch:
    if len(rows) <= LEAF_ROWS:
        return Branch(rows)
    point = int(rows[0])
    away = np.sqrt(np.maximum(0, 2 - 2 * unit[rows] @ unit[point]))
    order = np.argsort(away, kind="stable")
    halves = np.array_split(order, 2)
    return Branch(rows[:0], point, tuple((grown(unit, rows[h]), away[h[0]], away[h[-1]]) for h in halves))


class Tree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, first = np.unique(ids, return_index=True)
        self.vectors = vectors[first]
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))
        self.unit = self.vectors / self.norms[:, None]
        self.root = grown(self.unit, np.arange(len(self.ids)))

    def nearest(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, ...]:
        """Query row, vec_id and cosine of the ``k`` nearest vectors of each query."""
        norms = np.sqrt((queries**2).sum(axis=1))
        unit = queries / norms[:, None]
        best = np.full((len(queries), k), -np.inf)
        who = np.full((len(queries), k), -1)

        def look(rows: np.ndarray, active: np.ndarray) -> None:
            near = unit[active] @ self.unit[rows].T + ROUNDING >= best[active, -1][:, None]
            q, r = np.nonzero(near & (self.ids[rows][None, :] != ids[active][:, None]))
            q, r = active[q], rows[r]
            score = (queries[q] * self.vectors[r]).sum(axis=1) / (norms[q] * self.norms[r])
            held, place = np.nonzero(who[active] >= 0)
            q, r, score = np.append(q, active[held]), np.append(r, who[active][held, place]), np.append(score, best[active][held, place])
            order = np.lexsort((r, -score, q))
            q, r, score = q[order], r[order], score[order]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            top = rank < k
            best[q[top], rank[top]], who[q[top], rank[top]] = score[top], r[top]

        def search(branch: Branch, active: np.ndarray) -> None:
            if not len(active):
                return
            if branch.point < 0:
                look(branch.rows, active)
                return
            away = np.sqrt(np.maximum(0, 2 - 2 * unit[active] @ self.unit[branch.point]))
            bounds = np.array([np.maximum(0, np.maximum(low - away, away - high)) for _, low, high in branch.sides])
            outer_first = bounds[1] < bounds[0]
            for turn in (0, 1):
                for side in (0, 1):
                    reach = np.sqrt(np.maximum(0, 2 - 2 * np.maximum(best[active, -1], -1)))
                    mine = outer_first == (side != turn)
                    search(branch.sides[side][0], active[mine & (factor * bounds[side] <= reach + SLACK)])

        search(self.root, np.arange(len(queries)))
        q, place = np.nonzero(who >= 0)
        return ids[q], self.ids[who[q, place]], best[q, place]


def matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(column), -1)


def searcher(k: int, factor: float) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shard and length, a shard's vectors before the queries put to it."""
        held: list[tuple[np.ndarray, np.ndarray]] = []
        tree, current = None, None
        for batch in batches:
            group = np.stack([batch.column(c).to_numpy() for c in ("shard", "length", "query")], axis=1)
            cuts = [0, *(np.flatnonzero((group[1:] != group[:-1]).any(axis=1)) + 1).tolist(), len(group)]
            for lo, hi in zip(cuts, cuts[1:], strict=False):
                if lo == hi:
                    continue
                part, (shard, length, query) = batch.slice(lo, hi - lo), group[lo].tolist()
                if (shard, length) != current:
                    held, tree, current = [], None, (shard, length)
                rows = part.column("vec_id").to_numpy(), matrix(part.column("vector"))
                if not query:
                    held.append(rows)
                elif held or tree:
                    tree = tree or Tree(*map(np.concatenate, zip(*held, strict=True)))
                    held = []
                    found = tree.nearest(*rows, k, factor)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, factor: float = 1.0, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` vectors of largest cosine for each query, ties to the smaller vec_id.

    Both tables have vec_id and embedding; other columns are ignored. A query
    never finds its own vec_id. Returns query_id, rank from 1, vec_id and score
    (the cosine in double precision). Rows with a null id take no part, nor do
    vectors that are null, empty or zero or hold a null or non-finite component;
    vectors of different lengths are not compared. Rows repeated with one vec_id
    count once. ``factor`` over 1 trades recall for speed.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    clean = lambda frame: frame.select(frame["vec_id"].cast("long"), frame["embedding"].cast("array<double>").alias("vector")).where(F.col("vec_id").isNotNull() & usable)
    vectors, queries = clean(vectors), clean(queries).dropDuplicates(["vec_id"])
    shards = -(-vectors.count() // shard_rows) or 1
    length = F.size("vector").alias("length")
    placed = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), length, F.lit(0).alias("query"), "vec_id", "vector")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), length, F.lit(1).alias("query"), "vec_id", "vector")
    found = (
        placed.unionByName(asked)
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", "length", "query")
        .mapInArrow(searcher(k, factor), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    vectors = corpus(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
