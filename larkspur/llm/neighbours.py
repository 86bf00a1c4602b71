"""Approximate nearest neighbours over learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into parts of equal size, and a small softmax classifier
learns in which parts the neighbours of a vector lie. Every vector is filed under its most probable part. A query
visits its most probable parts, as many as the sample needed for the wanted recall, and the vectors found there are
ranked by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from larkspur.workspace import checkpoint_root

CELL_ROWS = 16_384


@dataclass(frozen=True)
class PartitionRouter:
    """The classifier (weights with a last row for the constant) and the number of parts that a query visits."""
    weights: np.ndarray
    visits: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, the most probable first."""
        return np.argsort(-(vectors @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector)`` without rows that are null, zero, hold null or non-finite components, or differ in length from most."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & v.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(v, lambda x: x != 0))
    usual = rows.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(v) == (usual["n"] if usual else 0))


def fit_router(usable: DataFrame, parts: int = 12, neighbours: int = 10, sample_rows: int = 4000,
               recall: float = 0.97) -> PartitionRouter:
    """Learn the parts from at most about ``sample_rows`` vectors, chosen by the hash of their ids."""
    total = usable.count()
    place = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) / 1_000_003.0
    rows = usable.where(place < sample_rows / max(total, 1)).orderBy("vec_id").limit(2 * sample_rows).collect()
    points = np.unique([r["vector"] for r in rows], axis=0) if rows else np.empty((0, 0))
    if len(points) < 4 * parts * neighbours:  # too few to learn from: one part holds all
        return PartitionRouter(np.zeros(((len(usable.first()["vector"]) if total else 0) + 1, 1)), 1)
    squares = (points ** 2).sum(axis=1)
    distance = squares[:, None] + squares - 2 * points @ points.T
    np.fill_diagonal(distance, np.inf)
    near = np.argpartition(distance, neighbours, axis=1)[:, :neighbours]
    part = _balanced_parts(points, near, parts)
    weights = _softmax(points, np.eye(parts)[part[near]].mean(axis=1) * 0.5 + np.eye(parts)[part] * 0.5)
    ranked = PartitionRouter(weights, parts).ranked(points)
    order = np.argsort(ranked, axis=1)  # at which visit each part's turn comes
    turn = np.sort(np.take_along_axis(order, ranked[near, 0].reshape(len(points), -1), axis=1).ravel())
    return PartitionRouter(weights, int(turn[int(np.ceil(recall * len(turn))) - 1]) + 1)


def _balanced_parts(points: np.ndarray, near: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """Cut the neighbour graph: vectors move to the part of most of their neighbours, while parts keep to one size."""
    room = int(np.ceil(1.05 * len(points) / parts))
    direction = np.linalg.svd(points - points.mean(axis=0), full_matrices=False)[0][:, :1]
    part = (np.argsort(np.argsort(direction[:, 0])) * parts) // len(points)
    for _ in range(rounds):
        links = np.eye(parts)[part[near]].sum(axis=1)
        np.add.at(links, near.ravel(), np.eye(parts)[np.repeat(part, near.shape[1])])
        here = links[np.arange(len(part)), part]
        best = links.argmax(axis=1)
        gain, size = links.max(axis=1) - here, np.bincount(part, minlength=parts)
        for i in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            if size[best[i]] < room:
                size[part[i]] -= 1
                part[i] = best[i]
                size[best[i]] += 1
    return part


def _softmax(points: np.ndarray, target: np.ndarray, steps: int = 300) -> np.ndarray:
    """Multinomial logistic regression by accelerated gradient steps."""
    scale = np.sqrt((points ** 2).sum(axis=1).mean()) or 1.0
    inputs = np.c_[points / scale, np.ones(len(points))]
    weights = ahead = np.zeros((inputs.shape[1], target.shape[1]))
    for step in range(1, steps + 1):
        logits = inputs @ ahead
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        moved = ahead - 2.0 * (inputs.T @ (p - target) / len(points) + 1e-5 * ahead)
        weights, ahead = moved, moved + (step - 1) / (step + 2) * (moved - weights)
    return np.r_[weights[:-1] / scale, weights[-1:]]


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                       parts: int = 12, sample_rows: int = 4000, recall: float = 0.97, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest other vectors found for each query, by Euclidean distance.

    ``is_query`` is a condition on ``vec_id`` that picks the queries from the table. Ties go to the smaller id. Vectors that
    are null, zero, not finite or of an unusual length take no part. A query gets fewer than ``k`` rows only if
    there are fewer candidates. Repeated rows are candidates of their own, but never for their own id. Both
    queries and candidates are dealt out in cells of about ``cell_rows``, however full a part is.
    """
    checkpoint_root(vectors.sparkSession)
    usable = usable_vectors(vectors, id_col, vector_col)
    router = fit_router(usable, parts, k, sample_rows, recall)
    filed = _filed(usable, router, lambda ranked: ranked[:, :1])
    sizes = {r["part"]: r["count"] for r in filed.groupBy("part").count().collect()}
    counts = np.array([sizes.get(p, 0) for p in range(router.weights.shape[1])])
    queries = usable.where(is_query).dropDuplicates(["vec_id"])
    query_tiles = queries.count() // cell_rows + 1
    tiles = F.element_at(F.array(*[F.lit(int(n) // cell_rows + 1) for n in counts]), F.col("part") + 1)

    def visited(ranked: np.ndarray) -> list[np.ndarray]:
        enough = (np.cumsum(counts[ranked], axis=1) <= k).sum(axis=1) + 1  # parts until k others must be there
        return [row[:max(router.visits, n)] for row, n in zip(ranked, enough)]

    # both sides need keys of one type: equal numbers of different types are dealt to different tasks
    row_tile = F.pmod(F.xxhash64("vec_id"), tiles).cast("int")
    query_tile = F.pmod(F.xxhash64("vec_id"), F.lit(query_tiles)).cast("int")
    held = filed.select("vec_id", "vector", F.explode(F.sequence(F.lit(0), F.lit(query_tiles - 1))).alias("q"), "part", row_tile.alias("t"))
    asked = _filed(queries, router, visited).select(
        "vec_id", "vector", query_tile.alias("q"), "part", F.explode(F.sequence(F.lit(0), tiles - 1)).alias("t"))
    found = held.groupBy("part", "t", "q").cogroup(asked.groupBy("part", "t", "q")).applyInPandas(
        lambda rows, queries: _ranked_cell(rows, queries, k), "query_id {0}, vec_id {0}, score double".format(
            usable.schema["vec_id"].dataType.simpleString()))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _filed(rows: DataFrame, router: PartitionRouter, chosen) -> DataFrame:
    """Each vector once for every part that ``chosen`` takes from its ranked parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = np.asarray(batch.column(1).flatten()).reshape(batch.num_rows, -1)
                picked = [np.asarray(p) for p in chosen(router.ranked(points))]
                of = pa.array(np.repeat(np.arange(len(picked)), [len(p) for p in picked]))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(of), batch.column(1).take(of),
                                                  pa.array(np.concatenate(picked), pa.int32())], ["vec_id", "vector", "part"])

    return rows.mapInArrow(run, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, vector array<double>, part int")


def _ranked_cell(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest rows of one cell for each of its queries, by exact distance."""
    out = []
    if len(rows) and len(queries):
        ids, points = rows["vec_id"].to_numpy(), np.stack(rows["vector"])
        squares = (points ** 2).sum(axis=1)
        for query_id, query in zip(queries["vec_id"], queries["vector"]):
            rough = squares - 2 * points @ query
            rough[ids == query_id] = np.inf
            bar = np.partition(rough, k - 1)[k - 1] if len(rough) > k else np.inf
            close = np.flatnonzero((rough <= bar + 1e-9 * (squares.max() + query @ query)) & (ids != query_id))
            score = np.sqrt(((points[close] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[close], score))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[close][best], "score": score[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
