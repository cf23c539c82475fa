"""Exact top-k inner product search using a pivot table (Mico, Oncina and Vidal's LAESA, 1994).

Distances from every candidate to a set of pivots are precomputed. By the triangle inequality, the largest
difference between a query's and a candidate's pivot distances is a lower bound on the distance between
them. Combined with their norms, this gives an upper bound on their inner product. Candidates are scored
in descending order of this bound until it falls below the k-th best score.

Queries and candidates are partitioned into blocks of bounded size, and each task processes one block of
each. Nothing is broadcast, and a task emits at most k rows per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimdock.runtime import spill

_SCORE_LIMITS = np.iinfo(np.int64)
#: Doubles represent every integer up to this limit exactly.
_EXACT_FLOAT_LIMIT = 2.0**52
#: Relative tolerance added to bounds, well above double-precision rounding error.
_ROUNDING_TOLERANCE = 1e-9
_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "query_hash", "vec_id", "score", "copies"], pa.int64())
)


def quantize(vector: str | Column, scale: int) -> Column:
    """Quantize each component to floor(`scale` * x), stored as a double to avoid integer overflow."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(
            F.abs(scaled) < _EXACT_FLOAT_LIMIT, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    pivots: int = 32,
    query_block: int = 1024,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return each query's top `k` inner product matches as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer-valued `vector`; other columns are ignored. Candidates with
    the query's own id are excluded. Ties are broken by ascending `vec_id`, nulls last. Null vectors and
    vectors with null or non-finite components are skipped, and shorter vectors are zero-padded.

    Duplicate queries are evaluated once, while each duplicate candidate counts as a separate match.
    Different queries that share an id are ranked separately. Scores are exact but clamped to the bigint
    range. The result is empty if either input is empty.
    """
    queries, num_query_blocks = _assign_blocks(queries, "query_block", query_block)
    candidates, num_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", candidate_block
    )

    def explode_block_ids(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def search_cogroup(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(query_table, candidate_table, k, pivots)

    block_keys = ("query_block", "candidate_block")
    query_groups = queries.withColumn(
        "candidate_block", explode_block_ids(num_candidate_blocks)
    ).groupBy(*block_keys)
    candidate_groups = candidates.withColumn(
        "query_block", explode_block_ids(num_query_blocks)
    ).groupBy(*block_keys)
    matches = query_groups.cogroup(candidate_groups).applyInArrow(
        search_cogroup, ", ".join(f"{name} bigint" for name in _RESULT_SCHEMA.names)
    )
    matches = matches.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k))))
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), F.asc_nulls_last("vec_id")
    )
    ranked = matches.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


class PivotTable:
    """A block of vectors with precomputed distances to pivots chosen by farthest-first traversal."""

    def __init__(self, vectors: np.ndarray, pivots: int):
        self._vectors = vectors
        self._squares = np.einsum("ij,ij->i", vectors, vectors)
        self._radius = np.sqrt(self._squares.max())
        pivot_indices = []
        distances = []
        min_distances = np.sqrt(self._squares)
        for _ in range(min(pivots, len(vectors))):
            pivot_indices.append(min_distances.argmax())
            distances.append(
                np.linalg.norm(vectors - vectors[pivot_indices[-1]], axis=1)
            )
            min_distances = np.minimum(min_distances, distances[-1])
        self._pivots = vectors[pivot_indices]
        self._distances = distances

    def upper_bounds(self, query: np.ndarray) -> np.ndarray:
        """Return an upper bound on each vector's inner product with `query`."""
        distance_bounds = np.zeros(len(self._vectors))
        for vector_distances, query_distance in zip(
            self._distances, np.linalg.norm(self._pivots - query, axis=1)
        ):
            np.maximum(
                distance_bounds,
                np.abs(vector_distances - query_distance),
                out=distance_bounds,
            )
        tolerance = _ROUNDING_TOLERANCE * (self._radius + np.linalg.norm(query)) ** 2
        return np.maximum(
            (query @ query + self._squares - distance_bounds**2) / 2 + tolerance,
            _SCORE_LIMITS.min,
        )

    def best(
        self, query: np.ndarray, k: int, allowed_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the indices and scores of the top `k` allowed vectors, and the number of vectors scored.

        Ties are broken by ascending index.
        """
        bounds = self.upper_bounds(query)
        order = np.argsort(-bounds)
        order = order[allowed_mask[order]]
        indices = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        num_scored = 0
        while num_scored < len(order):
            threshold = scores[-1] if len(indices) == k else _SCORE_LIMITS.min
            if bounds[order[num_scored]] < threshold:
                break
            batch = order[num_scored : 2 * num_scored + k]
            batch_scores = self._score(batch, query)
            num_scored = num_scored + len(batch)
            indices = np.concatenate([indices, batch[batch_scores >= threshold]])
            scores = np.concatenate([scores, batch_scores[batch_scores >= threshold]])
            top_positions = np.lexsort((indices, ~scores))[:k]
            indices = indices[top_positions]
            scores = scores[top_positions]
        return indices, scores, num_scored

    def _score(self, indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        if self._radius * np.linalg.norm(query) < _EXACT_FLOAT_LIMIT:
            return np.einsum("ij,j->i", self._vectors[indices], query).astype(np.int64)
        to_python_int = np.frompyfunc(int, 1, 1)
        exact_scores = to_python_int(self._vectors[indices]) @ to_python_int(query)
        return np.clip(exact_scores, _SCORE_LIMITS.min, _SCORE_LIMITS.max).astype(
            np.int64
        )


def _assign_blocks(
    vectors: DataFrame, block_column: str, block_size: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid rows with `copies` and `block_column` added, and the number of blocks."""
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<double>")
    )
    valid_rows = rows.filter(F.forall("vector", lambda x: F.abs(x) < float("inf")))
    distinct_rows = spill(
        valid_rows.groupBy("vec_id", "vector").agg(F.count("*").alias("copies"))
    )
    num_blocks = max(1, -(-distinct_rows.count() // block_size))
    hashed_rows = distinct_rows.withColumn("row_hash", F.xxhash64("vec_id", "vector"))
    return (
        hashed_rows.withColumn(
            block_column, F.pmod("row_hash", F.lit(num_blocks)).cast("int")
        ),
        num_blocks,
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, pivots: int
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _RESULT_SCHEMA.empty_table()
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].combine_chunks()
    num_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, candidates)
    )
    pivot_table = PivotTable(_to_matrix(candidates["vector"], num_dims), pivots)
    results = [
        pivot_table.best(
            query, k, np.asarray(pc.not_equal(candidate_ids, query_id).fill_null(True))
        )
        for query_id, query in zip(
            queries["vec_id"], _to_matrix(queries["vector"], num_dims)
        )
    ]
    indices, scores, _ = zip(*results)
    query_keys = queries.select(["vec_id", "row_hash"]).take(
        np.repeat(np.arange(len(indices)), list(map(len, indices)))
    )
    matches = candidates.select(["vec_id", "copies"]).take(np.concatenate(indices))
    return pa.table(
        [
            *query_keys.columns,
            matches["vec_id"],
            np.concatenate(scores),
            matches["copies"],
        ],
        schema=_RESULT_SCHEMA,
    )


def _to_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims))
    matrix[np.arange(num_dims) < np.asarray(pc.list_value_length(vectors))[:, None]] = (
        pc.list_flatten(vectors)
    )
    return matrix
