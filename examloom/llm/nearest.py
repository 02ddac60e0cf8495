"""Exact top-k search using branch and bound over vectors in a columnar layout.

Follows de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002). Scores are accumulated a few
dimensions at a time. The contribution of the remaining dimensions is bounded by the product of the two vectors'
residual norms, so candidates that can no longer reach the k-th best score are pruned before those dimensions are read.

Queries and candidates are both hash-partitioned into blocks of bounded size, and each task searches one pair of
blocks. Neither side is broadcast or collected.
"""

from math import ceil
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examloom.llm.documents import checkpoint

_MAX_SCORE = 2**63 - 1
# If two vectors' norms bound their score below this value, no partial sum overflows int64.
_MAX_SAFE_SCORE = 2.0**62


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component to floor(scale * x). Returns null if any component is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    metric: Literal["inner_product", "euclidean"] = "inner_product",
    exclude_own_id: bool = True,
    block_values: int = 1 << 20,
    dimensions_per_step: int = 8,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need an integer `vec_id` and a `vector` of integers; other columns are ignored. The score is the inner
    product or the negated squared distance, with ties broken by the smaller id. Shorter vectors are zero-padded.
    Rows are deduplicated, and distinct queries with the same id share one ranking. Rows with a null id, vector or
    component are dropped. Scores are clamped to +/-(2**63 - 1) before ranking.

    A block holds about `block_values` components. Each side is shuffled once per block of the other side.
    """
    queries, candidates = (
        checkpoint(_filter_valid_vectors(df)) for df in (queries, candidates)
    )
    shapes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, candidates)
    ]
    dimensions = max(1, *(max_dimensions or 0 for _, max_dimensions in shapes))
    n_query_blocks, n_candidate_blocks = (
        max(1, ceil(n_rows * dimensions / block_values)) for n_rows, _ in shapes
    )

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        block = ColumnarBlock(
            candidate_table["vec_id"].to_numpy(),
            _to_matrix(candidate_table, dimensions),
            dimensions_per_step,
        )
        results = [np.empty((3, 0), np.int64)]
        for query_id, query in zip(
            query_table["vec_id"].to_numpy(), _to_matrix(query_table, dimensions)
        ):
            ids, scores = block.search(
                query, k, metric, query_id if exclude_own_id else None
            )
            results.append([np.full(len(ids), query_id), ids, scores])
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    block_keys = ("query_block", "candidate_block")
    query_groups = _assign_block_pairs(
        queries, "query_block", n_query_blocks, "candidate_block", n_candidate_blocks
    ).groupBy(*block_keys)
    candidate_groups = _assign_block_pairs(
        candidates, "candidate_block", n_candidate_blocks, "query_block", n_query_blocks
    ).groupBy(*block_keys)
    local_top_k = query_groups.cogroup(candidate_groups).applyInArrow(
        search_block_pair, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class ColumnarBlock:
    """Candidate vectors stored by dimension, with residual norms precomputed for each step."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, dimensions_per_step: int
    ) -> None:
        self._ids = ids
        self._columns = np.ascontiguousarray(vectors.T)
        self._starts = range(0, vectors.shape[1], dimensions_per_step)
        self._mass = (self._columns * self._columns).sum(axis=0)
        self._lengths = self._remaining_lengths(self._columns)
        self.values_read = 0

    def search(
        self, query: np.ndarray, k: int, metric: str, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` candidates, best first."""
        query_norm = np.linalg.norm(query)
        candidate_norms = self._lengths[0]
        score_bounds = (
            (query_norm + candidate_norms) ** 2
            if metric == "euclidean"
            else query_norm * candidate_norms
        )
        is_eligible = self._ids != excluded_id
        fits_int64 = score_bounds < _MAX_SAFE_SCORE
        # Scores are exact, but bounds are floating point; this tolerance far exceeds their rounding error.
        tolerance = 1e-9 * score_bounds[fits_int64].max(initial=0)
        rows, scores = self._branch_and_bound(
            query, np.flatnonzero(is_eligible & fits_int64), k, metric, tolerance
        )
        if len(overflow_rows := np.flatnonzero(is_eligible & ~fits_int64)):
            rows = np.append(rows, overflow_rows)
            scores = np.append(scores, self._huge_scores(query, overflow_rows, metric))
        top_indices = np.lexsort((self._ids[rows], -scores))[:k]
        return self._ids[rows[top_indices]], scores[top_indices]

    def _branch_and_bound(
        self,
        query: np.ndarray,
        active_rows: np.ndarray,
        k: int,
        metric: str,
        tolerance: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the rows left after pruning, which always include the top `k`."""
        scores = np.zeros(len(active_rows), np.int64)
        if metric == "euclidean":
            scores = -self._mass[active_rows] - query @ query
            query = 2 * query
        query_norms = self._remaining_lengths(query)
        threshold = -np.inf
        for step, start in enumerate(self._starts):
            if step and len(active_rows) > k:
                top_indices = np.argpartition(scores, -k)[-k:]
                threshold = max(
                    threshold,
                    (
                        scores[top_indices]
                        + query[start:]
                        @ self._columns[start:, active_rows[top_indices]]
                    ).min(),
                )
                can_reach_threshold = (
                    scores
                    + query_norms[step] * self._lengths[step, active_rows]
                    + tolerance
                    >= threshold
                )
                active_rows = active_rows[can_reach_threshold]
                scores = scores[can_reach_threshold]
            stop = start + self._starts.step
            values = self._columns[start:stop].take(active_rows, axis=1)
            scores += query[start:stop] @ values
            self.values_read += values.size
        return active_rows, scores

    def _huge_scores(
        self, query: np.ndarray, rows: np.ndarray, metric: str
    ) -> np.ndarray:
        """Compute scores that could overflow int64 using arbitrary-precision integers, then clamp them."""
        query = query.astype(object)
        vectors = self._columns[:, rows].T.astype(object)
        exact_scores = (
            -((vectors - query) ** 2).sum(axis=1)
            if metric == "euclidean"
            else vectors @ query
        )
        return exact_scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)

    def _remaining_lengths(self, columns: np.ndarray) -> np.ndarray:
        """Return the residual L2 norms, from the start of each step through the last dimension."""
        return np.sqrt(
            np.add.reduceat(columns.astype(float) ** 2, self._starts)[::-1].cumsum(
                axis=0
            )[::-1]
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    ).distinct()


def _assign_block_pairs(
    df: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Hash rows evenly into blocks, regardless of vector distribution, and replicate them per block of the other side."""
    partitioned = df.withColumn(
        block_col, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_blocks)).cast("int")
    )
    return partitioned.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
    )


def _to_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(table), dimensions), np.int64)
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix
