"""Exact top-k inner product search using vector-approximation files (VA-files).

Each dimension is quantized into equal-frequency cells, and a vector is approximated by its cell indices. A query
scans only these approximations, which give a lower and an upper bound for every score. It then reads exact vectors in
descending order of upper bound, and stops as soon as no remaining vector can reach its k-th best score.

Vectors and queries are hash-partitioned by id into fixed-size blocks, and a task holds one block of each. Nothing is
broadcast, so both sides can be any size, and duplicate vectors are spread across all blocks. Both sides are
materialized and cross-joined on read, so no block is shuffled.

Blocks are searched in rounds that grow 16x, each using every query's current k-th best result as a pruning threshold.
Few vectors beat it, so few are read or returned, and shuffle size scales with the queries rather than the pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    floor,
    isnull,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from duebook.llm.tasks import Columns, map_groups, map_slices
from duebook.operators.ranking import top_per_key
from duebook.sources.scratch import materialize

_INDEX = "block int, blocks int, vec_ids binary, cells binary, lows binary, highs binary, vectors binary"
_BOUNDS_AT_ONCE = 2**20
_VECTORS_PER_READ = 16
_SCORE_RANGE = (-(2**63), 2**63 - 1)
_ROUND_GROWTH = 16
# Sentinel (score, id) threshold that every candidate meets.
_NO_BAR = _SCORE_RANGE


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Convert each component to ``floor(scale * x)``, clamped to 64 bits. Null and non-finite values become null."""

    def convert(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < math.inf, floor(scaled))

    return transform(vector, convert)


def _assign_blocks(vectors: DataFrame, block_values: int) -> tuple[DataFrame, int]:
    """Return the valid vectors with a hash-assigned ``block`` column, and the number of blocks."""
    valid_df = (
        vectors.select(col("vec_id").cast("long"), "vector")
        .dropna()
        .filter(~exists("vector", isnull))
    )
    count, dimensions = valid_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_blocks = max(math.ceil(count * (dimensions or 1) / block_values), 1)
    return (
        valid_df.withColumn(
            "block", pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
        ),
        num_blocks,
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return a zero-padded matrix with one row per vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), "<i8")
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _downcast_matrix(matrix: np.ndarray) -> np.ndarray:
    return next(
        downcast
        for size in (1, 2, 4, 8)
        if np.array_equal(downcast := matrix.astype(f"<i{size}"), matrix)
    )


@dataclass(frozen=True)
class ApproximationFile:
    """VA-file for one block of vectors. ``lows[c, d]`` and ``highs[c, d]`` are the bounds of cell c in dimension d."""

    vec_ids: np.ndarray
    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    vectors: np.ndarray

    @classmethod
    def build(
        cls, vec_ids: np.ndarray, vectors: np.ndarray, bits: int
    ) -> ApproximationFile:
        cells = np.empty(vectors.shape, np.uint8)
        lows, highs = np.empty((2, 2**bits, vectors.shape[1]), vectors.dtype)
        for dim, values in enumerate(vectors.T):
            sorted_values = np.sort(values)
            edges = sorted_values[np.arange(2**bits) * len(sorted_values) >> bits]
            cells[:, dim] = np.searchsorted(edges, values, "right") - 1
            lows[:, dim] = edges
            highs[:, dim] = np.append(
                sorted_values[np.searchsorted(sorted_values, edges[1:]) - 1],
                sorted_values[-1],
            )
        return cls(vec_ids, cells, lows, highs, vectors)

    def to_bytes(self) -> list[bytes]:
        return [
            array.tobytes()
            for array in (self.vec_ids, self.cells, self.lows, self.highs, self.vectors)
        ]

    @classmethod
    def from_row(cls, row: dict) -> ApproximationFile:
        vec_ids = np.frombuffer(row["vec_ids"], "<i8")
        cells = np.frombuffer(row["cells"], np.uint8).reshape(len(vec_ids), -1)
        dtype = f"<i{len(row['vectors']) // cells.size}"
        arrays = (
            np.frombuffer(row[name], dtype).reshape(-1, cells.shape[1])
            for name in ("lows", "highs", "vectors")
        )
        return cls(vec_ids, cells, *arrays)

    def _refine(
        self, query: np.ndarray, bounds: np.ndarray, k: int, threshold: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top k rows that meet ``threshold``. Excluded rows have -inf bounds."""
        (lower, upper), (threshold_score, threshold_id) = bounds, threshold
        kth_lower_bound = np.partition(lower, -k)[-k] if k <= len(lower) else -np.inf
        candidates = np.flatnonzero(
            upper >= max(kth_lower_bound, float(threshold_score))
        )
        candidates = candidates[np.argsort(-upper[candidates])]
        top_k = candidates[:0]
        scores = np.empty(0, np.int64)
        may_overflow = upper.max() >= 2.0**63 or lower[candidates].min(
            initial=0
        ) <= -(2.0**63)
        query = query.astype(object if may_overflow else np.int64)
        num_read = 0
        while num_read < len(candidates) and (
            len(top_k) < k or upper[candidates[num_read]] >= scores[-1]
        ):
            rows = candidates[
                num_read : num_read + max(_VECTORS_PER_READ, num_read // 2)
            ]
            num_read += len(rows)
            exact_scores = (
                (self.vectors[rows] @ query).clip(*_SCORE_RANGE).astype(np.int64)
            )
            top_k = np.append(top_k, rows)
            scores = np.append(scores, exact_scores)
            order = np.lexsort((self.vec_ids[top_k], -scores))[:k]
            top_k, scores = top_k[order], scores[order]
        mask = (scores > threshold_score) | (
            (scores == threshold_score) & (self.vec_ids[top_k] <= threshold_id)
        )
        return top_k[mask], scores[mask]

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray | None = None,
    ) -> Columns:
        """Return query id, vector id and score for each query's top k matches in this block that meet its threshold."""
        dimensions = self.cells.shape[1]
        queries = np.pad(
            queries[:, :dimensions],
            ((0, 0), (0, max(dimensions - queries.shape[1], 0))),
        )
        low, high = (
            edges[self.cells, np.arange(dimensions)].astype(np.float64)
            for edges in (self.lows, self.highs)
        )
        centres = (low + high) / 2
        # The small second term guards the bounds against rounding error when scores exceed 53 bits.
        radii = (high - low) / 2 + (np.abs(low) + np.abs(high)) * 2.0**-32
        results = []
        batch_size = max(_BOUNDS_AT_ONCE // len(self.vec_ids), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(np.float64)
            estimates = batch @ centres.T
            margins = np.abs(batch) @ radii.T
            for i, (estimate, margin) in enumerate(zip(estimates, margins), start):
                bounds = np.stack([estimate - margin, estimate + margin]).clip(
                    *_SCORE_RANGE
                )
                bounds[:, self.vec_ids == query_ids[i]] = -np.inf
                top_k, scores = self._refine(
                    queries[i],
                    bounds,
                    k,
                    _NO_BAR if thresholds is None else thresholds[i],
                )
                results.append(
                    (np.full(len(top_k), query_ids[i]), self.vec_ids[top_k], scores)
                )
        return [np.concatenate(column) for column in zip(*results)]


def build_index(
    vectors: DataFrame, bits: int = 6, block_values: int = 2**20
) -> DataFrame:
    """Index rows of ``vec_id`` and an integer ``vector``, returning one row per VA-file. Persist it for reuse.

    A block holds about ``block_values`` components. Rows with a null id, vector or component are skipped, and
    shorter vectors are zero-padded. Duplicate rows are separate candidates, and other columns are ignored.
    """
    if not 1 <= bits <= 8:
        raise ValueError("a cell number has from 1 to 8 bits")
    vectors_df, num_blocks = _assign_blocks(vectors, block_values)

    def build_block(rows: pa.Table) -> Columns:
        va_file = ApproximationFile.build(
            rows["vec_id"].to_numpy(),
            _downcast_matrix(_to_padded_matrix(rows["vector"])),
            bits,
        )
        return [
            [value]
            for value in (rows["block"][0].as_py(), num_blocks, *va_file.to_bytes())
        ]

    return map_groups(vectors_df, ["block"], build_block, _INDEX)


def _pack_query_block(rows: pa.Table) -> Columns:
    """Serialize a query block into one row of ids, thresholds and vectors, the latter in the smallest integer type."""
    headers = [rows[name].to_numpy() for name in ("query_id", "bar_score", "bar_id")]
    unique_queries = np.unique(
        np.column_stack([*headers, _to_padded_matrix(rows["vector"])]), axis=0
    )
    vectors = _downcast_matrix(unique_queries[:, 3:])
    return [unique_queries[:, :3].tobytes()], [vectors.tobytes()], [vectors.itemsize]


def _search_block(pair: pa.RecordBatch, k: int) -> Columns:
    (row,) = pair.to_pylist()
    headers = np.frombuffer(row["headings"], "<i8").reshape(-1, 3)
    vectors = np.frombuffer(row["queries"], f"<i{row['width']}").reshape(
        len(headers), -1
    )
    return ApproximationFile.from_row(row).search(
        headers[:, 0], vectors, k, headers[:, 1:]
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, block_values: int = 2**19
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top k inner products.

    Queries use the input schema of ``build_index``, and queries with the same id share one ranking. A query never
    matches its own id, ties go to the smaller id, and all candidates are returned if there are fewer than k.
    Scores are clamped to 64 bits. The result is empty if the index or the queries are empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries_df = _assign_blocks(queries, block_values)[0].withColumnRenamed(
        "vec_id", "query_id"
    )
    num_blocks = index.agg(F.max("blocks")).first()[0] or 1
    top_k_df = index.sparkSession.createDataFrame(
        [], "query_id long, rank int, vec_id long, score long"
    ).limit(0)
    start, stop = 0, _ROUND_GROWTH
    while start < num_blocks:
        thresholds_df = queries_df.join(
            top_k_df.filter(col("rank") == k), "query_id", "left"
        ).withColumns(
            {
                "bar_score": coalesce("score", lit(_NO_BAR[0])),
                "bar_id": coalesce("vec_id", lit(_NO_BAR[1])),
            }
        )
        packed_df = materialize(
            map_groups(
                thresholds_df,
                ["block"],
                _pack_query_block,
                "headings binary, queries binary, width int",
            )
        )
        pairs_df = packed_df.join(
            index.filter(col("block").between(start, stop - 1)).hint(
                "shuffle_replicate_nl"
            )
        )
        matches_df = map_slices(
            pairs_df,
            partial(_search_block, k=k),
            "query_id long, vec_id long, score long",
            "cells",
            size=0,
        )
        ranked_df = top_per_key(
            matches_df.unionByName(top_k_df.drop("rank")),
            ["query_id"],
            [desc("score"), "vec_id"],
            k,
        )
        top_k_df = materialize(ranked_df.select(*top_k_df.columns))
        start = stop
        stop = stop * _ROUND_GROWTH
    return top_k_df
