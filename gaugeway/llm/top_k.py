"""Exact top-k by inner product, with the no-random-access algorithm (Fagin, Lotem and Naor, 2001).

Vectors and queries are hash-partitioned into blocks of bounded size, and each task searches one
vector block for one query block. It scans the block's per-component sorted lists from the top,
maintains a lower and an upper bound on every score, and stops early for a query once no other row
can outrank its candidates. Only each block's top matches per query are emitted for Spark to merge.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gaugeway.llm.texts import sizes_to_offsets, positions_in_segments
from gaugeway.operators.ranking import top_n_per_group
from gaugeway.plans.sizing import get_shuffle_partitions

BLOCK_ROWS = 8192

# Scan depths, as fractions of the list length, at which the bounds are compared.
_SCAN_DEPTH_FRACTIONS = (1 / 16, 1 / 2, 7 / 8, 31 / 32, 127 / 128, 1)
_MAX_BATCH_BOUNDS = 1 << 20
_MATCH_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))


class SortedLists:
    """A block's components and their negations, each sorted descending with its row indices.

    Storing both signs lets every query be expressed as a non-negative weighted sum of lists.
    """

    def __init__(self, vectors: np.ndarray):
        signed = np.hstack([vectors, -vectors])
        self._rows = np.argsort(-signed, axis=0).astype(np.int32)
        self._values = np.take_along_axis(signed, self._rows, axis=0)

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """Return each query's top ``k`` as query, row and score arrays; ties go to earlier rows.

        A fourth array holds the scan depth at which each query's other rows were pruned.
        """
        num_rows = len(self._rows)
        weights = np.hstack([queries.clip(min=0), (-queries).clip(min=0)])
        # Lower bound per component: the actual value once scanned, otherwise the list's minimum.
        min_values = np.tile(self._values[-1], (num_rows, 1))
        depth = 0
        stop_depths = np.zeros(len(queries), int)
        candidates = []
        for next_depth in sorted(
            {math.ceil(fraction * num_rows) for fraction in _SCAN_DEPTH_FRACTIONS}
        ):
            if stop_depths.all():
                break
            np.put_along_axis(
                min_values,
                self._rows[depth:next_depth],
                self._values[depth:next_depth],
                axis=0,
            )
            depth = next_depth
            max_values = np.maximum(min_values, self._values[depth - 1])
            for batch in _iter_chunks(
                np.flatnonzero(stop_depths == 0), _MAX_BATCH_BOUNDS // num_rows
            ):
                lower = weights[batch] @ min_values.T
                upper = weights[batch] @ max_values.T
                is_candidate = _get_candidate_mask(lower, upper, min(k, num_rows))
                done = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) <= 2 * k)
                query_idx, row_idx = np.nonzero(is_candidate[done])
                candidates.append((batch[done][query_idx], row_idx))
                stop_depths[batch[done]] = depth

        query_idx, row_idx = map(np.concatenate, zip(*candidates))
        self._complete(min_values, row_idx, depth)
        chunks = _iter_chunks(
            np.arange(len(row_idx)), _MAX_BATCH_BOUNDS // weights.shape[1]
        )
        scores = np.concatenate(
            [
                (weights[query_idx[c]] * min_values[row_idx[c]]).sum(axis=1)
                for c in chunks
            ]
        )
        order = np.lexsort((row_idx, -scores, query_idx))
        best = order[
            positions_in_segments(sizes_to_offsets(np.bincount(query_idx))) < k
        ]
        return (
            query_idx[best],
            row_idx[best],
            scores[best].astype(np.int64),
            stop_depths,
        )

    def _complete(self, min_values: np.ndarray, rows: np.ndarray, depth: int) -> None:
        """Fill in the missing components of ``rows`` in one pass over the rest of the lists."""
        offset, column = np.nonzero(np.isin(self._rows[depth:], rows))
        min_values[self._rows[depth + offset, column], column] = self._values[
            depth + offset, column
        ]


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantize each ``vec_id``'s ``embedding`` to an integer ``vector`` of ``floor(scale * x)``.

    Embeddings that are null, or have a null or non-finite component, are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(is_finite).select("vec_id", vector.alias("vector"))


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and a query
    never matches its own id. A query with fewer than ``k`` candidates returns all of them, and one
    with no candidates returns no rows.

    Rows with a null id or vector are ignored. Missing or null components count as 0. Duplicate
    candidates match once per occurrence; queries are deduplicated by id, keeping the greatest
    vector. Raises an error if scores could overflow 64 bits.
    """
    vectors = _get_valid_vectors(vectors)
    queries = (
        _get_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    vector_blocks, query_blocks = (
        max(math.ceil(df.count() / block_rows), 1) for df in (vectors, queries)
    )
    vector_tiles = _replicate_to_tiles(
        vectors, "down", vector_blocks, "across", query_blocks
    ).withColumn("asks", F.lit(False))
    query_tiles = _replicate_to_tiles(
        queries, "across", query_blocks, "down", vector_blocks
    ).withColumn("asks", F.lit(True))
    matches = (
        vector_tiles.unionByName(query_tiles)
        .repartition(get_shuffle_partitions(vectors.sparkSession), "down", "across")
        .groupBy("down", "across")
        .applyInArrow(
            lambda tile: _search_tile(k, tile), from_arrow_schema(_MATCH_SCHEMA)
        )
    )
    top_matches = top_n_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_matches.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()


def _replicate_to_tiles(
    df: DataFrame, block_col: str, num_blocks: int, replica_col: str, num_replicas: int
) -> DataFrame:
    bucketed = df.withColumn(
        block_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
    )
    return bucketed.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )


def _search_tile(k: int, tile: pa.Table) -> pa.Table:
    is_query = np.asarray(tile["asks"])
    query_block = tile.filter(is_query)
    vector_block = tile.filter(~is_query).sort_by("vec_id")
    if not len(query_block) or not len(vector_block):
        return _MATCH_SCHEMA.empty_table()
    width = max(tile["vector"].combine_chunks().value_lengths().to_numpy().max(), 1)
    queries = _to_matrix(query_block, width)
    vectors = _to_matrix(vector_block, width)
    dtype = _choose_exact_dtype(queries, vectors)
    vec_ids = vector_block["vec_id"].to_numpy()
    max_self_matches = np.unique(vec_ids, return_counts=True)[1].max()
    sorted_lists = SortedLists(vectors.astype(dtype))
    query_idx, row_idx, scores, _ = sorted_lists.search(
        queries.astype(dtype), k + max_self_matches
    )
    query_ids = query_block["vec_id"].to_numpy()[query_idx]
    return pa.table([query_ids, vec_ids[row_idx], scores], schema=_MATCH_SCHEMA).filter(
        query_ids != vec_ids[row_idx]
    )


def _get_candidate_mask(lower: np.ndarray, upper: np.ndarray, k: int) -> np.ndarray:
    """Flag the row with the k-th largest lower bound and all rows that could still outrank it."""
    threshold = np.partition(lower, -k, axis=1)[:, -k, None]
    is_candidate = upper >= threshold
    # Many rows may be able to tie with the k-th row, but only earlier ones win the tie-break.
    can_only_tie = upper == threshold
    for query_idx in np.flatnonzero(np.count_nonzero(can_only_tie, axis=1) > k):
        num_above = np.count_nonzero(lower[query_idx] > threshold[query_idx])
        kth_row = np.flatnonzero(lower[query_idx] == threshold[query_idx])[
            k - num_above - 1
        ]
        is_candidate[query_idx, kth_row + 1 :] &= ~can_only_tie[
            query_idx, kth_row + 1 :
        ]
    return is_candidate


def _to_matrix(table: pa.Table, width: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), width), np.int64)
    is_present = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[is_present] = vectors.flatten().fill_null(0).to_numpy()
    return matrix


def _choose_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents every component, bound and score exactly."""
    query_max, vector_max = (
        np.abs(matrix, dtype=float).max(axis=0, initial=1)
        for matrix in (queries, vectors)
    )
    for bits, dtype in ((24, np.float32), (53, np.float64), (63, np.int64)):
        if query_max @ vector_max < 2.0**bits:
            return dtype
    raise OverflowError("inner products of these vectors may not fit 64 bits")


def _iter_chunks(items: np.ndarray, size: int) -> Iterator[np.ndarray]:
    size = max(size, 1)
    return (items[start : start + size] for start in range(0, len(items), size))
