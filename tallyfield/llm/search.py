"""Exact top-k inner product search over integer vectors, with norm and partial-sum pruning (Li et al., 2017).

Candidates are sorted by descending norm and split into blocks. Searching the first block gives each query a threshold,
its current k-th best score, and the query is then routed only to blocks whose maximum norm can reach that threshold.
Each task searches a tile (one candidate block and one query block), raising the thresholds as it goes. In the SVD
basis, the leading components account for most of an inner product, and by Cauchy-Schwarz the residuals add at most the
product of their norms. Only pairs that pass this bound are scored, using exact integer arithmetic.
"""

from collections.abc import Callable, Iterator
from math import ceil, inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tallyfield.functions.names import quoted
from tallyfield.operators.numbering import add_row_index
from tallyfield.shared import stored

# Bounds are relaxed by this fraction of the product of the two norms, which far exceeds any rounding error.
_TOLERANCE = 1e-9
_QUERY_BATCH_SIZE = 512
_CANDIDATE_BATCH_SIZE = 1_024
_COMPONENT_BATCH_SIZE = 1 << 20
_MAX_TASKS = 200_000

TileSearch = Callable[[pa.Table, pa.Table], pa.Table]


def quantise(vector: Column, scale: int = 256) -> Column:
    """Map each component to floor(``scale`` * x). Return null for a null vector or any null or non-finite component."""
    is_finite = forall(vector, lambda x: F.abs(x) < inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


class Block(NamedTuple):
    """Vectors sorted by descending norm, with leading rotated components (``heads``) and residual norms (``rests``)."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    rests: np.ndarray

    def take(self, rows: slice | np.ndarray) -> "Block":
        """Return a block containing only the selected rows."""
        return Block(*(field[rows] for field in self))


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def prune_duplicate_vectors(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the rows with the ``k`` + 1 smallest ids for each distinct vector.

    Identical vectors tie, so no other row can reach the top ``k``. The extra id allows for skipping the query's own.
    """
    _, group = np.unique(
        vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel(),
        return_inverse=True,
    )
    order = np.lexsort((ids, group))
    running_id_count = np.cumsum(ids[order] != np.roll(ids[order], 1))
    return order[
        running_id_count - running_id_count[np.searchsorted(group[order], group[order])]
        <= k
    ]


def prepare_block(
    ids: np.ndarray, vectors: np.ndarray, basis: np.ndarray, head_dim: int
) -> Block:
    """Sort vectors by descending norm and rotate them into ``basis``."""
    norms = np.linalg.norm(vectors, axis=1)
    order = np.lexsort((ids, -norms))
    rotated = vectors[order] @ basis
    heads = np.ascontiguousarray(rotated[:, :head_dim])
    residual_norms = np.linalg.norm(rotated[:, head_dim:], axis=1)
    return Block(ids[order], vectors[order], norms[order], heads, residual_norms)


def _exact_scores(
    queries: Block, rows: np.ndarray, candidates: Block, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    batch_size = max(_COMPONENT_BATCH_SIZE // queries.vectors.shape[1], 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(rows), batch_size)
    ):
        scores[batch] = np.einsum(
            "ij,ij->i", queries.vectors[rows[batch]], candidates.vectors[columns[batch]]
        )
    return scores


def search_block(
    queries: Block,
    candidates: Block,
    k: int,
    skip_own_id: bool,
    initial_thresholds: np.ndarray | float = -inf,
) -> tuple[np.ndarray, int]:
    """Return each query's top ``k`` as (query id, candidate id, score) rows, and the number of pairs scored.

    Scores below the queries' ``initial_thresholds`` may be omitted.
    """
    top_k = np.empty((0, 3), np.int64)
    thresholds = np.full(len(queries.ids), initial_thresholds, float)
    start, n_scored = 0, 0
    while start < len(candidates.ids):
        # Start with small batches, since nothing can be pruned until each query has k scores.
        batch = candidates.take(
            slice(start, start + min(max(start, k + 1), _CANDIDATE_BATCH_SIZE))
        )
        start += len(batch.ids)
        norm_bounds = queries.lengths * batch.lengths[0]
        min_scores = thresholds - norm_bounds * _TOLERANCE
        active = np.flatnonzero(norm_bounds >= min_scores)
        if not len(active):
            break
        pair_bounds = queries.heads[active] @ batch.heads.T + np.outer(
            queries.rests[active], batch.rests
        )
        rows, columns = np.nonzero(pair_bounds >= min_scores[active, None])
        rows, n_scored = active[rows], n_scored + len(rows)
        scores = _exact_scores(queries, rows, batch, columns)
        is_eligible = (scores >= min_scores[rows]) & ~(
            skip_own_id & (queries.ids[rows] == batch.ids[columns])
        )
        top_k = np.concatenate(
            [top_k, np.column_stack([rows, batch.ids[columns], scores])[is_eligible]]
        )
        top_k = top_k[np.lexsort((top_k[:, 1], -top_k[:, 2], top_k[:, 0]))]
        ranks = np.arange(len(top_k)) - np.searchsorted(top_k[:, 0], top_k[:, 0]) + 1
        thresholds[top_k[ranks == k, 0]] = top_k[ranks == k, 2]
        top_k = top_k[ranks <= k]
    return np.column_stack([queries.ids[top_k[:, 0]], top_k[:, 1:]]), n_scored


def _compute_svd_basis(
    candidates: DataFrame, dim: int, head_energy: float
) -> tuple[np.ndarray, int]:
    """Return the candidates' right singular vectors by descending energy, and how many capture ``head_energy``."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            vectors = _to_matrix(batch["vector"], dim).astype(float)
            gram += vectors.T @ vectors
        yield pa.record_batch({"row": np.arange(dim), "values": list(gram)})

    partial_gram_df = candidates.select("vector").mapInArrow(
        compute_partial_gram, "row long, values array<double>"
    )
    gram_df = partial_gram_df.groupBy("row").agg(
        array(*(F.sum(col("values")[column]) for column in range(dim)))
    )
    _, energies, directions = np.linalg.svd(
        np.array([values for _, values in sorted(gram_df.collect())])
    )
    return (
        directions.T,
        int(np.searchsorted(np.cumsum(energies), head_energy * energies.sum())) + 1,
    )


def _prepare_vectors(
    df: DataFrame, vec_id: str, vector: str
) -> tuple[DataFrame, int, int, float]:
    """Materialise the valid rows and return them with their count, maximum dimension and maximum norm."""
    vectors_df = df.select(
        quoted(vec_id).cast("long").alias("id"),
        quoted(vector).cast("array<long>").alias("vector"),
    )
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    valid_df = vectors_df.filter(isnotnull("id") & forall("vector", isnotnull))
    vectors_df = stored(valid_df.withColumn("length", norm), "vectors")
    n_rows, max_dim, max_norm = vectors_df.agg(
        count("*"), F.max(size("vector")), F.max("length")
    ).first()
    return vectors_df, n_rows, max_dim or 1, max_norm or 0.0


def assign_blocks_by_norm(
    candidates: DataFrame, block_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Add a 0-based ``block`` by descending norm, and also return each block's maximum norm. Ties may span blocks."""
    indexed_df, _ = add_row_index(candidates, [desc("length"), col("id")], "block")
    blocks_df = indexed_df.withColumn("block", (col("block") / block_rows).cast("int"))
    return blocks_df, np.array(
        [norm for _, norm in sorted(blocks_df.groupBy("block").max("length").collect())]
    )


def route_queries_to_blocks(queries: DataFrame, max_norms: np.ndarray) -> DataFrame:
    """Replicate each query to every ``block`` after the first whose norm bound reaches its threshold (``floor``)."""
    pairs_df = queries.select("*", posexplode(lit(max_norms)).alias("block", "longest"))
    norm_bound = col("length") * col("longest") * (1 + _TOLERANCE)
    return pairs_df.filter((col("block") > 0) & (norm_bound >= col("floor")))


def _make_tile_search(
    basis: np.ndarray, head_dim: int, k: int, skip_own_id: bool
) -> TileSearch:
    """Build the cogroup function that searches one candidate block for one query block."""

    def to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return table["id"].to_numpy(), _to_matrix(
            table["vector"].combine_chunks(), len(basis)
        )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        ids, vectors = to_arrays(candidate_table)
        eligible_rows = prune_duplicate_vectors(ids, vectors, k)
        candidates = prepare_block(
            ids[eligible_rows], vectors[eligible_rows], basis, head_dim
        )
        queries = prepare_block(*to_arrays(query_table), basis, head_dim)
        queries_by_id = query_table.sort_by("id")
        thresholds = queries_by_id["floor"].to_numpy()[
            np.searchsorted(queries_by_id["id"].to_numpy(), queries.ids)
        ]
        batches = (
            slice(i, i + _QUERY_BATCH_SIZE)
            for i in range(0, len(thresholds) or 1, _QUERY_BATCH_SIZE)
        )
        top_k = [
            search_block(
                queries.take(rows), candidates, k, skip_own_id, thresholds[rows]
            )[0]
            for rows in batches
        ]
        return pa.table(
            list(np.ascontiguousarray(np.concatenate(top_k).T)),
            names=["query_id", "vec_id", "score"],
        )

    return search_tile


def _search_candidate_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    blocks: range,
    n_query_blocks: int,
    search_tile: TileSearch,
) -> DataFrame:
    """Search each of the candidate ``blocks`` for the queries routed to it, using at least one tile per core."""
    n_query_blocks = max(
        n_query_blocks,
        ceil(queries.sparkSession.sparkContext.defaultParallelism / len(blocks)),
    )
    query_block = pmod(xxhash64("id", "vector"), lit(n_query_blocks)).cast("int")
    all_query_blocks = explode(sequence(lit(0), lit(n_query_blocks - 1)))
    selected_df = candidates.filter(col("block").between(blocks[0], blocks[-1]))
    sides = (
        queries.select(
            "id", "vector", "floor", "block", query_block.alias("query_block")
        ),
        selected_df.select(
            "id", "vector", "block", all_query_blocks.alias("query_block")
        ),
    )
    # An explicit partition count stops AQE from coalescing tiles, which are small but compute-intensive.
    n_partitions = min(2 * n_query_blocks * len(blocks), _MAX_TASKS)
    tile_key = ("query_block", "block")
    query_groups, candidate_groups = (
        side.repartition(n_partitions, *tile_key).groupBy(*tile_key) for side in sides
    )
    return query_groups.cogroup(candidate_groups).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )


def _select_top_k(scores_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    head_energy: float = 0.85,
    block_components: int = 1 << 21,
    vec_id: str = "vec_id",
    vector: str = "vector",
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Vectors are integer arrays, as produced by ``quantise``. Ties go to the smaller id. A block holds at most about
    ``block_components`` values, which bounds memory per task. ``head_energy`` affects only performance.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate candidates are
    ranked separately, and queries with the same id share one result list. Other columns are ignored, and the result is
    empty if either input is. Raises ValueError if the norms are so large that a score could overflow BIGINT.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = queries.select(quoted(vec_id), quoted(vector)).distinct()
    query_vectors, n_queries, query_dim, max_query_norm = _prepare_vectors(
        queries, vec_id, vector
    )
    candidate_vectors, n_candidates, candidate_dim, max_candidate_norm = (
        _prepare_vectors(candidates, vec_id, vector)
    )
    if max_query_norm * max_candidate_norm * (1 + _TOLERANCE) >= 2**63:
        raise ValueError(
            "The vectors are too long for their inner products to fit a BIGINT."
        )
    dim = max(query_dim, candidate_dim)
    basis, head_dim = (
        _compute_svd_basis(candidate_vectors, dim, head_energy)
        if n_candidates
        else (np.eye(dim), dim)
    )
    search_tile = _make_tile_search(basis, head_dim, k, skip_own_id)
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    block_rows = max(min(block_components // dim, ceil(n_candidates / n_cores)), 1)
    n_query_blocks = ceil(n_queries / block_rows)
    candidate_vectors, max_norms = assign_blocks_by_norm(candidate_vectors, block_rows)

    unbounded_df = query_vectors.withColumns({"floor": lit(-inf), "block": lit(0)})
    initial_top_k = stored(
        _select_top_k(
            _search_candidate_blocks(
                unbounded_df, candidate_vectors, range(1), n_query_blocks, search_tile
            ),
            k,
        ),
        "leading-scores",
    )
    thresholds_df = initial_top_k.filter(col("rank") == k).select(
        col("query_id").alias("id"), "score"
    )
    bounded_df = query_vectors.join(thresholds_df, "id", "left").withColumn(
        "floor", coalesce("score", lit(-inf))
    )
    routed_df = route_queries_to_blocks(bounded_df, max_norms)
    if (last_block := routed_df.agg(F.max("block")).first()[0]) is None:
        return initial_top_k
    remaining_scores = _search_candidate_blocks(
        routed_df,
        candidate_vectors,
        range(1, last_block + 1),
        n_query_blocks,
        search_tile,
    )
    return _select_top_k(remaining_scores.unionByName(initial_top_k.drop("rank")), k)
