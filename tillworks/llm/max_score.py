"""Exact top-k inner product search using MaxScore (Turtle and Flood, 1995).

Each dimension is treated as a term whose posting list holds that component of every vector in a shard. A
term's upper bound is its maximum contribution to a query's score. The terms with the lowest bounds are
*non-essential* as long as their bounds sum to at most the current k-th best score: on their own, they cannot
put a vector in the top k. Only the essential lists are scanned in full. The rest are probed, highest bound
first, for the vectors that are still competitive.

Each query block is cogrouped with each candidate shard, so neither side is broadcast or loaded into memory
in full. The per-shard results are then merged.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillworks.llm.tasks import prepare_workers
from tillworks.operators.ranking import top_per_group
from tillworks.workspace import materialize_and_measure

_INITIAL_WINDOW_SIZE = 256
_WINDOW_GROWTH_FACTOR = 4
_MIN_SHARD_ROWS = 2048
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, quantizing each ``embedding`` component as ``floor(scale * x)``.

    Rows are dropped if the embedding is null or contains a null or non-finite component.
    """

    def is_finite(component: Column) -> Column:
        return component.isNotNull() & (F.abs(component) < float("inf"))

    vector = F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * scale)
    )
    return embeddings.filter(F.forall("embedding", is_finite)).select(
        "vec_id", vector.alias("vector")
    )


def find_top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    shard_rows: int = 32_768,
    block_rows: int = 4096,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Ties are broken by the smaller id, and a query never
    matches its own id. Rows with a null id, vector or component are dropped. Shorter vectors, including empty
    ones, are zero-padded. Duplicate candidates are ranked separately, duplicate queries are deduplicated, and
    different vectors with the same query id share one top-k list. If either input is empty, so is the result.
    The job fails instead of silently overflowing if a score could exceed 64 bits.

    Each task holds about ``shard_rows`` candidates and ``block_rows`` queries; neither affects the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    prepare_workers(spark)
    queries, num_queries = _add_salt_and_count(
        _filter_valid_vectors(queries).distinct()
    )
    candidates, num_candidates = _add_salt_and_count(_filter_valid_vectors(candidates))
    num_blocks = max(ceil(num_queries / block_rows), 1)
    min_shards = min(
        ceil(spark.sparkContext.defaultParallelism / num_blocks),
        num_candidates // _MIN_SHARD_ROWS,
    )
    num_shards = max(ceil(num_candidates / shard_rows), min_shards, 1)

    def group_by_tile(
        df: DataFrame, bucket_col: str, buckets: int, replica_col: str, replicas: int
    ) -> GroupedData:
        bucketed = df.select(
            "vec_id",
            "vector",
            F.pmod("lot", F.lit(buckets)).cast("int").alias(bucket_col),
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(replicas - 1)))
        )
        return replicated.groupBy("shard", "block")

    hits = (
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_tile(candidates, "shard", num_shards, "block", num_blocks))
        .applyInArrow(lambda block, shard: _search_tile(k, block, shard), _HITS_SCHEMA)
    )
    top_k = top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        "vector", lambda component: component.isNotNull()
    )
    return df.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )


def _add_salt_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Add a salt column, ``lot``, that spreads even duplicate rows, checkpoint it for stability, and count the rows."""
    salted = df.withColumn("lot", F.xxhash64(F.monotonically_increasing_id()))
    df, metrics = materialize_and_measure(salted, rows=F.count("*"))
    return df, metrics["rows"]


class Shard:
    """An inverted index over a subset of the vectors, with posting lists sorted by ascending vector id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self._postings = np.ascontiguousarray(vectors[order].T)
        self._highest = vectors.max(axis=0, initial=0)
        self._lowest = vectors.min(axis=0, initial=0)
        self._largest = np.maximum(
            self._highest.astype(float), -self._lowest.astype(float)
        )
        self.postings_read = 0

    def search(
        self, query: np.ndarray, k: int, excluded_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores, scanning in growing windows and updating the threshold after each."""
        if np.abs(query.astype(float)) @ self._largest >= 2**62:
            raise OverflowError("the vectors are too large for 64-bit scores")
        upper_bounds = np.maximum(query * self._highest, query * self._lowest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(upper_bounds[terms], kind="stable")]
        bound_sums = np.cumsum(upper_bounds[terms])
        indices = scores = np.zeros(0, np.int64)
        start, width = 0, _INITIAL_WINDOW_SIZE
        while start < len(self.ids):
            threshold = scores[-1] if len(scores) == k else -(2**62)
            hits, hit_scores = self._beating(
                threshold, query, terms, bound_sums, slice(start, start + width)
            )
            is_eligible = self.ids[hits] != excluded_id
            indices = np.append(indices, hits[is_eligible])
            scores = np.append(scores, hit_scores[is_eligible])
            top_k = np.argsort(-scores, kind="stable")[:k]
            indices, scores = indices[top_k], scores[top_k]
            start = start + width
            width = width * _WINDOW_GROWTH_FACTOR
        return self.ids[indices], scores

    def _beating(
        self,
        threshold: int,
        query: np.ndarray,
        terms: np.ndarray,
        bound_sums: np.ndarray,
        window: slice,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and scores above the threshold in the window. Ties lose to the earlier, smaller id."""
        num_non_essential = int(np.searchsorted(bound_sums, threshold, "right"))
        essential_postings = self._postings[terms[num_non_essential:], window]
        scores = np.einsum(
            "t,tv->v", query[terms[num_non_essential:]], essential_postings
        )
        indices = window.start + np.arange(len(scores))
        self.postings_read += essential_postings.size
        for term_idx in reversed(range(num_non_essential)):
            competitive = np.flatnonzero(scores > threshold - bound_sums[term_idx])
            indices = indices[competitive]
            scores = scores[competitive]
            if not len(indices):
                break
            scores += query[terms[term_idx]] * self._postings[terms[term_idx]][indices]
            self.postings_read += len(indices)
        return indices[scores > threshold], scores[scores > threshold]


def _search_tile(k: int, query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
    vectors = [
        table["vector"].combine_chunks() for table in (query_table, candidate_table)
    ]
    width = max(column.value_lengths().to_numpy().max(initial=0) for column in vectors)
    queries, candidates = map(partial(_to_matrix, width), vectors)
    shard = Shard(candidate_table["vec_id"].to_numpy(), candidates)
    hits = [np.zeros((3, 0), np.int64)]
    for query_id, query in zip(query_table["vec_id"].to_pylist(), queries):
        ids, scores = shard.search(query, k, query_id)
        hits.append([np.full(len(ids), query_id), ids, scores])
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])


def _to_matrix(width: int, vectors: pa.ListArray) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
