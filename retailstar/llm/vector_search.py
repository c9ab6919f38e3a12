"""Exact top-k inner-product search by the threshold algorithm.

Vectors and queries are dealt into blocks of bounded size, and every block of
queries meets every block of vectors. A task sorts its vectors by each dimension.
For a query it reads all lists from their best end at once and scores the vectors
it comes across in full. The values at the current depth bound the score of every
vector not seen yet, so it stops once that bound is below the k-th result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 2048
QUERIES_PER_BLOCK = 1024


def threshold_top_k(vectors: np.ndarray, ids: np.ndarray, lists: np.ndarray, query: np.ndarray,
                    own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best vectors, ties to the smaller id.

    `lists` holds for each dimension the vectors' positions in ascending order of value.
    """
    n = len(ids)
    used = np.flatnonzero(query)
    up, down = used[query[used] > 0], used[query[used] < 0]
    seen, best, scores = np.zeros(n, dtype=bool), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    depth = 0
    while depth < n:
        deeper = min(n, max(4 * k, 4 * depth)) if len(used) else n
        met = np.zeros(n, dtype=bool)
        met[lists[n - deeper:n - depth, up]] = True
        met[lists[depth:deeper, down]] = True
        if deeper == n:
            met[:] = True
        new = np.flatnonzero(met & ~seen & (ids != own))
        seen |= met
        best = np.concatenate([best, new])
        scores = np.concatenate([scores, vectors[new] @ query])
        top = np.lexsort((ids[best], -scores))[:k]
        best, scores = best[top], scores[top]
        depth = deeper
        bound = (vectors[lists[n - depth, up], up] @ query[up]) + (vectors[lists[depth - 1, down], down] @ query[down])
        if len(best) == k and scores[-1] > bound:
            break
    return ids[best], scores


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), dtype=np.int64)
    for i, values in enumerate(column):
        values = values.values.to_numpy(zero_copy_only=False)
        out[i, :len(values)] = values
    return out


def _search(k: int) -> Callable[[pa.Table], pa.Table]:
    def search(block: pa.Table) -> pa.Table:
        is_query = block["is_query"].to_numpy()
        queries, rows = block.filter(pa.array(is_query)), block.filter(pa.array(~is_query))
        found: list[list[np.ndarray]] = [[np.empty(0, dtype=np.int64)] for _ in range(3)]
        if len(queries) and len(rows):
            width = max(len(v.values) for side in (queries, rows) for v in side["vector"])
            vectors, ids = _matrix(rows["vector"], width), rows["id"].to_numpy()
            lists = np.argsort(vectors, axis=0, kind="stable")
            wanted = _matrix(queries["vector"], width)
            largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(wanted).max(initial=0)) * width
            if largest < 2 ** 53:  # floats are exact here, and much faster to multiply
                vectors, wanted = vectors.astype(np.float64), wanted.astype(np.float64)
            for query_id, query in zip(queries["id"].to_numpy(), wanted, strict=True):
                near, scores = threshold_top_k(vectors, ids, lists, query, query_id, k)
                for column, values in zip(found, (np.full(len(near), query_id), near, scores), strict=True):
                    column.append(values.astype(np.int64))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, found), strict=True)))
    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the highest inner product for each query, exactly.

    Both tables hold (id long, vector array<long>). A query never finds its own
    id. Shorter vectors count as padded with zeros. Repeated rows count once; an
    id with several vectors is a candidate with each, and as a query it is its
    smallest vector. Rows with a null id or vector take no part. Returns
    query_id, rank (from 1), vec_id and score, ties to the smaller vec_id.
    """
    present = "id is not null and vector is not null"
    vectors = vectors.select("id", "vector").where(present).distinct()
    queries = queries.select("id", "vector").where(present).groupBy("id").agg(F.min("vector").alias("vector"))
    parts = -(-vectors.count() // VECTORS_PER_BLOCK) or 1
    query_parts = -(-queries.count() // QUERIES_PER_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, n: int, other: str, others: int, is_query: bool) -> DataFrame:
        return rows.select("id", "vector", F.lit(is_query).alias("is_query"),
                           F.pmod(F.xxhash64("id", "vector"), F.lit(n)).alias(own),
                           F.explode(F.sequence(*(F.lit(x).cast("long") for x in (0, others - 1)))).alias(other))

    blocks = dealt(vectors, "part", parts, "query_part", query_parts, False).unionByName(
        dealt(queries, "query_part", query_parts, "part", parts, True))
    found = blocks.groupBy("part", "query_part").applyInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_components(embedding: str, scale: int = 1024) -> F.Column:
    """floor(scale * x) of every component, or null if the vector or a component is missing or not finite."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))
