"""Exact top-k inner products by the threshold algorithm over sorted per-dimension lists.

Vectors are dealt into blocks.  A block keeps one list per dimension, sorted by that component.
A query reads all lists in step, from the end that its own component's sign favours, and scores
every vector it meets.  The components at the current depth bound the score of every vector not
yet met; once the bound lies below the k-th best score, the block is finished.  Queries that the
bound does not settle by ``DEPTHS`` read their lists to the end, as one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_ROWS = 8192
QUERY_ROWS = 16384
DEPTHS = (8, 32)
_HITS = "query_id long, vec_id long, score long"


def best_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, vec ids, scores) of each query's k best in the block, itself left out.

    ``ids`` ascend.  Components are whole numbers held as doubles, so products are exact up to 2**53.
    """
    order = np.argsort(vectors, axis=0, kind="stable")
    dims = np.arange(vectors.shape[1])
    unsettled = []
    for row, (query_id, query) in enumerate(zip(query_ids, queries, strict=True)):
        use = dims[query != 0]
        for depth in DEPTHS:
            if depth * len(use) >= len(ids):
                unsettled.append(row)
                break
            high = query[use] > 0
            met = np.unique(np.where(high, order[-depth:, use][::-1], order[:depth, use]))
            met = met[ids[met] != query_id]
            scores = vectors[met] @ query
            edge = np.where(high, order[-depth, use], order[depth - 1, use])
            bound = (query[use] * vectors[edge, use]).sum()
            if len(met) >= k and np.partition(scores, -k)[-k] > bound:
                yield query_id, *_first(ids[met], scores, k)
                break
        else:
            unsettled.append(row)
    for at in range(0, len(unsettled), 256):
        rows = unsettled[at:at + 256]
        for row, scores in zip(rows, queries[rows] @ vectors.T, strict=True):
            other = ids != query_ids[row]
            yield query_ids[row], *_first(ids[other], scores[other], k)


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        near = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def top_k(vectors: DataFrame, is_query: Column, k: int, *, id_col: str = "vec_id",
          vector_col: str = "components") -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best inner products of each query row.

    ``vector_col`` is an array of whole numbers.  Vectors that are null, hold a null, or have a null
    id take no part; vectors of other lengths only meet their own length.  Equal scores rank by the
    smaller id; rows that repeat an id count as one row, the one with the smallest vector.
    Queries with fewer than ``k`` candidates return them all.

    Every query meets every block.  Queries are dealt into groups of about ``QUERY_ROWS``, and one task
    at a time holds one block and one group, so its memory does not grow with the table.
    """
    rows = (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()
                          & ~F.exists(vector_col, lambda x: x.isNull()) & (F.size(vector_col) > 0))
            .groupBy(F.col(id_col).cast("long").alias("vec_id"))
            .agg(F.min(F.struct(F.col(vector_col).cast("array<double>").alias("x"), is_query.alias("q"))).alias("v"))
            .select("vec_id", F.col("v.x").alias("x"), F.col("v.q").alias("q")))
    total, queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, groups = -(-max(total, 1) // BLOCK_ROWS), -(-max(queries, 1) // QUERY_ROWS)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    members = rows.select("vec_id", "x", F.lit(False).alias("query"), dealt(blocks).alias("block"), every(groups).alias("group"))
    asked = rows.where("q").select("vec_id", "x", F.lit(True).alias("query"), every(blocks).alias("block"), dealt(groups).alias("group"))

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, own in frame.groupby(frame["x"].str.len()):
            own = own.sort_values("vec_id")
            base, wanted = own[~own["query"]], own[own["query"]]
            if len(base) and len(wanted):
                found += [pd.DataFrame({"query_id": q, "vec_id": ids, "score": scores.astype(np.int64)})
                          for q, ids, scores in best_in_block(base["vec_id"].to_numpy(), np.stack(base["x"]),
                                                              wanted["vec_id"].to_numpy(), np.stack(wanted["x"]), k)]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    hits = members.unionByName(asked).groupBy("block", "group").applyInPandas(search, _HITS)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
