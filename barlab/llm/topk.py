"""Exact top-k by inner product with Fagin's threshold algorithm.

Vectors stand in blocks. Inside a block every dimension has its own sorted
list. A query reads all lists in parallel from their good end, scores each
vector it meets in full, and stops once the scores at the current depth add up
to less than its k-th best: no unseen vector can then reach it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barlab.session import materialize


def threshold_search(values: np.ndarray, ids: np.ndarray, order: np.ndarray, query: np.ndarray, own: int, k: int):
    """Ids and scores of the ``k`` best rows of ``values`` for one query, best first, ties to smaller ids.

    ``order`` holds the rows of every dimension by rising value; the row with id ``own`` is left out.
    """
    n, up = len(ids), query >= 0
    seen = ids == own
    best, scores, at, step = np.zeros(0, ids.dtype), np.zeros(0, np.int64), 0, max(1, k // 2)
    while at < n:
        end = min(n, at + step)
        rows = np.concatenate([order[n - end : n - at, up].ravel(), order[at:end, ~up].ravel()])
        new = np.zeros(n, bool)
        new[rows] = True
        new = np.flatnonzero(new & ~seen)
        seen[new] = True
        best, scores = np.concatenate([best, ids[new]]), np.concatenate([scores, values[new] @ query])
        first = np.lexsort((best, -scores))[:k]
        best, scores = best[first], scores[first]
        edge = np.where(up, order[n - end], order[end - 1])
        if len(best) == k and values[edge, np.arange(len(query))] @ query < scores[-1]:
            break
        at, step = end, step * 2
    return best, scores


def top_k(
    vectors: DataFrame, key: str, vector: str, is_query, k: int = 10, scale: float = 1024.0, block: int = 2048, queries: int = 1024
) -> DataFrame:
    """``query_id, rank, vec_id, score`` for every query among ``vectors``: its ``k`` best other vectors.

    Components are compared as ``floor(scale * x)``, so scores are exact integers.
    Queries (the condition ``is_query``) meet all vectors of their length block by
    block. Null vectors, null ids and vectors with a null, infinite or NaN
    component take no part; an id that repeats keeps its smallest vector. An
    empty table gives no rows.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = materialize(
        vectors.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & usable)
        .groupBy(F.col(key).cast("long").alias("id")).agg(F.min(vector).alias("v"))
        .select("id", F.transform("v", lambda x: F.floor(x.cast("double") * scale)).alias("v"), F.size("v").alias("length")), "vectors")
    asked = rows.filter(is_query(F.col("id")))
    blocks = max(1, math.ceil(rows.count() / block))
    rounds = max(1, math.ceil(asked.count() / queries))
    mixed = F.xxhash64("id", F.lit(3))
    stored = rows.withColumn("b", F.pmod(mixed, F.lit(blocks))).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))))
    asking = asked.withColumn("q", F.pmod(mixed, F.lit(rounds))).withColumn("b", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(left) and len(right):
            values, ids = np.stack(left["v"].to_numpy()).astype(np.int64), left["id"].to_numpy()
            order = np.argsort(values, axis=0)
            for own, query in zip(right["id"], right["v"], strict=True):
                best, scores = threshold_search(values, ids, order, np.asarray(query, dtype=np.int64), own, k)
                out.append(pd.DataFrame({"query_id": own, "vec_id": best, "score": scores}))
        return pd.concat(out, ignore_index=True)

    keys = ["length", "b", "q"]
    found = stored.groupBy(*keys).cogroup(asking.groupBy(*[F.col(c).cast(t).alias(c) for c, t in stored.select(keys).dtypes])).applyInPandas(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
