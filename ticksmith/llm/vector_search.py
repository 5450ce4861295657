"""Exact search for the vectors with the largest inner product, pruned by score bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.llm.workers import prepare

SHARD_ROWS = 4096
QUERY_ROWS = 2048
STEP = 8


def quantize(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """``key`` and ``parts``: floor(scale * x) of every component.

    Vectors that are null, or have a null or non-finite component, are left out.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col(vector).isNotNull()).where(~bad)
            .select(F.col(key), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("parts")))


def _matrix(parts: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; missing components are 0.  Products are exact up to 2^53."""
    out = np.zeros((len(parts), width))
    for i, row in enumerate(parts):
        out[i, :len(row)] = row
    return out


class Shard:
    """Postings of one shard: per dimension the values of all rows, with their least and largest."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.postings = ids[order], np.ascontiguousarray(rows[order].T)
        self.low, self.high = self.postings.min(axis=1), self.postings.max(axis=1)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best rows but the query's own, by score and then id, and their scores.

        Each dimension adds |q| times the distance from the end that suits the query
        least, so no term is negative and partial sums are lower bounds.  Terms with
        large bounds are essential and are summed over all rows; once the bounds of the
        others cannot lift most rows to the k-th best sum, only the rows still in the
        race are probed for them.
        """
        bound = np.abs(query) * (self.high - self.low)
        worst = np.where(query > 0, self.low, self.high)
        terms = np.argsort(-bound, kind="stable")
        rows = np.flatnonzero(self.ids != query_id)
        rest, sums = float(bound.sum()), np.zeros(len(rows))
        everything = len(rows) == len(self.ids)
        for at in range(0, len(terms), STEP):
            own = terms[at:at + STEP]
            values = self.postings[own] if everything else self.postings[np.ix_(own, rows)]
            sums = sums + query[own] @ values - query[own] @ worst[own]
            rest -= float(bound[own].sum())
            if len(rows) > k and at + STEP < len(terms):
                least = np.partition(sums, len(sums) - k)[len(sums) - k]
                stay = sums + rest >= least
                if stay.mean() < 0.7:
                    rows, sums, everything = rows[stay], sums[stay], False
        scores = np.rint(sums + query @ worst).astype(np.int64)
        top = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[top]], scores[top]


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id") -> DataFrame:
    """For each query the ``k`` other vectors with the largest inner product, ties to smaller keys.

    Both frames come from ``quantize`` and have integer keys.  Vectors fall into shards and queries into
    blocks; every block meets every shard in a task of bounded size, and the shards'
    best are merged.  Returns ``query_id``, ``rank`` from 1, the key and ``score``;
    all others where there are fewer than ``k``.
    """
    prepare(vectors.sparkSession)
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (rows.select(F.col(key).cast("long").alias("id"), "parts")
                .withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def meet(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            width = max(asked["parts"].map(len).max(), held["parts"].map(len).max())
            shard = Shard(held["id"].to_numpy(), _matrix(held["parts"], width))
            for query_id, query in zip(asked["id"], _matrix(asked["parts"], width), strict=True):
                ids, scores = shard.best(query_id, query, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec": [], "score": []}, dtype="int64")

    left = dealt(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
    right = dealt(vectors, "shard", shards, "block", blocks).groupBy("shard", "block")
    best = left.cogroup(right).applyInPandas(meet, "query_id long, vec long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec").alias(key), "score"))
