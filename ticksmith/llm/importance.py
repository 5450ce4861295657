"""Importance resampling: draw documents that look like a target collection.

Two bags of hashed word n-grams are fitted, one to the target texts and one to the
raw collection.  A document's weight is the ratio of its probabilities under both;
adding Gumbel noise to the logarithm and taking the top k draws k documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.llm.text import windows, word_hashes
from ticksmith.llm.workers import prepare
from ticksmith.session import materialize

BUCKETS = 1 << 16


def _buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all words and word pairs of a batch, and where each text's begin."""
    words, first = word_hashes(column)
    for grams, starts in ((words, first), windows(words, first, 2)):
        yield (grams >> np.uint64(48)).astype(np.int64), starts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for buckets, _ in _buckets(batch.column(0)):
            total += np.bincount(buckets, minlength=BUCKETS)
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["bucket", "n"])


def log_frequencies(texts: DataFrame, smoothing: float = 1.0) -> np.ndarray:
    """Smoothed log probability of each n-gram bucket over all rows of a one-column frame."""
    prepare(texts.sparkSession)
    counts = np.full(BUCKETS, smoothing)
    rows = texts.mapInArrow(_count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[rows["bucket"].to_numpy(dtype=np.int64)] += rows["n"].to_numpy(dtype=np.float64)
    return np.log(counts / counts.sum())


def log_weights(docs: DataFrame, target: np.ndarray, raw: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``log_weight``, the log ratio of target and raw probability; 0 for texts without words."""
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(target - raw)

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        total = np.zeros(len(texts))
        for buckets, starts in _buckets(pa.array(texts, pa.string())):
            sums = np.concatenate([[0.0], np.cumsum(shared.value[buckets])])
            total += sums[starts[1:]] - sums[starts[:-1]]
        return pd.Series(total)

    return docs.withColumn("log_weight", weigh(F.col(text)))


def top_k(rows: DataFrame, by: str, key: str, k: int, small: int = 10_000) -> DataFrame:
    """The ``k`` rows with the largest ``by``; of equal ones, those with the smaller ``key``.

    The k-th value is found by counting in ever narrower ranges, so only the few rows
    around it are ever sorted.  ``rows`` is read several times and should be stored.
    """
    if k <= 0:
        return rows.limit(0)
    low, high, n = rows.agg(F.min(by), F.max(by), F.count(by)).first()
    if n <= k:
        return rows
    above, inside = 0, n
    while inside > small and high > low:
        step = (high - low) / 1000
        part = F.least(F.floor((F.col(by) - low) / step), F.lit(999)).alias("part")
        counts = dict(rows.where(F.col(by).between(low, high)).groupBy(part).count().collect())
        chosen = 999
        while above + counts.get(chosen, 0) < k:
            above += counts.get(chosen, 0)
            chosen -= 1
        members = rows.where(F.col(by).between(low, high) & (part == chosen))
        bottom, top = members.agg(F.min(by), F.max(by)).first()
        if (bottom, top) == (low, high):
            break
        low, high, inside = bottom, top, counts[chosen]
    edge = rows.where(F.col(by).between(low, high)).orderBy(F.desc(by), key).limit(k - above)
    return rows.where(F.col(by) > high).unionByName(edge)


def target_sample(docs: DataFrame, keys: DataFrame, key: str = "doc_id", text: str = "text",
                  max_docs: int = 50_000) -> DataFrame:
    """Texts of about ``max_docs`` of the documents in ``keys`` at most, picked by a hash of the key."""
    share = min(1.0, max_docs / max(keys.count(), 1))
    picked = keys.select(key).where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select(key, text).join(F.broadcast(picked), key, "left_semi").select(text)


def resample(docs: DataFrame, target_texts: DataFrame, share: float, key: str = "doc_id", text: str = "text",
             seed: int = 7) -> DataFrame:
    """Draw ``share`` of the documents: ``key``, ``log_weight`` and ``draw``, the weight with its noise.

    The noise follows from ``seed`` and the key, so reruns draw the same documents.
    An empty collection gives an empty draw; without target texts all weights follow
    the raw collection alone.
    """
    raw = log_frequencies(docs.select(text))
    target = log_frequencies(target_texts)
    uniform = (F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = materialize(log_weights(docs.select(key, text), target, raw, text).select(
        key, "log_weight", (F.col("log_weight") - F.log(-F.log(uniform))).alias("draw")))
    return top_k(scored, "draw", key, round(share * scored.count()))
