"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.workers import prepare

BUCKETS = 1 << 16
GRAM_LENGTHS = (1, 2, 3)
UNDETERMINED = "und"
PIECE_CHARS = 100_000

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of n-gram buckets per language, and the languages' log priors.

    ``weights`` has a row for each language with a number for each bucket, and a last
    one of zero for places without an n-gram.  Its size is languages x buckets, whatever the number of documents.
    """

    languages: tuple[str, ...]
    priors: np.ndarray
    weights: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _pieces(texts: list[str | None], limit: int) -> Iterator[tuple[list[int], list[str]]]:
    """Texts, or parts of long texts, in groups of about ``limit`` characters with their indexes."""
    index, parts, size = [], [], 0
    for i, text in enumerate(texts):
        text = text or ""
        for at in range(0, max(len(text), 1), limit):
            part = text[at:at + limit].lower()
            index.append(i)
            parts.append(part)
            size += len(part)
            if size >= limit:
                yield index, parts
                index, parts, size = [], [], 0
    if parts:
        yield index, parts


def _features(parts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the bucket at every place, and where each part begins.

    Characters other than letters count as one space between words; a part starts
    and ends with a space.  Places without an n-gram get the bucket ``BUCKETS``.
    """
    codes = np.frombuffer("".join(f" {p} " for p in parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    borders = np.cumsum([0, *(len(p) + 2 for p in parts)])
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[borders[:-1]] = True
    borders = np.concatenate([[0], np.cumsum(keep)])[borders]
    codes = np.where(letter, codes, 32)[keep].astype(np.uint64)
    letter = letter[keep]
    for n in GRAM_LENGTHS:
        total = codes.copy()
        for k in range(1, n):
            total[:-k] = total[:-k] * np.uint64(0x110003) + codes[k:]
        bucket = (((total + np.uint64(n)) * _SPREAD) >> np.uint64(48)).astype(np.int32)
        if n == 1:
            bucket[~letter] = BUCKETS
        for k in range(1, n):
            bucket[np.maximum(borders[1:] - k, borders[:-1])] = BUCKETS
        yield bucket, borders[:-1]


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row of ``docs`` whose language is not null.

    Each task counts n-grams per language; only the counts are shuffled and sent to
    the driver.  Without a labelled row the model knows no language.
    """
    prepare(docs.sparkSession)
    rows = (docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL")
            .mapInArrow(_count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(rows["lang"].unique()))
    counts = np.full((BUCKETS + 1, len(languages)), smoothing)
    code = rows["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy(dtype=np.int64)
    counts[rows["bucket"].to_numpy(dtype=np.int64), code] += rows["n"].to_numpy(dtype=np.float64)
    grams = counts[:BUCKETS]
    weights = np.zeros((len(languages), BUCKETS + 1))
    weights[:, :BUCKETS] = (np.log(grams) - np.log(grams.sum(axis=0))).T
    priors = np.log(counts[BUCKETS] / max(counts[BUCKETS].sum(), 1)) if languages else np.zeros(0)
    return LanguageModel(languages, priors, weights)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of n-gram buckets by language; the bucket ``BUCKETS`` has the number of texts."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        texts = np.array(batch.column("text").to_pylist(), dtype=object)
        for lang in set(langs):
            own = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
            mine = texts[langs == lang].tolist()
            for _, parts in _pieces(mine, PIECE_CHARS):
                for bucket, _ in _features(parts):
                    own[:BUCKETS] += np.bincount(bucket, minlength=BUCKETS + 1)[:BUCKETS]
            own[BUCKETS] += len(mine)
    for lang, own in counts.items():
        at = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(at)), pa.array(at.astype(np.int32)), pa.array(own[at])], ["lang", "bucket", "n"])


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and its posterior probability for each text; ``und`` and 0 if it has no letter."""
    sums = np.zeros((len(texts), len(model.languages)))
    letters = np.zeros(len(texts), np.int64)
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    for index, parts in _pieces(texts, PIECE_CHARS):
        for n, (bucket, starts) in zip(GRAM_LENGTHS, _features(parts), strict=True):
            for k, weights in enumerate(model.weights):
                np.add.at(sums[:, k], index, np.add.reduceat(weights.take(bucket), starts))
            if n == 1:
                np.add.at(letters, index, np.add.reduceat(bucket < BUCKETS, starts, dtype=np.int64))
    sums += model.priors
    best = sums.argmax(axis=1)
    share = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
    named = [model.languages[b] if n else UNDETERMINED for b, n in zip(best, letters, strict=True)]
    return named, np.where(letters > 0, share, 0.0)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, predicted from the whole text alone.

    Null texts and texts without a letter get ``und`` and 0.  Equal scores go to the
    language first in the alphabet.  Columns of ``docs`` that have these names already
    are replaced.  No row moves between partitions.
    """
    spark: SparkSession = docs.sparkSession
    prepare(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            named, share = predict(shared.value, texts.tolist())
            yield pd.DataFrame({"lang": named, "score": share})

    # Spark would predict a second time for a filter on the result, in as many workers more.
    return (docs.withColumn("_language", classify.asNondeterministic()(F.col(text)))
            .withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")})
            .drop("_language"))
