"""Importance resampling towards a target collection over a head-tail vocabulary.

Texts count as bags of runs of one or two words.  A run falls into a bucket by its CRC,
and the gain of a bucket tells how much more often the target has it than the raw
collection.  Most runs are a few frequent ones: a bounded head of words, with the CRC
each leaves behind, and of word pairs, with their buckets, is broadcast and looked up.
All others take the CRC directly, which continues from the first word's for pairs.  Both
ways give the same bucket, so the totals are exact whatever the head holds.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.llm.text import folding, word_lists
from ticksmith.llm.workers import prepare
from ticksmith.session import materialize

BUCKETS = 10_000
HEAD = 4096
LONGEST = 64

_FOLDED = folding(r"\x00-\x2F\x3A-\x60\x7B-\x7F")


class _States(dict):
    """CRC by word: frequent ones are stored, others computed."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


@dataclass
class Head:
    """Frequent words with the CRC they leave behind, and frequent pairs with their buckets."""

    width: int = 1
    words: _States = field(default_factory=_States)
    pairs: dict[tuple[bytes, bytes], int] = field(default_factory=dict)


def _runs(text: bytes, width: int) -> Iterator[tuple[list[bytes], list[tuple[bytes, bytes]]]]:
    """Words and word pairs of a text, piece by piece."""
    last: list[bytes] = []
    for words in word_lists(text, _FOLDED):
        yield words, list(zip(last + words, words if last else words[1:], strict=False)) if width > 1 else []
        last = words[-1:] or last


def buckets(text: bytes | None, head: Head) -> Iterator[np.ndarray]:
    """The bucket of every feature of a text, from one piece of it after another."""
    for words, pairs in _runs(text or b"", head.width):
        yield np.fromiter(map(head.words.__getitem__, words), np.int64, len(words)) % BUCKETS
        if pairs:
            known = map(head.pairs.get, pairs)
            yield np.fromiter((crc32(b" " + b, head.words[a]) % BUCKETS if k is None else k
                               for k, (a, b) in zip(known, pairs, strict=True)), np.int64, len(pairs))


def _thin(counts: Counter, most: int) -> None:
    """Leave at most ``most`` entries; all lose what the first one left out had, so common ones always stay."""
    if len(counts) > most:
        less = counts.most_common(most + 1)[-1][1]
        kept = {k: n - less for k, n in counts.items() if n > less}
        counts.clear()
        counts.update(kept)


def frequent(texts: DataFrame, width: int = 1, size: int = HEAD) -> Head:
    """The head of a one-column frame: up to ``size`` of its most frequent words, and pairs if ``width`` is 2.

    All texts are counted.  Each partition keeps and passes on a bounded summary, which holds every
    run that is common in it.  Runs of more than 64 bytes stay in the tail.
    """
    prepare(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [Counter() for _ in range(width)]
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()).to_pylist():
                for words, pairs in _runs(text or b"", width):
                    for total, runs in zip(totals, (words, pairs), strict=False):
                        total.update(runs)
                        if len(total) > 32 * size:
                            _thin(total, 8 * size)
        for total in totals:
            _thin(total, size)
            top = [(r if isinstance(r, tuple) else (r, None), n) for r, n in total.items()]
            top = [(a, b, n) for (a, b), n in top if len(a) + len(b or b"") <= LONGEST]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*top, strict=True), (pa.binary(), pa.binary(), pa.int64()), strict=True)]
                if top else [pa.array([], t) for t in (pa.binary(), pa.binary(), pa.int64())], ["a", "b", "n"])

    counts = materialize(texts.mapInArrow(count, "a binary, b binary, n long").groupBy("a", "b").agg(F.sum("n").alias("n")))
    head = Head(width)
    for kind in ("b IS NULL", "b IS NOT NULL")[:width]:
        for a, b in counts.where(kind).orderBy(F.desc("n"), "a", "b").limit(size).select("a", "b").collect():
            if b is None:
                head.words[bytes(a)] = crc32(bytes(a))
            else:
                head.pairs[bytes(a), bytes(b)] = crc32(bytes(a) + b" " + bytes(b)) % BUCKETS
    return head


def totals(texts: DataFrame, head: Head) -> np.ndarray:
    """How many features of all rows of a one-column frame fall into each bucket."""
    prepare(texts.sparkSession)
    shared = texts.sparkSession.sparkContext.broadcast(head)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()).to_pylist():
                for part in buckets(text, shared.value):
                    np.add.at(total, part, 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    found = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of a bucket's smoothed shares in target and raw texts, rounded down."""
    all_raw, all_target = int(raw.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_raw / ((s + 1) * all_target)))
                     for s, t in zip(raw.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, head: Head, text: str = "text") -> DataFrame:
    """``docs`` with ``weighed``: ``n_words``, ``n_features`` and ``weight``, the rounded-down mean gain (0 without features)."""
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((gain, head))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def mean(texts: pd.Series) -> pd.DataFrame:
        gain, head = shared.value
        rows = []
        for text in texts:
            parts = [(len(b), int(gain[b].sum())) for b in buckets(text and text.encode(), head)]
            n = sum(k for k, _ in parts)
            # A text of w words has w - 1 pairs.
            rows.append(((n + 1) // 2 if head.width > 1 else n, n, sum(s for _, s in parts) // n if n else 0))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return docs.withColumn("weighed", mean(F.col(text)))


def noise(key: str, seed: int) -> F.Column:
    """1000 times Gumbel noise, rounded down; it follows from ``seed`` and the key alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def ranked(rows: DataFrame, k: int, order: list[F.Column], column: str = "rank") -> DataFrame:
    """``rows`` with their place 1, 2, ... in ``order`` where it is at most ``k``, else null.

    The rows are sorted over all tasks; each then counts on from what the tasks before it hold.
    """
    at = F.monotonically_increasing_id()
    placed = materialize(rows.orderBy(*order).withColumn("_at", at))
    part = F.shiftright("_at", 33)
    # One row a task, so the driver can add them up.
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    starts = placed.sparkSession.createDataFrame(
        [(p, b) for (p, _), b in zip(sizes, before, strict=False)], "_part long, _before long")
    rank = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_before") + 1
    return placed.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(
        column, F.when(rank <= k, rank)).select(*rows.columns, column)


def draw(docs: DataFrame, target_texts: DataFrame, percent: int = 10, least_words: int = 20, width: int = 1,
         seed: int = 2024, key: str = "doc_id", text: str = "text", head_size: int = HEAD) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words``, those like the target with better chances.

    Returns every row's key, ``n_features``, ``weight``, ``score`` (weight plus noise) and ``rank``,
    which is null for rows not drawn.  Scores fall with the rank, equal ones go by key, null keys
    last.  Null texts count as empty: weight 0, never drawn unless ``least_words`` is 0.
    """
    head = frequent(docs.select(text), width, head_size)
    gain = gains(totals(docs.select(text), head), totals(target_texts, head))
    scored = materialize(weigh(docs.select(key, text), gain, head, text)
                         .select(key, "weighed.*", (F.col("weighed.weight") + noise(key, seed)).alias("score")))
    fit = F.col("n_words") >= least_words
    # Scores are whole numbers over a narrow range, so there are only some ten thousand different ones.
    counts = scored.where(fit).groupBy("score").count().orderBy(F.desc("score")).collect()
    k = percent * sum(n for _, n in counts) // 100
    lowest, taken = None, 0
    for score, n in counts:
        if taken >= k:
            break
        lowest, taken = score, taken + n
    drawn = fit & (F.col("score") >= lowest) if lowest is not None else F.lit(False)
    order = [F.desc("score"), F.asc_nulls_last(key), F.col("n_features"), F.col("weight")]
    return (ranked(scored.where(drawn), k, order)
            .unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))
            .select(key, "n_features", "weight", "score", "rank"))
