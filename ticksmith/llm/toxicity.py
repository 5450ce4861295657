"""Toxicity scores from a weighted lexicon, matched in disguised spellings as well."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.llm.text import windows, word_hashes
from ticksmith.llm.workers import prepare

# Letters of other scripts that look like Latin ones.
HOMOGLYPHS = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
              "ԁ": "d", "һ": "h", "ԛ": "q", "ԝ": "w", "к": "k", "м": "m", "т": "t", "α": "a", "ε": "e", "ο": "o",
              "ρ": "p", "ν": "v", "τ": "t", "κ": "k", "ι": "i", "υ": "u", "χ": "x", "ı": "i"}
# Digits written for letters.  1 stands for both i and l, so folding writes l as i too.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "l": "i"}
# Ordinary phrases in which a word of the lexicon is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown", "sore loser")

STEM_LENGTHS = (4, 5, 6)
MAX_TRAINING_DOCS = 20_000


class _Folding(dict):
    """Translation table for ``str.translate`` that works out a character when it first occurs."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKC", chr(code)).lower()
        if unicodedata.category(chr(code)) == "Cf":
            char = ""
        elif not char.isalnum():
            char = " "
        char = "".join(HOMOGLYPHS.get(c, c) for c in char)
        self[code] = folded = "".join(DIGITS.get(c, c) for c in char)
        return folded


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """Words of ``text`` in folded spelling, with one space before, between and after them."""
    return f" {' '.join((text or '').translate(_FOLDING).split())} "


@dataclass(frozen=True)
class ToxicityModel:
    """Folded terms with their weights, harmless phrases, and the calibration of the score.

    A term begins with a space; a whole word also ends with one, a stem does not.
    """

    terms: dict[str, float]
    exceptions: tuple[str, ...]
    coefficients: tuple[float, ...]

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        found.make_automaton()
        return found


def evidence(automaton: ahocorasick.Automaton, text: str | None) -> tuple[float, int]:
    """Summed weights of the lexicon's words in a text, and its number of words.

    Where several terms match one word, the heaviest counts.  Words inside an
    exception phrase don't count.
    """
    folded = fold(text)
    hits: dict[int, float] = {}
    harmless: list[tuple[int, int]] = []
    if len(automaton):
        for end, (length, weight) in automaton.iter(folded):
            start = end + 1 - length
            if weight is None:
                harmless.append((start, end))
            else:
                hits[start] = max(weight, hits.get(start, 0.0))
    for start, end in harmless:
        for at in [a for a in hits if start <= a < end]:
            del hits[at]
    return sum(hits.values()), folded.count(" ") - 1


def _inputs(weight: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What the calibration sees: any hit at all, the weight, and the weight per hundred words."""
    return np.column_stack([np.ones(len(weight)), weight > 0, np.log1p(weight),
                            np.log1p(100 * weight / np.maximum(words, 1))])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    beta = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty
        beta += np.linalg.solve(hessian, x.T @ (y - p) - penalty @ beta)
    return beta


def _terms(words: set[str]) -> set[str]:
    stems = {f" {w[:n]}" for w in words for n in STEM_LENGTHS if len(w) >= n}
    return stems | {f" {w} " for w in words}


def _count_terms(batches: Iterator[pa.RecordBatch], most: int = 200_000) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = (Counter(), Counter())

    def flush() -> Iterator[pa.RecordBatch]:
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)],
            ["term", "clean", "toxic"])
        for c in counts:
            c.clear()

    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
            counts[label].update(_terms(set(fold(text).split())))
            if len(counts[0]) + len(counts[1]) > most:
                yield from flush()
    yield from flush()


@F.pandas_udf(T.LongType())
def _least_shingle(text: pd.Series) -> pd.Series:
    """The smallest hash of a text's word triples: mostly the same for near copies."""
    shingles, first = windows(*word_hashes(pa.array(text, pa.string())), 3)
    return pd.Series([int(shingles[a:b].min() >> np.uint64(1)) if b > a else -1 - i
                      for i, (a, b) in enumerate(zip(first, first[1:], strict=False))], dtype="int64")


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic", text: str = "text",
        exceptions: tuple[str, ...] = EXCEPTIONS, max_docs: int = MAX_TRAINING_DOCS,
        significance: float = 36.0) -> ToxicityModel:
    """Learn terms, weights and calibration from labelled documents.

    At most about ``max_docs`` labelled rows are used, picked by a hash of the key;
    near copies count once.  A term enters the lexicon if toxic documents have it so
    much more often that the log-likelihood ratio is at least ``significance``.  Rows
    with a null label or key are left out; without labels every text scores 0.
    """
    prepare(docs.sparkSession)
    labels = labels.select(F.col(key).alias("_key"), (F.col(label) > 0).cast("int").alias("label")).dropna()
    share = min(1.0, max_docs / max(labels.count(), 1))
    picked = labels.where(F.pmod(F.xxhash64("_key"), F.lit(1_000_000)) < int(share * 1_000_000))
    # No more than max_docs pairs of numbers, so the texts need not be shuffled to find theirs.
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(picked), "_key")
    rows = (rows.withColumn("_near", _least_shingle("text")).groupBy("_near", "label")
            .agg(F.min_by("text", "_key").alias("text")).select("text", "label"))
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not toxic:
        return ToxicityModel({}, (), (-30.0, 0.0, 0.0, 0.0))
    counted = (rows.mapInArrow(_count_terms, "term string, clean long, toxic long")
               .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .withColumn("expected", (F.col("clean") + F.col("toxic")) * toxic / (clean + toxic))
               .where("toxic > expected")
               .withColumn("ratio", 2 * (F.col("toxic") * F.log(F.col("toxic") / F.col("expected")) + F.when(
                   F.col("clean") > 0, F.col("clean") * F.log(
                       F.col("clean") / (F.col("clean") + F.col("toxic") - F.col("expected")))).otherwise(0.0)))
               .where(F.col("ratio") >= significance))
    weights = {r["term"]: float(np.log((r["toxic"] + 0.5) / (toxic + 1)) - np.log((r["clean"] + 0.5) / (clean + 1)))
               for r in counted.select("term", "clean", "toxic").toLocalIterator()}
    terms = {t: w for t, w in weights.items() if w >= 2.0}
    draft = ToxicityModel(terms, tuple(fold(p) for p in exceptions), ())
    sample = rows.mapInArrow(_measure(draft), "weight double, words long, label int").toPandas()
    beta = _logistic(_inputs(sample["weight"].to_numpy(), sample["words"].to_numpy()), sample["label"].to_numpy())
    return ToxicityModel(draft.terms, draft.exceptions, tuple(beta.tolist()))


def _measure(model: ToxicityModel):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = [evidence(automaton, t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in found], pa.float64()), pa.array([n for _, n in found], pa.int64()),
                 batch.column("label")], ["weight", "words", "label"])

    return measure


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", column: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that a text is toxic; null and empty texts get that of a text without hits."""
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton, beta = shared.value.automaton(), np.array(shared.value.coefficients)
        for texts in batches:
            found = np.array([evidence(automaton, t) for t in texts], dtype=np.float64).reshape(-1, 2)
            yield pd.Series(1 / (1 + np.exp(-np.clip(_inputs(found[:, 0], found[:, 1]) @ beta, -30, 30))))

    return docs.withColumn(column, rate(F.col(text)))
