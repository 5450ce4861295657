"""Near-duplicates by SimHash fingerprints that differ in a few bits.

A fingerprint has a bit set if over half of a text's shingle hashes have it set, so
texts that share most shingles differ in few bits.  Two fingerprints at most r bits apart
meet in the middle: some number is within r/2 bits of both.  Every distinct fingerprint
therefore gives all variants within r/2 bits, and those that share a variant are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.llm.components import components
from ticksmith.llm.joins import lookup
from ticksmith.llm.text import folding, word_lists
from ticksmith.llm.workers import prepare
from ticksmith.session import materialize

WIDTH = 3
SEED = 42
BITS = 64

_FOLDED = folding(r"\x20\x09-\x0D")


def _shingles(text: bytes) -> Iterator[np.ndarray]:
    """Hashes of the shingles of a text, repeats included, from one piece of it after another."""
    tail: list[bytes] = []
    short = True
    for words in word_lists(text, _FOLDED):
        words = tail + words
        tail = words[-(WIDTH - 1):]
        if len(words) < WIDTH:
            continue
        short = False
        line = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        yield np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in
                        zip(starts[:1 - WIDTH].tolist(), ends[WIDTH - 1:].tolist(), strict=True)], np.uint64)
    if short and tail:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(tail), SEED)], np.uint64)


def fingerprint(text: bytes | None) -> int:
    """The fingerprint as an unsigned number; 0 for a text without words."""
    ones, n = np.zeros(BITS, np.int64), 0
    for hashes in _shingles(text or b""):
        n += len(hashes)
        for at in range(0, len(hashes), 1 << 16):
            part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8)
            ones += np.unpackbits(part).reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes())


def with_fingerprints(docs: DataFrame, text: str = "text", column: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each text as a signed 64-bit number."""
    prepare(docs.sparkSession)

    @F.arrow_udf("long")
    def sign(texts: pa.Array) -> pa.Array:
        made = [fingerprint(t) for t in texts.cast(pa.large_binary()).to_pylist()]
        return pa.array(np.array(made, np.uint64).view(np.int64))

    return docs.withColumn(column, sign(F.col(text)))


def links(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``fingerprint`` values at most ``distance`` bits apart.

    Of fingerprints that share a variant, each is linked with the next larger one: all of them are
    close to one another, so their components come out whole.  No variant has more of them than a
    fingerprint has variants.  ``distance`` is an even number.
    """
    if distance % 2:
        raise ValueError("distance must be even: each side gives variants within half of it")
    masks = [sum(1 << b for b in bits) for k in range(distance // 2 + 1) for bits in combinations(range(BITS), k)]
    masks = F.array(*(F.lit(m - (1 << BITS) if m >> (BITS - 1) else m) for m in masks))
    near = fingerprints.select("fingerprint", F.explode(masks).alias("mask")).select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "fingerprint")
    before = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    return (near.select(before.alias("a"), F.col("fingerprint").alias("b"))
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).distinct())


def near_groups(docs: DataFrame, distance: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    Texts are linked if their fingerprints differ in at most ``distance`` bits; the
    component is named after its smallest key.  Null texts and texts without words have
    fingerprint zero and are linked like any other.  Rows may repeat; a null key names no
    component, unless all keys of the component are null.
    """
    signed = materialize(with_fingerprints(docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))).drop("text"))
    distinct = materialize(signed.groupBy("fingerprint").agg(F.min("doc").alias("doc"), F.count("*").alias("n")))
    roots = components(links(distinct, distance))
    members = materialize(distinct.join(roots, distinct["fingerprint"] == roots["node"]).select("fingerprint", "doc", "root"))
    smallest = members.groupBy("root").agg(F.min("doc").alias("component_id"), F.count("*").alias("members"))
    grouped = lookup(members, smallest, "root", "members").select("fingerprint", "component_id")
    named = distinct.join(grouped, "fingerprint", "left").select(
        "fingerprint", "n", F.coalesce("component_id", "doc").alias("component_id"))
    return lookup(signed, named, "fingerprint", "n").select(
        F.col("doc").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
