"""Mix sources to target weights and deal the mix out over shards.

Every source's documents fall into blocks by a hash of their key.  A source gives
whole passes over its blocks and a last pass that ends at its target.  A splitting
tree then deals the blocks out: at each node, the multivariate hypergeometric
distribution says how many of each source's blocks go left, so that every shard is a
fair sample of the mix while each quota is met exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksmith.llm.joins import broadcast_if_small
from ticksmith.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MAX_PASSES = 2
EVERY = np.iinfo(np.int64).max


def word_count(text: str) -> Column:
    """Words of a text column; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float = MAX_PASSES) -> np.ndarray:
    """Share ``total`` by weight, no source above ``most`` times its size; the excess is shared anew."""
    sizes, caps = np.asarray(sizes, float), most * np.asarray(sizes, float)
    out, open_ = np.zeros(len(sizes)), sizes > 0
    while open_.any():
        left = max(total - out[~open_].sum(), 0.0)
        out[open_] = left * weights[open_] / weights[open_].sum()
        full = open_ & (out >= caps)
        if not full.any():
            break
        out[full] = caps[full]
        open_ &= ~full
    return out


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``quotas`` blocks of each source out over shards of equal size: a row for each shard."""
    out = np.zeros((shards, len(quotas)), np.int64)
    nodes = [(0, shards, np.asarray(quotas, np.int64))]
    while nodes:
        first, last, own = nodes.pop()
        if last - first == 1:
            out[first] = own
            continue
        middle = (first + last) // 2
        to_left = int(own.sum()) * (middle - first) // (last - first)
        left = rng.multivariate_hypergeometric(own, to_left, method="marginals")
        nodes += [(first, middle, left), (middle, last, own - left)]
    return out


@dataclass(frozen=True)
class Mix:
    """Which blocks of each source enter the mix, and in which shards.

    ``sources`` has a row for each source, ``blocks`` one for each block in the mix with
    its ``passes``: the copy's number, its shard, and the place in the block up to which
    documents take part.
    """

    sources: DataFrame
    blocks: DataFrame
    seed: int


def _ordered(key: str, seed: int) -> list[Column]:
    """What decides a document's block and its place in the block; both follow from its key."""
    return [F.xxhash64(F.col(key), F.lit(seed)).alias("at"), F.xxhash64(F.col(key), F.lit(seed + 1)).alias("place")]


def _frame(spark: SparkSession, rows: pd.DataFrame, schema: str) -> DataFrame:
    """Rows from the driver; as an Arrow table they need no Python workers, which pandas rows do."""
    return spark.createDataFrame(pa.Table.from_pandas(rows, preserve_index=False), schema)


def _in_blocks(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows with ``source`` and ``at``, joined to their source and with their ``block``."""
    return (rows.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
            .withColumn("block", F.pmod("at", "n_blocks")))


def plan(docs: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size",
         weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, shard_size: int = 4_000_000, seed: int = 11) -> Mix:
    """Decide how often each document enters the mix, and where.

    Sources, ordered by code point with null last, get the ``weights`` in turn and
    share ``share`` times the sum of all sizes.  The driver holds one row for each
    source and block; a source has about as many blocks as the square root of its
    number of documents.  The same input and seed give the same mix.  Rows of one
    source with equal keys, or without a key, enter the mix together.
    """
    spark = docs.sparkSession
    rows = materialize(docs.select(F.col(source).alias("source"), F.col(size).alias("size"), *_ordered(key, seed)))
    found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = np.array([r["size"] for r in found], float)
    target = targets(sizes, np.resize(np.array(weights, float), len(found)), share * sizes.sum())
    whole = np.floor(np.divide(target, sizes, out=np.zeros(len(found)), where=sizes > 0) + 1e-9).astype(int)
    sources = materialize(_frame(spark, pd.DataFrame({
        "name": pd.Series([r["source"] for r in found], dtype=object), "s": range(len(found)),
        "n_blocks": np.ceil(np.sqrt([r["n"] for r in found])).astype(int), "source_size": sizes.astype(np.int64),
        "target": target, "whole": whole, "rest": np.maximum(target - whole * sizes, 0.0)}),
        "name string, s long, n_blocks long, source_size long, target double, whole long, rest double"))
    placed = _in_blocks(rows, sources)

    # The last pass takes blocks in order up to the target and cuts the block in which it lies.
    before = F.sum("size").over(Window.partitionBy("s").orderBy("block")) - F.col("size")
    ends = materialize(placed.groupBy("s", "block").agg(F.sum("size").alias("size"), F.first("whole").alias("whole"),
                                                        F.first("rest").alias("rest"))
                       .withColumn("left", F.col("rest") - before))
    cut = ends.where("left > 0 AND left < size").select("s", "block", "left")
    middle = F.sum("size").over(Window.partitionBy("s").orderBy("place")) - F.col("size") / 2
    until = (placed.join(broadcast_if_small(cut), ["s", "block"]).groupBy("s", "block", "left", "place")
             .agg(F.sum("size").alias("size")).withColumn("middle", middle).where("middle <= left")
             .groupBy("s", "block").agg(F.max("place").alias("until")))
    passes = (ends.join(until, ["s", "block"], "left")
              .withColumn("last", F.expr("int(rest > 0 AND left > 0 AND (left >= size OR until IS NOT NULL))"))
              .select("s", "block", "whole", "last", F.coalesce("until", F.lit(int(EVERY))).alias("until"),
                      (F.col("size") * F.col("whole") + F.least("left", "size") * F.col("last")).alias("size"))
              .orderBy("s", "block").toPandas())

    rng = np.random.default_rng(seed)
    units = passes.loc[passes.index.repeat((passes["whole"] + passes["last"]).to_numpy(dtype=np.int64))]
    units = units.assign(copy=units.groupby(["s", "block"]).cumcount() + 1).reset_index(drop=True)
    units["until"] = units["until"].where(units["copy"] > units["whole"], EVERY)
    units = units.iloc[rng.permutation(len(units))].sort_values("s", kind="stable")
    quotas = np.bincount(units["s"].to_numpy(dtype=np.int64), minlength=len(found))
    shards = int(min(max(1, -(-int(passes["size"].sum()) // shard_size)), max(len(units), 1)))
    dealt = split_quotas(quotas, shards, rng)
    units["shard"] = np.concatenate(
        [np.repeat(np.arange(shards), dealt[:, s]) for s in range(len(found))] or [np.zeros(0, np.int64)])
    blocks = _frame(spark, units[["s", "block", "copy", "shard", "until"]].astype("int64"),
                    "s long, block long, copy long, shard long, until long")
    blocks = materialize(blocks.groupBy("s", "block").agg(
        F.sort_array(F.collect_list(F.struct("copy", "shard", "until"))).alias("passes")))
    return Mix(sources, blocks, seed)


def place(docs: DataFrame, mix: Mix, key: str = "doc_id", source: str = "source") -> DataFrame:
    """Every row of ``docs`` as ``doc``, with ``source_size``, ``target`` and its ``copies`` in the mix (none to two)."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"), *_ordered(key, mix.seed))
    taken = F.filter("passes", lambda p: F.col("place") <= p["until"])
    none = F.array().cast("array<struct<copy:long,shard:long,until:long>>")
    return (_in_blocks(rows, mix.sources).join(broadcast_if_small(mix.blocks), ["s", "block"], "left")
            .select("doc", "place", "source_size", "target", F.coalesce(taken, none).alias("copies")))


def deal(docs: DataFrame, mix: Mix, key: str = "doc_id", source: str = "source") -> DataFrame:
    """The mixed documents, each shard's together and in random order; columns as in ``docs``."""
    return (place(docs, mix, key, source).select("doc", "place", F.explode("copies").alias("copy"))
            .withColumn("shard", F.col("copy.shard")).repartition("shard")
            .sortWithinPartitions("shard", F.xxhash64("place", "copy.copy")).select("doc.*"))
