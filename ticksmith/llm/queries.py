"""The operators applied to whole tables, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm import (importance, infilling, language_id, mixing, packing, pii, quality_rules, simhash, sketch_join,
                           target_draw, toxicity, vector_search, warc)
from ticksmith.llm.joins import broadcast_if_small
from ticksmith.session import materialize, work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(parts: int, chosen: int) -> Column:
    """Whether a document belongs to the fold that is held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == chosen


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _fold(5, 0))
    model = language_id.fit(docs.where("NOT held_out"))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back: size, digest and type of each record."""
    path = work_dir(spark, "warc")
    warc.write(_table(spark, data_dir, "pages"), path)
    return warc.read(spark, path).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", _fold(4, 2).alias("held_out"))
    model = toxicity.fit(docs.where("NOT held_out"), _table(spark, data_dir, "labels").where(~_fold(4, 2)))
    return toxicity.score(docs, model, column="score").select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are linked by nearly equal wording."""
    return sketch_join.similar_groups(_table(spark, data_dir, "documents"))


def quality_sample(spark: SparkSession, data_dir: str, share: float = 0.85) -> DataFrame:
    """Draw most of the documents, those that read like the ones labelled as good before others."""
    docs = _table(spark, data_dir, "documents")
    good = _table(spark, data_dir, "labels").where("quality = 1")
    return importance.resample(docs, importance.target_sample(docs, good), share)


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    entries = quality_rules.ledger(quality_rules.measure(_table(spark, data_dir, "documents")))
    return entries.select("doc_id", *quality_rules.MEASURES, "failed", (~quality_rules.passes("base")).alias("base_failed"),
                          (quality_rules.passes("base") & quality_rules.passes("v1")).alias("kept"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the known kinds and all spans."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["rank"] == pii.ORDER.index(kind))).cast("long").alias(f"n_{kind}")

    return pii.identify(_table(spark, data_dir, "documents")).select(
        "doc_id", *(count(k) for k in pii.KINDS), F.sha2(pii.written("base").cast("binary"), 256).alias("base_sha256"),
        pii.written("spans").alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of up to 2048 words; near copies never share one.

    Rows are known by a hash of key and text, so null and repeated keys are told apart.
    Texts without words have no near copies and count by the text itself.
    """
    docs = _table(spark, data_dir, "documents").withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = sketch_join.similar_groups(docs, key="_row").where("component_id <> _row").select(
        "_row", F.col("component_id").alias("_near")).distinct()
    cluster = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.coalesce("_near", "_row")).otherwise(
        F.xxhash64(F.coalesce("text", F.lit(""))))
    return packing.pack(docs.join(broadcast_if_small(groups), "_row", "left").withColumn("_cluster", cluster),
                        cluster="_cluster")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    vectors = vector_search.quantize(_table(spark, data_dir, "embeddings"))
    return vector_search.search(vectors, vectors.where("vec_id % 20 = 0"), 20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, by its source's target."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    docs = materialize(docs)
    return mixing.place(docs, mixing.plan(docs)).select(
        "doc.doc_id", "doc.size", "source_size", "target", (F.col("doc.size") * F.size("copies")).alias("taken"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 2 bits."""
    return simhash.near_groups(_table(spark, data_dir, "documents"), distance=2)


def benchmark_like_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like those of the benchmark."""
    return target_draw.draw(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark").select("text"), percent=10)


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for infilling: form, sizes, and digests of the output and of the text restored from it."""
    def digest(column: str) -> Column:
        return F.sha2(F.col(column).cast("binary"), 256)

    made = infilling.transform(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "infilling.*")
    return infilling.restore(made, "output", "form").select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        digest("output").alias("output_sha256"), digest("restored").alias("restored_sha256"))
