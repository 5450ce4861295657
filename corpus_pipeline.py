"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``run`` stores
what a stage returns as Parquet and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm import language_id, mixing, packing, pii, sketch_join
from ticksmith.llm.joins import broadcast_if_small
from ticksmith.session import materialize, work_dir

MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach, and fill in missing languages.

    Texts that are null, have no letter or fit two languages alike go.  Without any
    labelled document, only texts without letters go.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = language_id.identify(docs.select(F.struct("*").alias("doc"), "text"), model)
    return (named.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
            .select(F.col("doc").withField("lang", F.coalesce("doc.lang", "lang_pred")).alias("doc")).select("doc.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of nearly equal ones.

    Of rows with the same doc_id and text, or with the same text and no doc_id, one stays.
    Where a doc_id has several texts, it goes only if each of them is nearly equal to a
    document with a smaller one.
    """
    groups = materialize(sketch_join.similar_groups(docs))
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("n"), F.max(F.col("component_id")).alias("component_id"))
    others = ids.where("component_id < doc_id").select("doc_id")
    kept = docs.join(broadcast_if_small(others), "doc_id", "left_anti").select(docs.columns)
    repeated = materialize(ids.where("n > 1").select(F.col("doc_id").alias("_id")))
    if repeated.isEmpty():
        return kept
    same = kept["doc_id"].eqNullSafe(repeated["_id"])
    return kept.join(repeated, same, "left_anti").unionByName(
        kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets; every document stays."""
    return pii.redact(docs, pii.identify(docs)).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents up to twice or leave them out, so that the sources meet their target weights."""
    return mixing.deal(docs, mixing.plan(docs.select("doc_id", "source", mixing.word_count("text").alias("size"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences; copies of a document never share one."""
    return packing.pack(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
