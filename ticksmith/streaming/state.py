"""Output tables of streaming jobs, written once per micro-batch and readable as streams.

A table is a Parquet folder partitioned by ``batch_id``.  Spark commits a batch by renaming its
whole partition into place, so where the file system renames folders atomically, readers see all
of a batch or none of it.  A batch that is there is not written again: a replay after a failure
leaves it as readers may already have seen it.  It is still computed, since Spark saves the state of
a stateful stream while it computes the batch.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchTable:
    """A table whose rows are written per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._with_id = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])

    def read_with_ids(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(self._with_id).parquet(self.path)
        except AnalysisException:
            return None

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.select(*[f.name for f in self.schema.fields])
         .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path))

    def write_once(self, df: DataFrame, batch_id: int) -> DataFrame | None:
        """Write the batch unless it is there; returns its rows, None if it has none."""
        if self.at(batch_id) is None:
            self.write(df, batch_id)
        else:
            df.write.format("noop").mode("overwrite").save()
        return self.at(batch_id)

    def latest_id(self, before: int | None = None) -> int | None:
        """The newest batch id, or the newest one below ``before``."""
        df = self.read_with_ids()
        if df is None:
            return None
        if before is not None:
            df = df.filter(F.col("batch_id") < before)
        return df.agg(F.max("batch_id")).first()[0]

    def at(self, batch_id: int) -> DataFrame | None:
        """Rows written by ``batch_id``; None if that batch wrote none."""
        try:
            return self.spark.read.schema(self.schema).parquet(os.path.join(self.path, f"batch_id={batch_id}"))
        except AnalysisException:
            return None

    def all_rows(self) -> DataFrame:
        df = self.read_with_ids()
        return self.empty() if df is None else df.drop("batch_id")

    def stream(self) -> DataFrame:
        """The table as a stream of whole batches."""
        if self.read_with_ids() is None:
            self.write(self.empty(), 0)
        return self.spark.readStream.schema(self._with_id).parquet(self.path).drop("batch_id")

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)
