"""Settings for operators that read long texts in Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ticksmith.session import ship_package

# Arrow batches hold this many rows and bytes at most; the default of 10,000 rows is meant for short ones.
BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": 500, "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20}


def prepare(spark: SparkSession) -> None:
    """Send the package to the workers and bound the session's Arrow batches."""
    ship_package(spark)
    for name, most in BATCH.items():
        spark.conf.set(name, str(most))
