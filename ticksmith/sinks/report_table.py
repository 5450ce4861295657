"""Targets for the daily report upsert, keyed by ``(exchange, session_f, day)``.

Spark's writers have no upsert mode, so each target replaces whole rows by
key in its own way:

* ``ParquetReportTable``: a table partitioned by the year of ``day``; the
  touched years are rebuilt (stored rows kept, recomputed keys replaced) in a
  staging folder and then swapped in with dynamic partition overwrite.  A year
  holds few rows, while a folder for each day would make every read list
  thousands of them;
* ``JdbcReportTable``: rows go to a staging table with ``df.write.jdbc`` and
  one statement replaces or inserts them by key, leaving ``updated_at`` to the
  database.

Both are idempotent: writing the same rows again leaves the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.operators.report import REPORT_COLUMNS
from ticksmith.operators.stored_report import STORE_KEY, upsert
from ticksmith.sources import REPORT_SCHEMA

YEAR = "report_year"
WITH_YEAR = T.StructType([*REPORT_SCHEMA.fields, T.StructField(YEAR, T.IntegerType())])


class ParquetReportTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.table_path = os.path.join(path, "table")
        self.staging_path = os.path.join(path, "staging")

    def exists(self) -> bool:
        """Whether a write of the table was ever completed; a broken first write does not count."""
        sc = self.spark.sparkContext
        done = sc._jvm.org.apache.hadoop.fs.Path(self.table_path, "_SUCCESS")
        return done.getFileSystem(sc._jsc.hadoopConfiguration()).exists(done)

    def create_from(self, stored: DataFrame) -> None:
        """Create the table once, from the rows stored before the run."""
        if not self.exists():
            self._write(stored, "static")

    def _write(self, rows: DataFrame, overwrite: str) -> None:
        """Write ``rows``, replacing the years that they hold (``dynamic``) or the table (``static``)."""
        (rows.select(*REPORT_COLUMNS, F.year("day").alias(YEAR)).write.mode("overwrite")
         .option("partitionOverwriteMode", overwrite).partitionBy(YEAR).parquet(self.table_path))

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(WITH_YEAR).parquet(self.table_path)

    def read(self) -> DataFrame:
        return self._rows().select(*REPORT_COLUMNS)

    def upsert(self, fresh: DataFrame, batch_id: int) -> None:
        fresh = fresh.persist()
        try:
            years = [r[0] for r in fresh.select(F.year("day")).distinct().collect()]
            stored = self._rows().where(F.col(YEAR).isin(years)).select(*REPORT_COLUMNS)
            staging = os.path.join(self.staging_path, f"batch_id={batch_id}")
            upsert(stored, fresh).write.mode("overwrite").parquet(staging)
        finally:
            fresh.unpersist()
        self._write(self.spark.read.schema(REPORT_SCHEMA).parquet(staging), "dynamic")


# Per database: how names are quoted (as Spark's JDBC writer quotes them), the type names that
# differ, and what follows INSERT ... SELECT to replace rows whose key exists.
QUOTES = {"mysql": "`", "postgresql": '"'}
TYPES = {"mysql": {"double": "DOUBLE", "text": "MEDIUMTEXT"},
         "postgresql": {"double": "DOUBLE PRECISION", "text": "TEXT"}}
# Spark's own text type of each database suits the sketch.
STAGING_TYPES = "exchange VARCHAR(16), session_f VARCHAR(16)"
WRITTEN = [c for c in REPORT_COLUMNS if c != "updated_at"]


def create_table_sql(dialect: str, table: str) -> str:
    """DDL of the report table; both key texts hold at most 16 characters."""
    q, types = QUOTES[dialect], TYPES[dialect]
    columns = {"exchange": "VARCHAR(16) NOT NULL", "session_f": "VARCHAR(16) NOT NULL", "day": "DATE NOT NULL",
               "total_volume_t": f"{types['double']} NOT NULL", "minutes_cnt": "BIGINT NOT NULL",
               "flash_minutes_cnt": "BIGINT NOT NULL", "flash_share": f"{types['double']} NOT NULL",
               "median_range": types["double"], "digest_state": f"{types['text']} NOT NULL",
               "updated_at": "TIMESTAMP DEFAULT CURRENT_TIMESTAMP"}
    lines = [f"{q}{name}{q} {kind}" for name, kind in columns.items()]
    key = ", ".join(f"{q}{c}{q}" for c in STORE_KEY)
    return f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(lines)}, PRIMARY KEY ({key}))"


def upsert_sql(dialect: str, table: str, staging: str) -> str:
    """One statement that replaces or inserts every staged row by key."""
    q = QUOTES[dialect]
    names = ", ".join(f"{q}{c}{q}" for c in WRITTEN)
    values = [f"{q}{c}{q}" for c in WRITTEN if c not in STORE_KEY]
    if dialect == "mysql":
        clause, new = "ON DUPLICATE KEY UPDATE", "VALUES({})"
    else:
        key = ", ".join(f"{q}{c}{q}" for c in STORE_KEY)
        clause, new = f"ON CONFLICT ({key}) DO UPDATE SET", "EXCLUDED.{}"
    changes = ", ".join(f"{v} = {new.format(v)}" for v in values)
    return (f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging} WHERE 1 = 1 "
            f"{clause} {changes}, {q}updated_at{q} = CURRENT_TIMESTAMP")


class JdbcReportTable:
    """A report table in a MySQL or PostgreSQL database (``dialect``) reached over JDBC."""

    def __init__(self, spark: SparkSession, url: str, table: str = "l2_report",
                 properties: dict[str, str] | None = None, dialect: str = "mysql"):
        if dialect not in QUOTES:
            raise ValueError(f"dialect must be one of {sorted(QUOTES)}")
        self.spark = spark
        self.url = url
        self.table = table
        self.props = dict(properties or {})
        self.dialect = dialect

    def _execute(self, statement: str) -> None:
        # Spark has no API for DDL or upserts on a JDBC target; the JVM's
        # DriverManager runs them with the same driver Spark writes with.
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.props.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.createStatement().execute(statement)
        finally:
            conn.close()

    def create(self) -> None:
        """Create the table unless it exists."""
        self._execute(create_table_sql(self.dialect, self.table))

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self.props).select(*REPORT_COLUMNS)

    def upsert(self, fresh: DataFrame, batch_id: int) -> None:
        staging = f"{self.table}_stage"
        (fresh.select(*WRITTEN).write.mode("overwrite").option("truncate", "true")
         .option("createTableColumnTypes", STAGING_TYPES)
         .jdbc(self.url, staging, properties=self.props))
        self._execute(upsert_sql(self.dialect, self.table, staging))
