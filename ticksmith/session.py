"""Spark session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC wall clock (trading days are computed
# explicitly in Europe/Warsaw), adaptive execution for runtime join and skew
# re-planning, JSON objects that repeat a key (the last value counts), streaming state
# outside the JVM's heap (which keyed state with timers needs) and without a count of its
# rows (which costs a lookup per write), and no web UI.  The JVM never compiles methods of
# more than 8000 bytes, so Spark must not generate larger ones, as it would for decoding.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ticksmith",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, state and job output.

    Uses ``spark.checkpoint.dir`` as the cluster names it.  A local session
    without it takes a fresh temporary folder and records it, so later calls
    agree; on a cluster, whose machines share no such folder, this fails.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="ticksmith-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make ``ticksmith`` importable by Python workers (once per context).

    Pandas functions run in executor Python processes, which only see what
    was submitted with the job; this zips the package on the driver and adds
    it with ``addPyFile``, as ``--py-files`` would.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_ticksmith_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="ticksmith-py-")
    archive = os.path.join(out_dir, "ticksmith.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    sc._ticksmith_shipped = True


def materialize(df):
    """Compute ``df`` once and cut its lineage, for an intermediate that
    several branches of one plan read.

    Without this, each branch would rescan and re-decode the raw feed.  The
    rows are written by ``checkpoint()`` to the shared checkpoint folder, so
    a lost executor does not force recomputation from the raw feed.  Callers
    materialize the narrowest rows they can (decoded ticks, a filtered
    subset, bars, report rows), never raw payloads.  A DataFrame the caller
    already persisted (as a streaming micro-batch does) is used as it is.
    """
    if df.is_cached:
        return df
    spark = df.sparkSession
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return df.checkpoint(eager=True)
