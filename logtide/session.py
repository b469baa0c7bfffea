"""Session settings and the shared working folder.

Jobs write intermediate tables, manifests and streaming checkpoints under
the folder the cluster names in ``spark.checkpoint.dir``.  That folder must
be visible to every executor (HDFS, object store, shared volume), so the
library never invents a machine-local path on a cluster.  Only a local
session without the setting (tests, a laptop) gets a fresh temporary one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for.  AQE re-plans joins and coalesces
# shuffle partitions at runtime; skew-join splitting handles hot keys such
# as one scanner IP holding a large share of a day's rows.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # File verdicts run in Arrow batches of whole files; keep the batches
    # small so a batch of large files stays within a Python worker's memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
    # A JSON object with a repeated key is read with the last value winning,
    # by the record parser and by variant parsing alike, so schema-drift
    # counts see the same records as normalization.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "logtide",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session is
    local, a fresh temporary folder is created and set; on a cluster the
    setting is required.
    """
    root = _checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="logtide-")
    spark.sparkContext.setCheckpointDir(root)
    return _checkpoint_dir(spark).rstrip("/")


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one job's output."""
    root = shared_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the shared checkpoint folder and cut its lineage.

    Used for small or aggregated frames that several branches of a plan
    read, so the work behind them runs once and survives lost executors.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Python UDFs of this package run on executors, which need the code just
    as ``spark-submit --py-files`` would provide it.  The package is zipped
    once per application and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile
    from pathlib import Path

    package = Path(__file__).resolve().parent
    staging = tempfile.mkdtemp(prefix="logtide-code-")
    archive = f"{staging}/logtide.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for source in sorted(package.rglob("*.py")):
            zf.write(source, str(Path(package.name) / source.relative_to(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
