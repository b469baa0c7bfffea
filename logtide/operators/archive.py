"""Archive lineage: keep the bytes of every current file with its run.

Each archived file is named ``<file_name>_<ingest time yyyyMMddHHmmss>_<run_id>``
and carries its SHA-256, so a later audit can tie any log row back to the
exact bytes it came from.  Appending is idempotent per run: names already
archived are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.columns import utc_format

ARCHIVE_COLUMNS = ["archive_name", "file_name", "format", "ingest_ts", "run_id",
                   "content_sha256", "content"]


def _timestamp(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        stamp = value
    else:
        stamp = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return stamp if stamp.tzinfo else stamp.replace(tzinfo=dt.timezone.utc)


def archive_rows(files: DataFrame, run_id: str, ingest_ts: str | dt.datetime) -> DataFrame:
    """Archive rows for files with ``file_name, format, content_sha256, content``."""
    stamp = F.lit(_timestamp(ingest_ts)).cast("timestamp")
    return files.select(F.concat_ws("_", "file_name", utc_format(stamp, "yyyyMMddHHmmss"),
                                    F.lit(run_id)).alias("archive_name"),
                        "file_name", "format", stamp.alias("ingest_ts"),
                        F.lit(run_id).alias("run_id"), "content_sha256", "content")


def append_archive(spark: SparkSession, rows: DataFrame, path: str, run_id: str) -> None:
    """Append archive rows of a run whose names are not archived yet."""
    try:
        existing = spark.read.parquet(path).where(F.col("run_id") == run_id).select("archive_name")
        rows = rows.join(existing, "archive_name", "left_anti")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    rows.select(*ARCHIVE_COLUMNS).write.mode("append").parquet(path)
