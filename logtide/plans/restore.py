"""Rebuilds the log table from archived file bytes alone.

An archive run holds the bytes of every file that counted when it ran.  So its
files, and nothing else, give the logs as that run knew them: to recover after
raw files were cleared, or to audit an old report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.columns import spread_files
from logtide.operators import normalize, validate
from logtide.session import ship_package
from logtide.sinks.tables import LOGS_PARTITIONS


def archived_files(archive: DataFrame, run_id: str) -> DataFrame:
    """The files of one run, with their event day found again and the ``damage`` of those not to be trusted.

    A file is damaged if its bytes no longer have their checksum, or can't be read
    as a log file of its format.  Two files of a run may share a name, not their bytes.
    """
    ship_package(archive.sparkSession)
    path = F.concat_ws("#", "archive_name", "content_sha256")
    files = spread_files(archive.where(F.col("run_id") == run_id).withColumn("path", path))
    intact = F.coalesce(F.sha2("content", 256) == F.col("content_sha256"), F.lit(False))
    checked = files.withColumn("intact", intact).withColumn(
        "verdict", validate.file_verdicts(F.when(F.col("intact"), F.col("format")), F.when(F.col("intact"), F.col("content"))))
    return checked.select("path", "archive_name", "format", F.col("verdict.event_date").alias("event_date"),
                          "content_sha256", "content",
                          F.when(~F.col("intact"), F.lit("bad_checksum")).otherwise(F.col("verdict.reason")).alias("damage"))


def restore_logs(spark: SparkSession, archive: DataFrame, run_id: str, logs_path: str, damaged_path: str) -> DataFrame:
    """Write the log table as archive run ``run_id`` knew it; returns the table.

    ``logs_path`` and ``damaged_path`` are new folders.  Damaged files are left out
    of the logs and listed at ``damaged_path`` with what is wrong.  An unknown run
    gives an empty table.
    """
    files = archived_files(archive, run_id)
    (files.where("damage IS NOT NULL").select("archive_name", "format", "content_sha256", "damage")
     .write.parquet(damaged_path))
    good = files.where("damage IS NULL").select("path", "format", "event_date", "content")
    logs = normalize.kept_logs(normalize.normalized_records(good))
    logs.write.partitionBy(*LOGS_PARTITIONS).parquet(logs_path)
    return spark.read.schema(normalize.LOG_SCHEMA).parquet(logs_path).select(*normalize.LOG_COLUMNS)
