"""File validation and routing: the landed raw files become a manifest.

One pass over the landed files gives every file under ``raw/`` a format
(by case-sensitive suffix), an event day (its first record's time, as
written) and a destination: ``validated/<format>/year=/month=/day=/<name>``
or ``rejected/<name>`` with a reason.  Files stay where they landed; the
manifest says which ones count.

Two rules then decide which validated files are current:

* corrections -- files routed to the same destination are versions of one
  file; the newest upload wins (ties to the larger path);
* duplicates -- files with identical bytes count once; the earliest upload
  is kept (ties to the smaller path).

Both rules aggregate per key, partly before the shuffle, and join the winner
back.  Only keys that several files share have one to join; those are spread
over several tasks, so that a key of a large share of all files never lands
whole in one.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions import file_checks
from logtide.functions.columns import landing_key, spread_files
from logtide.session import ship_package

LANDING_ROOT = "file:/lake/landing/"
RAW_PREFIX = "raw/"

# Case-sensitive file suffixes and the format each one routes to.
SUFFIX_FORMATS = [(".ndjson", "ndjson"), (".json.gz", "json_gzip"), (".xml", "xml_errors")]

# The log table's raw_format for each routed format.
RAW_FORMATS = {"ndjson": "ndjson", "json_gzip": "json_gzip", "xml_errors": "xml"}

VALIDATED = "validated"
REJECTED = "rejected"
SUPERSEDED = "superseded"
DUPLICATE = "duplicate"

# Tasks over which the files of one destination or one content are spread.
KEY_PARTS = 32

MANIFEST_COLUMNS = ["path", "file_name", "format", "event_date", "status", "reason", "dest_key"]

_VERDICT = T.StructType([T.StructField("event_date", T.DateType()),
                         T.StructField("reason", T.StringType())])


@F.arrow_udf(_VERDICT)
def file_verdicts(fmt: pa.Array, content: pa.Array) -> pa.Array:
    """``event_date`` of each file, or the ``reason`` why it has none; one file at a time is a Python object."""
    days, reasons = [], []
    for f, c in zip(fmt, content):
        day, reason = file_checks.file_verdict(f.as_py(), c.as_py())
        days.append(day)
        reasons.append(reason)
    return pa.StructArray.from_arrays([pa.array(days, pa.date32()), pa.array(reasons, pa.string())],
                                      ["event_date", "reason"])


def format_of(path: Column) -> Column:
    """The routed format of a path by case-sensitive suffix; NULL if unsupported."""
    expr = None
    for suffix, fmt in SUFFIX_FORMATS:
        expr = (F.when(path.endswith(suffix), F.lit(fmt)) if expr is None
                else expr.when(path.endswith(suffix), F.lit(fmt)))
    return expr


def file_name_of(path: Column) -> Column:
    """The last segment of a path."""
    return F.substring_index(path, "/", -1)


def dest_key(fmt: Column, day: Column, name: Column) -> Column:
    """Where a validated file belongs: ``validated/<format>/year=YYYY/month=MM/day=DD/<name>``."""
    return F.format_string("validated/%s/year=%04d/month=%02d/day=%02d/%s",
                           fmt, F.year(day), F.month(day), F.dayofmonth(day), name)


def inspect_files(landed: DataFrame, landing_root: str = LANDING_ROOT) -> DataFrame:
    """Validate and route every landed file under ``raw/``.

    Returns the manifest columns plus ``modification_time``, ``length`` and
    ``content_sha256``.  Each file's bytes are read once; only files with a
    supported suffix are shipped to the per-file check.
    """
    ship_package(landed.sparkSession)
    key = landing_key(F.col("path"), landing_root)
    raw = spread_files(landed.where(key.startswith(RAW_PREFIX)))
    fmt = format_of(F.col("path"))
    staged = raw.select(
        "path", "modification_time", "length",
        file_name_of(F.col("path")).alias("file_name"),
        fmt.alias("format"),
        F.sha2(F.col("content"), 256).alias("content_sha256"),
        file_verdicts(fmt, F.when(fmt.isNotNull(), F.col("content"))).alias("verdict"))
    day = F.col("verdict.event_date")
    reason = F.col("verdict.reason")
    return staged.select(
        "path", "file_name", "format",
        day.alias("event_date"),
        F.when(reason.isNull(), F.lit(VALIDATED)).otherwise(F.lit(REJECTED)).alias("status"),
        reason.alias("reason"),
        F.when(reason.isNull(), dest_key(F.col("format"), day, F.col("file_name")))
        .otherwise(F.concat(F.lit("rejected/"), F.col("file_name"))).alias("dest_key"),
        "modification_time", "length", "content_sha256")


def validate_route_files(landed: DataFrame, landing_root: str = LANDING_ROOT) -> DataFrame:
    """The routing manifest: one row per raw file with its verdict."""
    return inspect_files(landed, landing_root).select(*MANIFEST_COLUMNS)


def _with_winner(files: DataFrame, key: str, winner: Column, name: str) -> DataFrame:
    """Files with the path that wins among those of the same ``key``, as column ``name``."""
    shared = (files.groupBy(key).agg(winner.alias(name), F.count(F.lit(1)).alias("files"))
              .where(F.col("files") > 1)
              .select(key, name, F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))).alias("part")))
    part = F.pmod(F.hash("path"), F.lit(KEY_PARTS))
    return (files.withColumn("part", part).join(shared, [key, "part"], "left").drop("part")
            .withColumn(name, F.coalesce(name, "path")))


def _corrected(valid: DataFrame) -> DataFrame:
    """Validated files with ``status`` and ``superseded_by`` after corrections."""
    newest = F.max_by("path", F.struct("modification_time", "path"))
    lost = F.col("path") != F.col("winner")
    return (_with_winner(valid, "dest_key", newest, "winner")
            .withColumn("status", F.when(lost, F.lit(SUPERSEDED)).otherwise(F.lit(VALIDATED)))
            .withColumn("superseded_by", F.when(lost, F.col("winner"))).drop("winner"))


def _deduplicated(current: DataFrame) -> DataFrame:
    """Current files with ``status`` and ``kept_path`` after duplicate resolution."""
    earliest = F.min_by("path", F.struct("modification_time", "path"))
    return (_with_winner(current, "content_sha256", earliest, "kept_path")
            .withColumn("status", F.when(F.col("path") == F.col("kept_path"), F.lit(VALIDATED))
                        .otherwise(F.lit(DUPLICATE))))


def apply_corrections(inspected: DataFrame) -> DataFrame:
    """Among validated files per destination, the newest upload stays current.

    Returns ``path, dest_key, status, superseded_by`` for validated files.
    """
    valid = inspected.where(F.col("status") == VALIDATED)
    return _corrected(valid).select("path", "dest_key", "status", "superseded_by")


def resolve_duplicate_files(current: DataFrame) -> DataFrame:
    """Among files with identical bytes, the earliest upload is kept.

    ``current`` holds files still validated after corrections, with
    ``path, modification_time, content_sha256``.  Returns
    ``path, content_sha256, status, kept_path``.
    """
    return _deduplicated(current).select("path", "content_sha256", "status", "kept_path")


def resolve_manifest(inspected: DataFrame) -> DataFrame:
    """Final status of every raw file: validated, rejected, superseded or duplicate.

    Adds ``superseded_by`` and ``kept_path`` to the inspected columns.  The
    two rules run one after the other on validated files only, and the
    three outcomes are unioned, so no result is joined back.
    """
    cols = inspected.columns + ["superseded_by", "kept_path"]
    none = F.lit(None).cast("string")
    rejected = (inspected.where(F.col("status") != VALIDATED)
                .withColumn("superseded_by", none).withColumn("kept_path", none))
    corrected = _corrected(inspected.where(F.col("status") == VALIDATED))
    superseded = corrected.where(F.col("status") == SUPERSEDED).withColumn("kept_path", none)
    survivors = corrected.where(F.col("status") == VALIDATED)
    deduped = _deduplicated(survivors)
    return (rejected.select(*cols).unionByName(superseded.select(*cols))
            .unionByName(deduped.select(*cols)))


def current_files(manifest: DataFrame) -> DataFrame:
    """Files that count: validated after corrections and duplicates."""
    return manifest.where(F.col("status") == VALIDATED)


def rejected_files_by_reason(manifest: DataFrame) -> DataFrame:
    """Rejected files per reason: count, bytes and latest upload."""
    return (manifest.where(F.col("status") == REJECTED)
            .groupBy("reason").agg(
                F.count(F.lit(1)).alias("files"),
                F.sum("length").cast("bigint").alias("total_bytes"),
                F.max("modification_time").alias("latest_upload")))
