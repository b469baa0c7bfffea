"""Building blocks shared by the end-to-end jobs.

The manifest is small (one row per file, no bytes) but feeds several
branches -- corrections, duplicates, the day list, the file join -- so it
is checkpointed to the shared folder once instead of re-running the
per-file checks for every branch.  The records frame, which is as large as
the input, is never collected; it is persisted only where a job writes
several tables from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import normalize, validate
from logtide.functions.columns import spread_files
from logtide.session import checkpointed

# Largest number of current files whose (path, format, day) list is
# broadcast to the join with the file bytes; about 150 bytes per file
# keeps the broadcast under ~30 MB.  Beyond it the join shuffles.
BROADCAST_FILE_LIMIT = 200_000


def inspected_files(spark: SparkSession, landed: DataFrame,
                    landing_root: str = validate.LANDING_ROOT) -> DataFrame:
    """Per-file verdicts of every raw file, computed once and checkpointed."""
    return checkpointed(validate.inspect_files(landed, landing_root))


def build_manifest(spark: SparkSession, landed: DataFrame,
                   landing_root: str = validate.LANDING_ROOT) -> DataFrame:
    """The resolved manifest: every raw file with its final status."""
    inspected = inspected_files(spark, landed, landing_root)
    return checkpointed(validate.resolve_manifest(inspected))


def manifest_from_verdicts(inspected: DataFrame) -> DataFrame:
    """The resolved manifest from per-file verdicts computed earlier.

    ``inspected`` has the columns of ``validate.inspect_files`` -- the
    verdicts the file-ingest stream keeps as files land -- so a scheduled
    run resolves corrections and duplicates without re-reading any file.
    """
    return checkpointed(validate.resolve_manifest(inspected))


def current_file_bytes(landed: DataFrame, manifest: DataFrame, days: DataFrame | None = None,
                       columns: tuple[str, ...] = ("format", "event_date")) -> DataFrame:
    """``path``, the given manifest columns and ``content`` of current files, optionally of some days.

    The scan is limited to the range of upload times of those files, so that a
    day's run passes over the bytes of other times where files are stored in
    the order in which they landed.  The file list is broadcast when its counted
    size is within ``BROADCAST_FILE_LIMIT``; otherwise both sides shuffle on ``path``.
    """
    current = validate.current_files(manifest)
    if days is not None:
        current = current.join(days.select(F.col("date").alias("event_date")).distinct(),
                               "event_date", "left_semi")
    uploaded = F.unix_micros("modification_time")
    n_files, first, last = current.agg(F.count(F.lit(1)), F.min(uploaded), F.max(uploaded)).first()
    current = current.select("path", *columns)
    side = F.broadcast(current) if n_files <= BROADCAST_FILE_LIMIT else current
    in_range = F.col("modification_time").isNull()
    if first is not None:
        in_range |= F.col("modification_time").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
    files = landed.where(in_range).select("path", "content").join(side, "path")
    return spread_files(files.select("path", *columns, "content"), scan=landed)


def current_days(manifest: DataFrame) -> DataFrame:
    """One ``event_date`` per day that has a current file."""
    return validate.current_files(manifest).select("event_date").distinct()


def landed_records(spark: SparkSession, landed: DataFrame, strict: bool = False,
                   manifest: DataFrame | None = None, days: DataFrame | None = None) -> DataFrame:
    """Normalized records (with ``reason``) of the current landed files."""
    manifest = build_manifest(spark, landed) if manifest is None else manifest
    return normalize.normalized_records(current_file_bytes(landed, manifest, days), strict)
