"""Ready-to-run jobs over a folder of lake tables.

Each job takes a session and the folder holding ``landed_files``,
``object_events``, ``processed_logs`` and ``run_requests`` (one Parquet
file each), and returns a lazy DataFrame.  Jobs that, in production,
write tables (the daily run, backfills, merges) write them under a fresh
folder in the shared working folder and return what they wrote.

Parameters default to the values a scheduler would pass for the sample
lake; callers override them with keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import (approx, clients, endpoints, metrics, normalize, notifications, quality,
                               reports, runs, timeline, tracing, validate)
from logtide.operators import archive as archive_ops
from logtide.plans import daily, lake
from logtide.session import shared_dir
from logtide.sinks.tables import DAY_PARTITIONS, LOGS_PARTITIONS
from logtide.sources import tables
from logtide.streaming import ingest

DEFAULT_DAY = "2024-11-29"
DEFAULT_RANGE = ("2024-11-01", "2024-11-30")
DEFAULT_IPS = ["203.0.113.77"]
DEFAULT_STATUS_CODES = [429, 503]


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_processed_logs(spark, folder)


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_landed_files(spark, folder)


def _written(df: DataFrame, name: str, *partitions: str) -> DataFrame:
    """Write a table to a fresh folder of the shared one and read it back."""
    path = f"{shared_dir(df.sparkSession, 'lake')}/{name}"
    df.write.partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# Gold and its long forms ----------------------------------------------------

def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """One gold metrics row per day of the log table."""
    return _written(metrics.daily_activity(_logs(spark, folder)), "daily_activity", *DAY_PARTITIONS)


def device_requests_long(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.device_requests_long(_logs(spark, folder))


def request_type_counts_long(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.request_type_counts_long(_logs(spark, folder))


def range_activity_totals(spark: SparkSession, folder: str, from_day: str = DEFAULT_RANGE[0],
                          to_day: str = DEFAULT_RANGE[1]) -> DataFrame:
    return metrics.range_activity_totals(_logs(spark, folder), from_day, to_day)


# Reports ---------------------------------------------------------------------

def records_by_log_type(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    return reports.records_by_log_type(_logs(spark, folder), day)


def latest_errors(spark: SparkSession, folder: str, day: str = DEFAULT_DAY,
                  n: int = 50) -> DataFrame:
    return reports.latest_errors(_logs(spark, folder), day, n)


def requests_per_app(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    return reports.requests_per_app(_logs(spark, folder), day)


def daily_metrics_lookup(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    return reports.daily_metrics_lookup(_logs(spark, folder), day)


def request_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.request_trend(_logs(spark, folder))


def daily_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_error_rate(_logs(spark, folder))


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_distribution(_logs(spark, folder))


def daily_app_requests(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_app_requests(_logs(spark, folder))


def hourly_request_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_request_profile(_logs(spark, folder))


def daily_error_services(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_error_services(_logs(spark, folder))


def error_burst_windows(spark: SparkSession, folder: str,
                        minutes: int = timeline.BURST_WINDOW_MINUTES,
                        min_errors: int = 1) -> DataFrame:
    return timeline.error_burst_windows(_logs(spark, folder), minutes, min_errors)


def ip_sessions(spark: SparkSession, folder: str,
                gap_minutes: int = timeline.SESSION_GAP_MINUTES) -> DataFrame:
    return timeline.ip_sessions(_logs(spark, folder), gap_minutes)


def ip_session_features(spark: SparkSession, folder: str,
                        gap_minutes: int = timeline.SESSION_GAP_MINUTES) -> DataFrame:
    return timeline.ip_session_features(_logs(spark, folder), gap_minutes)


def investigate_logs(spark: SparkSession, folder: str,
                     ip_addresses: list[str] | None = None,
                     status_codes: list[int] | None = None,
                     from_day: str = DEFAULT_RANGE[0], to_day: str = DEFAULT_RANGE[1]) -> DataFrame:
    ips = DEFAULT_IPS if ip_addresses is None else ip_addresses
    codes = DEFAULT_STATUS_CODES if status_codes is None else status_codes
    return reports.investigate_logs(_logs(spark, folder), ips, codes, from_day, to_day)


def partition_completeness(spark: SparkSession, folder: str, from_day: str | None = None,
                           to_day: str | None = None) -> DataFrame:
    return reports.partition_completeness(_logs(spark, folder), from_day, to_day)


def top_client_ips(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reports.top_client_ips(_logs(spark, folder), k)


def error_spike_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.error_spike_days(_logs(spark, folder))


def explain_error_spikes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The services, status codes and clients behind the extra errors of days with a spike."""
    return tracing.explain_error_spikes(_logs(spark, folder), k)


def link_errors_to_requests(spark: SparkSession, folder: str,
                            max_seconds: int = tracing.MAX_SECONDS) -> DataFrame:
    """Each error record with the client's latest request shortly before it."""
    return tracing.link_errors_to_requests(_logs(spark, folder), max_seconds)


def endpoint_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily traffic, errors and latency percentiles of each endpoint behind the load balancer."""
    return endpoints.endpoint_performance(tables.read_edge_requests(spark, folder))


def path_probe_scanners(spark: SparkSession, folder: str, min_paths: int = 20,
                        min_share: float = 0.5) -> DataFrame:
    """Clients that probe for pages which don't exist, per day."""
    return endpoints.path_probe_scanners(tables.read_edge_requests(spark, folder), min_paths, min_share)


def request_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return reports.request_volume_forecast(_logs(spark, folder))


# Quality over the log table ------------------------------------------------------

def null_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_field_profile(_logs(spark, folder))


def rows_outside_partition_day(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rows_outside_partition_day(_logs(spark, folder))


def dedupe_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_log_rows(_logs(spark, folder))


# Approximate statistics and client behaviour -----------------------------------------

def approx_unique_ips_daily(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_unique_ips_daily(_logs(spark, folder))


def approx_unique_ips_7day(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_unique_ips_window(_logs(spark, folder), 7)


def approx_heavy_hitter_ips(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_hitter_ips(_logs(spark, folder))


def scanner_ip_detection(spark: SparkSession, folder: str) -> DataFrame:
    return clients.scanner_ips(_logs(spark, folder))


# Run requests and notifications ---------------------------------------------------------

def resolve_run_dates(spark: SparkSession, folder: str) -> DataFrame:
    return runs.resolve_run_dates(tables.read_run_requests(spark, folder))


def day_run_status(spark: SparkSession, folder: str) -> DataFrame:
    return runs.day_run_status(tables.read_run_requests(spark, folder))


def stale_days_for_rerun(spark: SparkSession, folder: str) -> DataFrame:
    manifest = lake.build_manifest(spark, _landed(spark, folder))
    return runs.stale_days_for_rerun(manifest, tables.read_run_requests(spark, folder))


def late_file_lag(spark: SparkSession, folder: str) -> DataFrame:
    manifest = lake.build_manifest(spark, _landed(spark, folder))
    return runs.late_file_lag(manifest)


def object_state_from_notifications(spark: SparkSession, folder: str) -> DataFrame:
    return notifications.object_state(tables.read_object_events(spark, folder))


def stuck_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    return notifications.stuck_raw_files(_landed(spark, folder),
                                         tables.read_object_events(spark, folder))


# File validation and the manifest --------------------------------------------------------

def validate_route_files(spark: SparkSession, folder: str) -> DataFrame:
    return _written(validate.validate_route_files(_landed(spark, folder)), "manifest")


def apply_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Validated files after corrections, from the manifest table with its updated statuses."""
    inspected = lake.inspected_files(spark, _landed(spark, folder))
    return _written(validate.apply_corrections(inspected), "manifest")


def resolve_duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files with repeated bytes, from the manifest table with its updated statuses."""
    manifest = _written(lake.build_manifest(spark, _landed(spark, folder)), "manifest")
    return (manifest.where(F.col("kept_path").isNotNull())
            .select("path", "content_sha256", "status", "kept_path"))


def rejected_files_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    return validate.rejected_files_by_reason(validate.inspect_files(_landed(spark, folder)))


def archive_lineage(spark: SparkSession, folder: str, run_id: str = "run-0001",
                    ingest_ts: str = "2024-12-31T00:00:00Z", archive: str | None = None) -> DataFrame:
    """Append the current files to the archive table, a new one by default; returns the table."""
    landed = _landed(spark, folder)
    files = lake.current_file_bytes(landed, lake.build_manifest(spark, landed),
                                    columns=("file_name", "format", "content_sha256"))
    path = archive or f"{shared_dir(spark, 'lake')}/archive"
    archive_ops.append_archive(spark, archive_ops.archive_rows(files, run_id, ingest_ts), path, run_id)
    return spark.read.parquet(path)


# Normalization from landed files ----------------------------------------------------------

def normalize_landed_logs(spark: SparkSession, folder: str) -> DataFrame:
    records = lake.landed_records(spark, _landed(spark, folder))
    return _written(normalize.kept_logs(records), "logs", *LOGS_PARTITIONS)


def normalize_landed_logs_strict(spark: SparkSession, folder: str) -> DataFrame:
    records = lake.landed_records(spark, _landed(spark, folder), strict=True)
    return _written(normalize.kept_logs(records), "logs", *LOGS_PARTITIONS)


def rejected_log_rows(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    records = lake.landed_records(spark, _landed(spark, folder), strict)
    return _written(normalize.rejected_rows(records), "rejected_rows", *DAY_PARTITIONS)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    landed = _landed(spark, folder)
    manifest = lake.build_manifest(spark, landed)
    records = lake.landed_records(spark, landed, False, manifest)
    return _written(normalize.run_summary(records, lake.current_days(manifest)), "run_summary")


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    landed = _landed(spark, folder)
    manifest = lake.build_manifest(spark, landed)
    return normalize.schema_drift(lake.current_file_bytes(landed, manifest))


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole lake into a fresh folder, then check its counts per day."""
    landed = _landed(spark, folder)
    manifest = lake.build_manifest(spark, landed)
    layout = daily.LakeLayout(shared_dir(spark, "lake"))
    days = lake.current_days(manifest).select(F.col("event_date").alias("date"))
    daily.process_days(spark, landed, days, layout, manifest=manifest)
    return quality.reconcile_counts(
        spark.read.parquet(layout.run_summary),
        spark.read.schema(normalize.REJECT_SCHEMA).parquet(layout.rejected_rows),
        spark.read.parquet(layout.logs), spark.read.parquet(layout.daily_activity))


# End-to-end runs --------------------------------------------------------------------------

def daily_run_raw_to_gold(spark: SparkSession, folder: str,
                          process_date: str = DEFAULT_DAY) -> DataFrame:
    layout = daily.LakeLayout(shared_dir(spark, "lake"))
    return daily.daily_run(spark, _landed(spark, folder), process_date, layout)


def backfill_requested_days(spark: SparkSession, folder: str) -> DataFrame:
    layout = daily.LakeLayout(shared_dir(spark, "lake"))
    dates = runs.backfill_dates(tables.read_run_requests(spark, folder))
    return daily.backfill(spark, _landed(spark, folder), dates, layout)


def _history(spark: SparkSession, folder: str) -> daily.LakeLayout:
    """The historical log table as a partitioned table of its own, whose days can be replaced."""
    layout = daily.LakeLayout(shared_dir(spark, "lake"))
    (_logs(spark, folder).select(*normalize.LOG_COLUMNS).write
     .partitionBy(*LOGS_PARTITIONS).parquet(layout.logs))
    return layout


def replace_days_in_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The historical log table with every landed day replaced by fresh rows; other days' files stay."""
    layout = _history(spark, folder)
    daily.merge_days_into_logs(spark, _landed(spark, folder), layout.logs)
    return spark.read.schema(normalize.LOG_SCHEMA).parquet(layout.logs).select(*normalize.LOG_COLUMNS)


def promote_drifted_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The log table after a merge that adds request path, latency and trace id to the landed days."""
    layout = _history(spark, folder)
    daily.merge_days_into_logs(spark, _landed(spark, folder), layout.logs, promoted=True)
    schema = normalize.PROMOTED_SCHEMA
    return spark.read.schema(schema).parquet(layout.logs).select(*schema.names)


def restated_daily_metrics(spark: SparkSession, folder: str, grace_hours: int = 4) -> DataFrame:
    """How late, corrected and repeated files changed each day's metrics after they were published."""
    return daily.restated_metrics(spark, _landed(spark, folder), grace_hours)


def refresh_gold_after_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The gold table after a merge: only rows of replaced days are computed again."""
    layout = _history(spark, folder)
    gold = metrics.daily_activity(_logs(spark, folder))
    gold.write.partitionBy(*DAY_PARTITIONS).parquet(layout.daily_activity)
    replaced = daily.merge_days_into_logs(spark, _landed(spark, folder), layout.logs)
    daily.refresh_gold(spark, layout.logs, layout.daily_activity, replaced)
    return spark.read.schema(gold.schema).parquet(layout.daily_activity).select(*gold.columns)


# Streams ----------------------------------------------------------------------------------

def stream_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate landed files as a stream; returns the accumulated manifest."""
    root = shared_dir(spark, "stream-ingest")
    files = ingest.table_stream(spark, folder, tables.LANDED_FILES)
    return ingest.run_file_ingest(spark, files, root)


def event_triggered_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate files as their creation notices stream in."""
    root = shared_dir(spark, "stream-events")
    events = ingest.table_stream(spark, folder, tables.OBJECT_EVENTS)
    return ingest.run_event_validation(spark, events, lambda: _landed(spark, folder), root)


def object_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Current object state maintained from the notification stream."""
    root = shared_dir(spark, "stream-state")
    events = ingest.table_stream(spark, folder, tables.OBJECT_EVENTS)
    return ingest.run_object_state(spark, events, root)


def stream_normalize_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The log table kept current by the landed-file stream."""
    root = shared_dir(spark, "stream-lake")
    files = ingest.table_stream(spark, folder, tables.LANDED_FILES)
    layout = ingest.run_lake_stream(spark, files, lambda: _landed(spark, folder), root)
    return spark.read.schema(normalize.LOG_SCHEMA).parquet(layout.logs) \
        .select(*normalize.LOG_COLUMNS)


def stream_error_burst_windows(spark: SparkSession, folder: str,
                               minutes: int = timeline.BURST_WINDOW_MINUTES) -> DataFrame:
    """Error windows kept current by a stream over the log table's files."""
    root = shared_dir(spark, "stream-bursts")
    logs = ingest.table_stream(spark, folder, tables.PROCESSED_LOGS)
    return ingest.run_error_bursts(spark, logs, root, minutes)


def stream_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows kept current by the landed-file stream."""
    root = shared_dir(spark, "stream-lake")
    files = ingest.table_stream(spark, folder, tables.LANDED_FILES)
    layout = ingest.run_lake_stream(spark, files, lambda: _landed(spark, folder), root)
    return spark.read.parquet(layout.daily_activity).select(*metrics.GOLD_COLUMNS)
