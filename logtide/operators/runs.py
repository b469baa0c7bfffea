"""Run requests: date arguments, per-day run status and days needing a rerun."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.operators import validate

BAD_DATE = "bad_date"
SUCCEEDED = "SUCCEEDED"

# A process date argument: exactly YYYY-MM-DD, zero-padded, no spaces.
PROCESS_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def parse_process_date(text: Column) -> Column:
    """The date named by a 'YYYY-MM-DD' argument; NULL unless it is a real date."""
    return F.when(text.rlike(PROCESS_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def resolve_run_dates(requests: DataFrame) -> DataFrame:
    """Each request's date argument parsed once: ``request_id, process_date, reason``."""
    day = parse_process_date(F.col("process_date"))
    return requests.select(
        "request_id", day.alias("process_date"),
        F.when(day.isNull(), F.lit(BAD_DATE)).alias("reason"))


def _valid_requests(requests: DataFrame) -> DataFrame:
    return (requests.withColumn("process_date", parse_process_date(F.col("process_date")))
            .where(F.col("process_date").isNotNull()))


def day_run_status(requests: DataFrame) -> DataFrame:
    """Per valid process date: attempts, latest outcome and last success."""
    ok = F.col("status") == SUCCEEDED
    return (_valid_requests(requests).groupBy("process_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", F.struct("requested_at", "request_id")).alias("last_status"),
        F.max(F.when(ok, F.col("finished_at"))).alias("last_success_at"),
        F.bool_or(ok).alias("ever_succeeded")))


# DuckDB SQL stating the same two results over ``run_requests``, used to
# check the jobs.
_PARSED_DATE_SQL = """CASE WHEN regexp_full_match(process_date, '\\d{4}-\\d{2}-\\d{2}')
       THEN CAST(try_strptime(process_date, '%Y-%m-%d') AS DATE) END"""

RESOLVE_RUN_DATES_SQL = f"""
SELECT request_id, {_PARSED_DATE_SQL} AS process_date,
       CASE WHEN {_PARSED_DATE_SQL} IS NULL THEN 'bad_date' END AS reason
FROM run_requests
"""

DAY_RUN_STATUS_SQL = f"""
WITH valid AS (
  SELECT *, {_PARSED_DATE_SQL} AS day FROM run_requests
)
SELECT day AS process_date, CAST(count(*) AS BIGINT) AS attempts,
       arg_max(status, (requested_at, request_id)) AS last_status,
       max(finished_at) FILTER (WHERE status = 'SUCCEEDED') AS last_success_at,
       bool_or(status = 'SUCCEEDED') AS ever_succeeded
FROM valid WHERE day IS NOT NULL GROUP BY day
"""


def backfill_dates(requests: DataFrame) -> DataFrame:
    """Distinct valid dates named by backfill requests, whatever their status."""
    return (_valid_requests(requests).where(F.col("trigger_kind") == "backfill")
            .select(F.col("process_date").alias("date")).distinct())


def stale_days_for_rerun(manifest: DataFrame, requests: DataFrame) -> DataFrame:
    """Days whose current files changed after their last successful run.

    ``manifest`` is a resolved manifest with ``modification_time``.  A day
    that never succeeded counts all its files.
    """
    files = validate.current_files(manifest).select(
        F.col("event_date").alias("process_date"), "modification_time")
    runs = (_valid_requests(requests).where(F.col("status") == SUCCEEDED)
            .groupBy("process_date").agg(F.max("finished_at").alias("last_success_at")))
    after = F.col("last_success_at").isNull() | \
        (F.col("modification_time") > F.col("last_success_at"))
    per_day = (files.join(runs, "process_date", "left")
               .groupBy("process_date").agg(
                   F.count_if(after).cast("bigint").alias("files_after_run"),
                   F.max("last_success_at").alias("last_success_at"),
                   F.max("modification_time").alias("latest_file_at")))
    return per_day.where(F.col("files_after_run") > 0)


def late_file_lag(manifest: DataFrame) -> DataFrame:
    """Per event day of current files: how many arrived after the day ended, and how late.

    A day ends at the next midnight UTC.  ``max_hours_late`` is the
    upload time of the latest-arriving file minus that end, in hours, and
    NULL when every file arrived on time.  Reruns of a day are needed as
    far back as files keep arriving, so this sizes the backfill window.
    One aggregation over the manifest, keyed by day.
    """
    day_end = F.timestamp_seconds((F.unix_date(F.col("event_date")) + 1) * 86400)
    late_by = (F.unix_micros(F.col("modification_time")) - F.unix_micros(day_end)) / 3.6e9
    late = late_by >= 0
    return (validate.current_files(manifest).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("current_files"),
        F.count_if(late).cast("bigint").alias("late_files"),
        F.max(F.when(late, late_by)).alias("max_hours_late")))
