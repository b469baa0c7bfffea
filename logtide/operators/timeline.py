"""Event-time views of the log table: error windows and client sessions.

Both reports place records by their own ``event_timestamp`` rather than by
the partition day, so a burst or a session that crosses midnight stays in
one piece.  Records without an event time cannot be placed and are left
out; everything else is counted.

* ``error_burst_windows`` counts error records per reporting service in
  fixed tumbling windows (5 minutes by default), the grain an alert on a
  burst inside a day needs.  It is one grouping with a map-side partial
  aggregate, so a service that reports most errors collapses to one row
  per window and task before the shuffle.
* ``ip_sessions`` splits each client IP's access requests into sessions:
  a new session starts when the gap to the IP's previous request is longer
  than ``gap_minutes``.  Rows are first counted into slots as wide as the
  gap.  Two requests in one slot are less than a gap apart, so a session
  can only break between slots; the per-row work is a map-side partial
  aggregate to (IP, slot), and the ordered pass runs over slot rows, of
  which an IP has at most (time span / gap) however many requests it
  sends.
* ``ip_session_features`` summarizes those sessions per IP and UTC day of
  the session start (count, requests, median and longest length, requests
  per session), the per-day shape that separates a crawler's many short
  sessions from a person's few long ones.  Consecutive sessions of an IP
  are more than a gap apart, so one (IP, day) holds at most
  ``24 * 60 / gap + 1`` sessions and the exact median is taken over that
  bounded set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BURST_WINDOW_MINUTES = 5
SESSION_GAP_MINUTES = 30

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_DAY = 24 * 60 * _MICROS_PER_MINUTE


def _placed() -> Column:
    return F.col("event_timestamp").isNotNull()


def error_burst_windows(logs: DataFrame, minutes: int = BURST_WINDOW_MINUTES,
                        min_errors: int = 1) -> DataFrame:
    """Error records per service in tumbling windows aligned to the epoch.

    Only windows holding at least ``min_errors`` errors are listed, so the
    default lists every window that saw an error.
    """
    errors = logs.where((F.col("log_type") == "error") & _placed())
    return bursts_from_errors(errors, minutes).where(F.col("errors") >= min_errors)


def burst_counts(errors: DataFrame, minutes: int) -> DataFrame:
    """Grouping of error rows into (service, window) counts; works on streams."""
    window = F.window("event_timestamp", f"{int(minutes)} minutes")
    return (errors.groupBy("app_name", window.alias("w"))
            .agg(F.count(F.lit(1)).alias("errors")))


def bursts_from_errors(errors: DataFrame, minutes: int) -> DataFrame:
    return (burst_counts(errors, minutes)
            .select("app_name", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "errors"))


ERROR_BURST_WINDOWS_SQL = """
SELECT app_name,
       time_bucket(INTERVAL 5 MINUTE, CAST(event_timestamp AS TIMESTAMP)) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, CAST(event_timestamp AS TIMESTAMP))
           + INTERVAL 5 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS errors
FROM processed_logs
WHERE log_type = 'error' AND event_timestamp IS NOT NULL
GROUP BY ALL
"""


def _session_spans(logs: DataFrame, gap_minutes: int) -> DataFrame:
    """``ip_address, session_number, first_us, last_us, requests`` per session."""
    gap = int(gap_minutes) * _MICROS_PER_MINUTE
    t = F.unix_micros(F.col("event_timestamp"))
    slots = (logs.where((F.col("log_type") == "access") & F.col("ip_address").isNotNull()
                        & _placed())
             .groupBy("ip_address", (t - F.pmod(t, F.lit(gap))).alias("slot"))
             .agg(F.count(F.lit(1)).alias("requests"),
                  F.min(t).alias("first_us"), F.max(t).alias("last_us")))
    in_time = Window.partitionBy("ip_address").orderBy("slot")
    opens = F.coalesce(F.col("first_us") - F.lag("last_us").over(in_time) > gap, F.lit(True))
    numbered = (slots.withColumn("opens", opens.cast("int"))
                .withColumn("session_number", F.sum("opens").over(
                    in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (numbered.groupBy("ip_address", "session_number")
            .agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
                 F.sum("requests").alias("requests")))


def ip_sessions(logs: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per session of each client IP's access requests.

    ``session_number`` counts an IP's sessions from 1 in time order;
    ``duration_seconds`` is the time from the first to the last request of
    the session (0 for a single request).  Requests without a client IP
    are not attributed to any client and are left out.
    """
    return (_session_spans(logs, gap_minutes)
            .select("ip_address", "session_number",
                    F.timestamp_micros("first_us").alias("session_start"),
                    F.timestamp_micros("last_us").alias("session_end"),
                    ((F.col("last_us") - F.col("first_us")) / 1e6).alias("duration_seconds"),
                    "requests"))


IP_SESSIONS_SQL = """
WITH r AS (
    SELECT ip_address, epoch_us(event_timestamp) AS t
    FROM processed_logs
    WHERE log_type = 'access' AND ip_address IS NOT NULL AND event_timestamp IS NOT NULL),
f AS (
    SELECT ip_address, t,
           CASE WHEN t - lag(t) OVER (PARTITION BY ip_address ORDER BY t) <= 1800000000
                THEN 0 ELSE 1 END AS opens
    FROM r),
n AS (
    SELECT ip_address, t,
           sum(opens) OVER (PARTITION BY ip_address ORDER BY t
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_number
    FROM f)
SELECT ip_address, CAST(session_number AS BIGINT) AS session_number,
       make_timestamp(min(t)) AS session_start, make_timestamp(max(t)) AS session_end,
       (max(t) - min(t)) / 1e6 AS duration_seconds, CAST(count(*) AS BIGINT) AS requests
FROM n GROUP BY ip_address, session_number
"""


def ip_session_features(logs: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per client IP and UTC day of session start, the shape of its sessions.

    Columns: ``ip_address, session_day, sessions, requests,
    median_session_seconds, max_session_seconds, requests_per_session``.
    A session that crosses midnight counts on the day it started.  The
    median interpolates between the two middle sessions of an even count.
    """
    seconds = (F.col("last_us") - F.col("first_us")) / 1e6
    day = F.date_from_unix_date(F.floor(F.col("first_us") / _MICROS_PER_DAY).cast("int"))
    return (_session_spans(logs, gap_minutes)
            .groupBy("ip_address", day.alias("session_day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("requests").alias("requests"),
                 F.median(seconds).alias("median_session_seconds"),
                 F.max(seconds).alias("max_session_seconds"))
            .withColumn("requests_per_session", F.col("requests") / F.col("sessions")))


IP_SESSION_FEATURES_SQL = f"""
SELECT ip_address, CAST(session_start AS DATE) AS session_day,
       CAST(count(*) AS BIGINT) AS sessions, CAST(sum(requests) AS BIGINT) AS requests,
       median(duration_seconds) AS median_session_seconds,
       max(duration_seconds) AS max_session_seconds,
       sum(requests) / count(*) AS requests_per_session
FROM ({IP_SESSIONS_SQL}) AS s
GROUP BY ALL
"""
