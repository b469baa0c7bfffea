"""Data-quality views over the ``logs`` table and the job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.columns import day_date, utc_date
from logtide.operators.metrics import DAY_KEYS
from logtide.operators.normalize import LOG_COLUMNS


def null_field_profile(logs: DataFrame) -> DataFrame:
    """Missing values per day and source format."""
    def nulls(c: str):
        return F.count_if(F.col(c).isNull()).cast("bigint").alias(f"null_{c}")

    return (logs.groupBy(*DAY_KEYS, "raw_format").agg(
        F.count(F.lit(1)).alias("records"),
        nulls("event_timestamp"), nulls("ip_address"),
        F.count_if(F.col("ip_address") == "").cast("bigint").alias("empty_ip_address"),
        nulls("device"), nulls("request_type"), nulls("status_code"))
        .select(day_date().alias("activity_date"), "raw_format", "records",
                "null_event_timestamp", "null_ip_address", "empty_ip_address", "null_device",
                "null_request_type", "null_status_code"))


NULL_FIELD_PROFILE_SQL = """
SELECT make_date(year, month, day) AS activity_date, raw_format,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE event_timestamp IS NULL) AS BIGINT) AS null_event_timestamp,
       CAST(count(*) FILTER (WHERE ip_address IS NULL) AS BIGINT) AS null_ip_address,
       CAST(count(*) FILTER (WHERE ip_address = '') AS BIGINT) AS empty_ip_address,
       CAST(count(*) FILTER (WHERE device IS NULL) AS BIGINT) AS null_device,
       CAST(count(*) FILTER (WHERE request_type IS NULL) AS BIGINT) AS null_request_type,
       CAST(count(*) FILTER (WHERE status_code IS NULL) AS BIGINT) AS null_status_code
FROM processed_logs GROUP BY ALL
"""


def rows_outside_partition_day(logs: DataFrame) -> DataFrame:
    """Per partition day: rows whose own UTC day is later, earlier or unknown.

    Days compare as yyyymmdd integers, so no date is built per row.
    """
    own = utc_date(F.col("event_timestamp"))
    own_key = F.year(own) * 10000 + F.month(own) * 100 + F.dayofmonth(own)
    part_key = F.col("year") * 10000 + F.col("month") * 100 + F.col("day")
    return (logs.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(own_key > part_key).cast("bigint").alias("later_records"),
        F.count_if(own_key < part_key).cast("bigint").alias("earlier_records"),
        F.count_if(F.col("event_timestamp").isNull()).cast("bigint").alias("null_time_records"))
        .select(day_date().alias("activity_date"), "records", "later_records",
                "earlier_records", "null_time_records"))


ROWS_OUTSIDE_PARTITION_DAY_SQL = """
SELECT make_date(year, month, day) AS activity_date,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', event_timestamp) AS DATE)
            > make_date(year, month, day)) AS BIGINT) AS later_records,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', event_timestamp) AS DATE)
            < make_date(year, month, day)) AS BIGINT) AS earlier_records,
       CAST(count(*) FILTER (WHERE event_timestamp IS NULL) AS BIGINT) AS null_time_records
FROM processed_logs GROUP BY ALL
"""


def dedupe_log_rows(logs: DataFrame) -> DataFrame:
    """One row per record repeated in every column but ``log_id``.

    Grouping treats NULL as equal to NULL; the member with the smallest
    ``log_id`` is kept.  The partial aggregate collapses repeats before the
    shuffle, so a record loaded many times never piles up in one task.
    """
    others = [c for c in LOG_COLUMNS if c != "log_id"]
    return (logs.groupBy(*others).agg(F.min("log_id").alias("log_id"))
            .select(*LOG_COLUMNS))


DEDUPE_LOG_ROWS_SQL = """
SELECT min(log_id) AS log_id, event_timestamp, ip_address, device, request_type, status_code,
       app_name, log_type, raw_format, year, month, day
FROM processed_logs
GROUP BY event_timestamp, ip_address, device, request_type, status_code,
         app_name, log_type, raw_format, year, month, day
"""


def reconcile_counts(summary: DataFrame, rejected: DataFrame, logs: DataFrame,
                     gold: DataFrame) -> DataFrame:
    """Per processed day: read = written + dropped, and logs and gold agree.

    Every input is already one row per day, or is aggregated to one, before
    the joins.
    """
    dropped = rejected.groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("dropped_records"))
    in_logs = logs.groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("logs_records"))
    in_gold = gold.select(*DAY_KEYS, (F.col("total_requests") + F.col("total_errors"))
                          .alias("gold_records"))
    base = summary.select(
        "process_date", F.year("process_date").alias("year"),
        F.month("process_date").alias("month"), F.dayofmonth("process_date").alias("day"),
        F.col("total_read").alias("read_records"), F.col("total_written").alias("written_records"))
    joined = (base.join(dropped, DAY_KEYS, "left").join(in_logs, DAY_KEYS, "left")
              .join(in_gold, DAY_KEYS, "left"))

    def n(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    read, written, dropped_n = n("read_records"), n("written_records"), n("dropped_records")
    logs_n, gold_n = n("logs_records"), n("gold_records")
    ok = (read == written + dropped_n) & (written == logs_n) & (logs_n == gold_n)
    return joined.select("process_date", read.alias("read_records"),
                         written.alias("written_records"), dropped_n.alias("dropped_records"),
                         logs_n.alias("logs_records"), gold_n.alias("gold_records"),
                         ok.alias("ok"))
