"""Operational reports over the ``logs`` and ``daily_activity`` tables.

Single-day reports filter on the partition columns with plain equalities,
so the scan prunes partitions (or Parquet row groups) before reading.
Per-day breakdowns group on the integer partition columns and turn them
into a date only after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.columns import day_date
from logtide.functions.days import day_key, in_day_range, on_day, parse_day
from logtide.operators.metrics import DAY_KEYS, daily_totals


def records_by_log_type(logs: DataFrame, day: str) -> DataFrame:
    """Rows of one day per log type."""
    return (logs.where(on_day(day)).groupBy("log_type")
            .agg(F.count(F.lit(1)).alias("record_count")))


RECORDS_BY_LOG_TYPE_SQL = """
SELECT log_type, CAST(count(*) AS BIGINT) AS record_count
FROM processed_logs
WHERE year = 2024 AND month = 11 AND day = 29
GROUP BY log_type
"""


def latest_errors(logs: DataFrame, day: str, n: int = 50) -> DataFrame:
    """The newest ``n`` error rows of one day, with deterministic tie order."""
    return (logs.where(on_day(day) & (F.col("log_type") == "error"))
            .select("event_timestamp", "ip_address", "app_name", "status_code")
            .orderBy(F.col("event_timestamp").desc_nulls_last(),
                     F.col("ip_address").asc_nulls_first(),
                     F.col("app_name").asc_nulls_first(),
                     F.col("status_code").asc_nulls_first())
            .limit(n))


LATEST_ERRORS_SQL = """
SELECT event_timestamp, ip_address, app_name, status_code
FROM processed_logs
WHERE log_type = 'error' AND year = 2024 AND month = 11 AND day = 29
ORDER BY event_timestamp DESC NULLS LAST, ip_address ASC NULLS FIRST,
         app_name ASC NULLS FIRST, status_code ASC NULLS FIRST
LIMIT 50
"""


def requests_per_app(logs: DataFrame, day: str) -> DataFrame:
    """Access rows of one day per application, largest first."""
    return (logs.where(on_day(day) & (F.col("log_type") == "access"))
            .groupBy("app_name").agg(F.count(F.lit(1)).alias("total_requests"))
            .orderBy(F.col("total_requests").desc(), F.col("app_name").asc_nulls_first()))


REQUESTS_PER_APP_SQL = """
SELECT app_name, CAST(count(*) AS BIGINT) AS total_requests
FROM processed_logs
WHERE log_type = 'access' AND year = 2024 AND month = 11 AND day = 29
GROUP BY app_name
ORDER BY total_requests DESC, app_name ASC NULLS FIRST
"""


def daily_metrics_lookup(logs: DataFrame, day: str) -> DataFrame:
    """One day's request and error totals as the gold table reports them.

    Gold lists every day between the table's first and last day, so a day
    inside that span without rows reports zeros, and a day outside it gives
    no row.  One aggregation over the partition columns and ``log_type``
    answers both questions.
    """
    d = parse_day(day)
    hit = on_day(d)
    stats = logs.agg(
        F.min(day_key()).alias("lo"), F.max(day_key()).alias("hi"),
        F.count_if(hit & (F.col("log_type") == "access")).alias("total_requests"),
        F.count_if(hit & (F.col("log_type") == "error")).alias("error_count"))
    key = d.year * 10000 + d.month * 100 + d.day
    return (stats.where((F.col("lo") <= key) & (F.col("hi") >= key))
            .select(F.lit(d).alias("date"),
                    F.col("total_requests").cast("bigint").alias("total_requests"),
                    F.col("error_count").cast("bigint").alias("error_count")))


DAILY_METRICS_LOOKUP_SQL = """
WITH bounds AS (
  SELECT min(make_date(year, month, day)) AS lo, max(make_date(year, month, day)) AS hi
  FROM processed_logs
)
SELECT DATE '2024-11-29' AS date,
       CAST((SELECT count(*) FROM processed_logs WHERE log_type = 'access'
             AND year = 2024 AND month = 11 AND day = 29) AS BIGINT) AS total_requests,
       CAST((SELECT count(*) FROM processed_logs WHERE log_type = 'error'
             AND year = 2024 AND month = 11 AND day = 29) AS BIGINT) AS error_count
FROM bounds
WHERE DATE '2024-11-29' BETWEEN lo AND hi
"""


def request_trend(logs: DataFrame) -> DataFrame:
    """Access requests for every day, zero days included, in date order."""
    return daily_totals(logs).select("date", "total_requests").orderBy("date")


_DAY_SPAN_SQL = """
WITH present AS (
  SELECT make_date(year, month, day) AS date,
         count(*) FILTER (WHERE log_type = 'access') AS total_requests,
         count(*) FILTER (WHERE log_type = 'error') AS total_errors
  FROM processed_logs GROUP BY ALL
),
span AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM present
),
totals AS (
  SELECT span.date,
         CAST(coalesce(present.total_requests, 0) AS BIGINT) AS total_requests,
         CAST(coalesce(present.total_errors, 0) AS BIGINT) AS total_errors
  FROM span LEFT JOIN present USING (date)
)
"""

REQUEST_TREND_SQL = _DAY_SPAN_SQL + """
SELECT date, total_requests FROM totals ORDER BY date
"""


def daily_error_rate(logs: DataFrame) -> DataFrame:
    """Errors, access requests and errors per access request, per day."""
    return (daily_totals(logs)
            .select("date", F.col("total_errors").alias("error_count"), "total_requests",
                    F.try_divide(F.col("total_errors").cast("double"),
                                 F.col("total_requests")).alias("error_rate"))
            .orderBy("date"))


DAILY_ERROR_RATE_SQL = _DAY_SPAN_SQL + """
SELECT date, total_errors AS error_count, total_requests,
       CAST(total_errors AS DOUBLE) / NULLIF(total_requests, 0) AS error_rate
FROM totals ORDER BY date
"""


def status_distribution(logs: DataFrame) -> DataFrame:
    """Rows per day, log type and status code; NULL codes form their own group."""
    return (logs.groupBy(*DAY_KEYS, "log_type", "status_code")
            .agg(F.count(F.lit(1)).alias("records"))
            .select(day_date().alias("activity_date"), "log_type", "status_code", "records"))


STATUS_DISTRIBUTION_SQL = """
SELECT make_date(year, month, day) AS activity_date, log_type, status_code,
       CAST(count(*) AS BIGINT) AS records
FROM processed_logs GROUP BY ALL
"""


def daily_app_requests(logs: DataFrame) -> DataFrame:
    """Access rows per day and application."""
    return (logs.where(F.col("log_type") == "access")
            .groupBy(*DAY_KEYS, "app_name").agg(F.count(F.lit(1)).alias("requests"))
            .select(day_date().alias("activity_date"), "app_name", "requests"))


DAILY_APP_REQUESTS_SQL = """
SELECT make_date(year, month, day) AS activity_date, app_name,
       CAST(count(*) AS BIGINT) AS requests
FROM processed_logs WHERE log_type = 'access' GROUP BY ALL
"""


def hourly_request_profile(logs: DataFrame) -> DataFrame:
    """Access rows per partition day, UTC hour of the event and application.

    Shows how a day's traffic is spread over its hours, for capacity
    planning and for spotting shifts within a day.  Rows without an event
    time form their own group (``hour`` NULL); an event whose UTC time falls
    on another day than its partition still counts under its partition day.
    Only the partition columns, ``app_name`` and ``event_timestamp`` are read.
    """
    hour = F.hour(F.to_utc_timestamp(F.col("event_timestamp"), F.current_timezone()))
    return (logs.where(F.col("log_type") == "access")
            .groupBy(*DAY_KEYS, hour.alias("hour"), "app_name")
            .agg(F.count(F.lit(1)).alias("requests"))
            .select(day_date().alias("activity_date"), "hour", "app_name", "requests"))


HOURLY_REQUEST_PROFILE_SQL = """
SELECT make_date(year, month, day) AS activity_date,
       CAST(hour(timezone('UTC', event_timestamp)) AS INTEGER) AS hour, app_name,
       CAST(count(*) AS BIGINT) AS requests
FROM processed_logs WHERE log_type = 'access' GROUP BY ALL
"""


def daily_error_services(logs: DataFrame) -> DataFrame:
    """Error rows per day and reporting service, names exactly as stored."""
    return (logs.where(F.col("log_type") == "error")
            .groupBy(*DAY_KEYS, "app_name").agg(F.count(F.lit(1)).alias("errors"))
            .select(day_date().alias("activity_date"), "app_name", "errors"))


DAILY_ERROR_SERVICES_SQL = """
SELECT make_date(year, month, day) AS activity_date, app_name,
       CAST(count(*) AS BIGINT) AS errors
FROM processed_logs WHERE log_type = 'error' GROUP BY ALL
"""


def investigate_logs(logs: DataFrame, ip_addresses: list[str] | None,
                     status_codes: list[int] | None, from_day: str, to_day: str) -> DataFrame:
    """Rows of a day range matching given IPs and status codes exactly.

    An empty list puts no condition on its field; NULL never matches.
    """
    cond = in_day_range(from_day, to_day)
    if ip_addresses:
        cond = cond & F.col("ip_address").isin(list(ip_addresses))
    if status_codes:
        cond = cond & F.col("status_code").isin([int(c) for c in status_codes])
    return logs.where(cond)


INVESTIGATE_LOGS_SQL = """
SELECT * FROM processed_logs
WHERE make_date(year, month, day) BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
  AND ip_address IN ('203.0.113.77') AND status_code IN (429, 503)
"""

SOURCE_FORMATS = ["ndjson", "json_gzip", "xml"]


def partition_completeness(logs: DataFrame, from_day: str | None = None,
                           to_day: str | None = None) -> DataFrame:
    """Expected (day, raw_format) pairs in a range with no rows in ``logs``.

    The expected pairs are generated from the range (days times three
    formats), never by joining data; the present pairs are one aggregation.
    """
    present = (logs.groupBy(*DAY_KEYS, "raw_format").agg(F.lit(1).alias("seen"))
               .select(day_date().alias("day"), "raw_format"))
    if from_day is None or to_day is None:
        bounds = present.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
        lo = F.col("lo") if from_day is None else F.to_date(F.lit(from_day))
        hi = F.col("hi") if to_day is None else F.to_date(F.lit(to_day))
        span = bounds.select(lo.alias("lo"), hi.alias("hi"))
    else:
        span = logs.sparkSession.range(1).select(
            F.to_date(F.lit(from_day)).alias("lo"), F.to_date(F.lit(to_day)).alias("hi"))
    expected = (span.where(F.col("lo") <= F.col("hi"))
                .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
                .select("day", F.explode(F.array(*(F.lit(f) for f in SOURCE_FORMATS)))
                        .alias("raw_format")))
    return expected.join(present, ["day", "raw_format"], "left_anti")


PARTITION_COMPLETENESS_SQL = """
WITH present AS (
  SELECT DISTINCT make_date(year, month, day) AS day, raw_format FROM processed_logs
),
span AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM present
),
expected AS (
  SELECT day, raw_format FROM span,
         (VALUES ('ndjson'), ('json_gzip'), ('xml')) AS f(raw_format)
)
SELECT day, raw_format FROM expected
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.day = expected.day
                  AND p.raw_format = expected.raw_format)
"""

# Buckets for the first top-k stage; each bucket keeps its own top k, so a
# day's ranking never sorts all of that day's IPs in one task.
TOP_K_BUCKETS = 64


def top_client_ips(logs: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` busiest IPs by rows, ties by IP in code-point order."""
    counts = (logs.where(F.col("ip_address").isNotNull())
              .groupBy(*DAY_KEYS, "ip_address").agg(F.count(F.lit(1)).alias("records")))
    order = [F.col("records").desc(), F.col("ip_address").asc()]
    bucket = F.pmod(F.xxhash64("ip_address"), F.lit(TOP_K_BUCKETS))
    local = (counts.withColumn("bucket", bucket)
             .withColumn("r", F.row_number().over(
                 Window.partitionBy(*DAY_KEYS, "bucket").orderBy(*order)))
             .where(F.col("r") <= k))
    ranked = local.withColumn("ip_rank", F.row_number().over(
        Window.partitionBy(*DAY_KEYS).orderBy(*order)).cast("int"))
    return (ranked.where(F.col("ip_rank") <= k)
            .select(day_date().alias("activity_date"), "ip_rank", "ip_address", "records"))


TOP_CLIENT_IPS_SQL = """
WITH counts AS (
  SELECT make_date(year, month, day) AS activity_date, ip_address,
         CAST(count(*) AS BIGINT) AS records
  FROM processed_logs WHERE ip_address IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY activity_date
         ORDER BY records DESC, ip_address ASC) AS INTEGER) AS ip_rank
  FROM counts
)
SELECT activity_date, ip_rank, ip_address, records FROM ranked WHERE ip_rank <= 10
"""


def error_spike_days(logs: DataFrame, baseline_days: int = 14, min_baseline: int = 7,
                     sigmas: float = 3.0) -> DataFrame:
    """Days whose error rate exceeds the trailing baseline by ``sigmas`` deviations.

    The window runs over one row per calendar day, so its single ordered
    partition holds as many rows as there are days, not records.
    """
    rates = daily_error_rate(logs).select("date", "error_rate")
    w = (Window.orderBy(F.unix_date("date"))
         .rangeBetween(-baseline_days, -1))
    with_base = rates.select(
        "date", "error_rate",
        F.count("error_rate").over(w).alias("n"),
        F.avg("error_rate").over(w).alias("baseline_mean"),
        F.stddev_samp("error_rate").over(w).alias("baseline_stddev"))
    return (with_base
            .where(F.col("error_rate").isNotNull() & (F.col("n") >= min_baseline)
                   & (F.col("error_rate") > F.col("baseline_mean")
                      + F.lit(sigmas) * F.col("baseline_stddev")))
            .select("date", "error_rate", "baseline_mean", "baseline_stddev"))


ERROR_SPIKE_DAYS_SQL = _DAY_SPAN_SQL + """
, rates AS (
  SELECT date, CAST(total_errors AS DOUBLE) / NULLIF(total_requests, 0) AS error_rate
  FROM totals
),
based AS (
  SELECT r.date, r.error_rate,
         (SELECT count(b.error_rate) FROM rates b
           WHERE b.date BETWEEN r.date - 14 AND r.date - 1) AS n,
         (SELECT avg(b.error_rate) FROM rates b
           WHERE b.date BETWEEN r.date - 14 AND r.date - 1) AS baseline_mean,
         (SELECT stddev_samp(b.error_rate) FROM rates b
           WHERE b.date BETWEEN r.date - 14 AND r.date - 1) AS baseline_stddev
  FROM rates r
)
SELECT date, error_rate, baseline_mean, baseline_stddev FROM based
WHERE error_rate IS NOT NULL AND n >= 7 AND error_rate > baseline_mean + 3 * baseline_stddev
"""


def request_volume_forecast(logs: DataFrame, horizon: int = 7) -> DataFrame:
    """Straight-line least-squares projection of daily requests.

    t counts days since the first day; the fit runs over every day of the
    history, zero days included.  With a single day the slope is 0.
    """
    hist = daily_totals(logs).select(
        "date", F.unix_date("date").cast("double").alias("t"),
        F.col("total_requests").cast("double").alias("y"))
    # The slope does not depend on where t starts; fitting on the absolute
    # day number gives the same line as counting from the first day.
    coef = hist.agg(F.regr_slope("y", "t").alias("b"), F.regr_intercept("y", "t").alias("a"),
                    F.avg("y").alias("mean_y"), F.max("date").alias("last"))
    slope = F.coalesce(F.col("b"), F.lit(0.0))
    intercept = F.coalesce(F.col("a"), F.col("mean_y"))
    ahead = coef.where(F.col("last").isNotNull()).select(
        slope.alias("b"), intercept.alias("a"),
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("date"))
    return ahead.select(
        "date", (F.col("a") + F.col("b") * F.unix_date("date").cast("double"))
        .alias("predicted_requests"))


REQUEST_VOLUME_FORECAST_SQL = _DAY_SPAN_SQL + """
, hist AS (
  SELECT date, CAST(total_requests AS DOUBLE) AS y,
         CAST(date - (SELECT min(date) FROM totals) AS DOUBLE) AS t
  FROM totals
),
coef AS (
  SELECT coalesce(regr_slope(y, t), 0) AS b,
         coalesce(regr_intercept(y, t), avg(y)) AS a,
         max(date) AS last, min(date) AS first
  FROM hist
)
SELECT CAST(last + CAST(i AS INTEGER) AS DATE) AS date,
       a + b * CAST((last + CAST(i AS INTEGER)) - first AS DOUBLE) AS predicted_requests
FROM coef, range(1, 8) AS r(i)
"""
