"""Daily metrics over the normalized ``logs`` table.

``daily_activity`` is the authoritative gold table: one row per day with
access requests, error records, exact distinct client IPs, and request
counts by device and by request type.  A row's day is its partition
(year, month, day), never its own timestamp.

Plan shape (one scan of ``logs``):

1. One ``GROUPING SETS`` aggregation over (day, log_type), (day, ip),
   (day, device) and (day, request_type).  The partial aggregate runs
   before the shuffle, so a hot IP or device is collapsed map-side.
2. A fold per day over the small aggregated rows builds the counts and
   maps.  Maps are assembled only from already-counted keys.
3. Empty days between the first and last day are filled from the fold
   itself (each day spreads over the gap to the next one), so ``logs`` is
   scanned once; a requested list of days is joined instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.columns import day_date
from logtide.functions.days import in_day_range, parse_day

GOLD_COLUMNS = ["activity_date", "total_requests", "total_errors", "unique_ips",
                "requests_by_device", "requests_by_type", "year", "month", "day"]

DAY_KEYS = ["year", "month", "day"]

EMPTY_COUNT_MAP = "map<string,bigint>"


def _empty_map() -> Column:
    return F.create_map().cast(EMPTY_COUNT_MAP)


def _counted_map(key: Column, count: Column, wanted: Column) -> Column:
    entries = F.collect_list(F.when(wanted & key.isNotNull(), F.struct(key.alias("k"), count.alias("v"))))
    return F.map_from_entries(F.array_sort(entries))


def calendar(first: Column, last: Column) -> Column:
    """Every date from ``first`` to ``last`` inclusive, as an array."""
    return F.sequence(first, last, F.expr("INTERVAL 1 DAY"))


def fill_day_gaps(per_day: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add the missing days between the first and last day of a per-day frame.

    Each present day spreads itself over the gap up to the next present day;
    the added days take ``defaults``.  The ordered window runs over one row
    per calendar day, and the frame is read once (no separate min/max pass).
    Rows whose ``date`` is NULL name no day and are dropped.
    """
    nxt = F.lead("date").over(Window.orderBy("date"))
    spread = (per_day.withColumn("_next", nxt)
              .withColumn("_fill", F.explode(calendar(
                  F.col("date"), F.coalesce(F.date_sub("_next", 1), F.col("date"))))))
    same = F.col("_fill") == F.col("date")
    cols = [F.col("_fill").alias("date")]
    for name in per_day.columns:
        if name == "date":
            continue
        default = defaults.get(name)
        cols.append(F.col(name) if default is None
                    else F.when(same, F.col(name)).otherwise(default).alias(name))
    return spread.select(*cols)


def _gold_columns(per_day: DataFrame) -> DataFrame:
    return per_day.select(
        F.date_format("date", "yyyy-MM-dd").alias("activity_date"),
        F.coalesce("total_requests", F.lit(0)).cast("bigint").alias("total_requests"),
        F.coalesce("total_errors", F.lit(0)).cast("bigint").alias("total_errors"),
        F.coalesce("unique_ips", F.lit(0)).cast("bigint").alias("unique_ips"),
        F.coalesce("requests_by_device", _empty_map()).alias("requests_by_device"),
        F.coalesce("requests_by_type", _empty_map()).alias("requests_by_type"),
        F.year("date").alias("year"), F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
    )


def _gold_defaults() -> dict[str, Column]:
    zero = F.lit(0).cast("bigint")
    return {"total_requests": zero, "total_errors": zero, "unique_ips": zero,
            "requests_by_device": _empty_map(), "requests_by_type": _empty_map()}


def daily_fold(logs: DataFrame) -> DataFrame:
    """Per day present in ``logs``: the gold metrics, before empty-day filling."""
    keyed = logs.select(
        *DAY_KEYS, "log_type", F.col("ip_address").alias("ip"),
        F.when(F.col("log_type") == "access", F.col("device")).alias("dev"),
        F.col("request_type").alias("rtype"))
    grouped = (keyed.groupingSets(
        [[*(F.col(c) for c in DAY_KEYS), F.col(k)] for k in ("log_type", "ip", "dev", "rtype")],
        *DAY_KEYS, "log_type", "ip", "dev", "rtype")
        .agg(F.count(F.lit(1)).alias("n"),
             F.grouping("log_type").alias("g_type"), F.grouping("ip").alias("g_ip"),
             F.grouping("dev").alias("g_dev"), F.grouping("rtype").alias("g_rtype")))
    n = F.col("n")
    by_type = F.col("g_type") == 0
    fold = grouped.groupBy(*DAY_KEYS).agg(
        F.sum(F.when(by_type & (F.col("log_type") == "access"), n)).alias("total_requests"),
        F.sum(F.when(by_type & (F.col("log_type") == "error"), n)).alias("total_errors"),
        F.count_if((F.col("g_ip") == 0) & F.col("ip").isNotNull()).alias("unique_ips"),
        _counted_map(F.col("dev"), n, F.col("g_dev") == 0).alias("requests_by_device"),
        _counted_map(F.col("rtype"), n, F.col("g_rtype") == 0).alias("requests_by_type"),
    )
    return fold.withColumn("date", day_date()).drop(*DAY_KEYS)


def daily_activity(logs: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Gold metrics per day.

    ``days`` (a frame with a ``date`` column) selects the output days; by
    default every day from the earliest to the latest day in ``logs``.
    Days without rows get zeros and empty maps.
    """
    fold = daily_fold(logs)
    if days is None:
        return _gold_columns(fill_day_gaps(fold, _gold_defaults()))
    return _gold_columns(days.select("date").distinct().join(fold, "date", "left"))


def daily_totals(logs: DataFrame, fill_days: bool = True) -> DataFrame:
    """Per day: ``date, total_requests, total_errors`` (a light gold subset).

    Reads only the partition columns and ``log_type``.  With ``fill_days``
    every day between the first and last present day is listed.
    """
    per_day = (logs.groupBy(*DAY_KEYS).agg(
        F.count_if(F.col("log_type") == "access").cast("bigint").alias("total_requests"),
        F.count_if(F.col("log_type") == "error").cast("bigint").alias("total_errors"))
        .withColumn("date", day_date()).drop(*DAY_KEYS))
    if not fill_days:
        return per_day.where(F.col("date").isNotNull())
    zero = F.lit(0).cast("bigint")
    return fill_day_gaps(per_day.select("date", "total_requests", "total_errors"),
                         {"total_requests": zero, "total_errors": zero})


def device_requests_long(logs: DataFrame) -> DataFrame:
    """Access requests per day and exact device string, as rows."""
    return (logs.where((F.col("log_type") == "access") & F.col("device").isNotNull())
            .groupBy(*DAY_KEYS, "device").agg(F.count(F.lit(1)).alias("requests"))
            .select(day_date().alias("activity_date"), "device", "requests"))


def request_type_counts_long(logs: DataFrame) -> DataFrame:
    """Rows per day and exact request type over both log types, as rows."""
    return (logs.where(F.col("request_type").isNotNull())
            .groupBy(*DAY_KEYS, "request_type").agg(F.count(F.lit(1)).alias("records"))
            .select(day_date().alias("activity_date"), "request_type", "records"))


def range_activity_totals(logs: DataFrame, from_day: str, to_day: str) -> DataFrame:
    """Totals over an inclusive day range; IPs are distinct over the whole range."""
    lo = F.lit(parse_day(from_day))
    hi = F.lit(parse_day(to_day))
    in_range = logs.where(in_day_range(from_day, to_day))
    return in_range.agg(
        F.count_if(F.col("log_type") == "access").cast("bigint").alias("total_requests"),
        F.count_if(F.col("log_type") == "error").cast("bigint").alias("total_errors"),
        F.count_distinct("ip_address").cast("bigint").alias("unique_ips"),
    ).select(lo.alias("from_day"), hi.alias("to_day"), "total_requests", "total_errors",
             "unique_ips")


DAILY_ACTIVITY_SQL = """
WITH per_day AS (
  SELECT make_date(year, month, day) AS date,
         count(*) FILTER (WHERE log_type = 'access') AS total_requests,
         count(*) FILTER (WHERE log_type = 'error') AS total_errors,
         count(DISTINCT ip_address) AS unique_ips
  FROM processed_logs GROUP BY ALL
),
devices AS (
  SELECT date, map_from_entries(list({'k': device, 'v': n} ORDER BY device)) AS m
  FROM (SELECT make_date(year, month, day) AS date, device, CAST(count(*) AS BIGINT) AS n
        FROM processed_logs WHERE log_type = 'access' AND device IS NOT NULL GROUP BY ALL)
  GROUP BY date
),
types AS (
  SELECT date, map_from_entries(list({'k': request_type, 'v': n} ORDER BY request_type)) AS m
  FROM (SELECT make_date(year, month, day) AS date, request_type, CAST(count(*) AS BIGINT) AS n
        FROM processed_logs WHERE request_type IS NOT NULL GROUP BY ALL)
  GROUP BY date
),
span AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM per_day
)
SELECT strftime(span.date, '%Y-%m-%d') AS activity_date,
       CAST(coalesce(p.total_requests, 0) AS BIGINT) AS total_requests,
       CAST(coalesce(p.total_errors, 0) AS BIGINT) AS total_errors,
       CAST(coalesce(p.unique_ips, 0) AS BIGINT) AS unique_ips,
       coalesce(d.m, CAST(MAP() AS MAP(VARCHAR, BIGINT))) AS requests_by_device,
       coalesce(t.m, CAST(MAP() AS MAP(VARCHAR, BIGINT))) AS requests_by_type,
       CAST(year(span.date) AS INTEGER) AS year, CAST(month(span.date) AS INTEGER) AS month,
       CAST(day(span.date) AS INTEGER) AS day
FROM span LEFT JOIN per_day p USING (date) LEFT JOIN devices d USING (date)
     LEFT JOIN types t USING (date)
"""

DEVICE_REQUESTS_LONG_SQL = """
SELECT make_date(year, month, day) AS activity_date, device, CAST(count(*) AS BIGINT) AS requests
FROM processed_logs WHERE log_type = 'access' AND device IS NOT NULL GROUP BY ALL
"""

REQUEST_TYPE_COUNTS_LONG_SQL = """
SELECT make_date(year, month, day) AS activity_date, request_type,
       CAST(count(*) AS BIGINT) AS records
FROM processed_logs WHERE request_type IS NOT NULL GROUP BY ALL
"""

RANGE_ACTIVITY_TOTALS_SQL = """
SELECT DATE '2024-11-01' AS from_day, DATE '2024-11-30' AS to_day,
       CAST(count(*) FILTER (WHERE log_type = 'access') AS BIGINT) AS total_requests,
       CAST(count(*) FILTER (WHERE log_type = 'error') AS BIGINT) AS total_errors,
       CAST(count(DISTINCT ip_address) AS BIGINT) AS unique_ips
FROM processed_logs
WHERE make_date(year, month, day) BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
"""
