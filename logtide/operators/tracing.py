"""Traces errors to requests, and spikes of errors to what caused them.

* ``link_errors_to_requests`` finds for each error record the same client's
  latest access request shortly before it.  Time is cut into slots as long as
  the time limit, so the request is either earlier in the error's own slot or
  the last one of the slot before.  The first kind comes from one ordered pass
  over a client's rows of a slot, the second from one row per client and slot.
  No error is ever paired with all requests of its client, and a client with a
  large share of all rows is spread over as many tasks as there are slots.
* ``explain_error_spikes`` compares, for each day with a spike, the errors of
  every service, status code and client with their average on the days before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.columns import day_date
from logtide.operators.reports import ERROR_SPIKE_DAYS_SQL, error_spike_days

MAX_SECONDS = 300
SPIKE_BASELINE_DAYS = 14
# Addresses that stand for no client, once spaces around them are removed.
NO_CLIENT = ["", "-", "unknown"]


def _client(ip: Column) -> Column:
    trimmed = F.trim(ip)
    return F.when(~trimmed.isin(NO_CLIENT), trimmed)


def link_errors_to_requests(logs: DataFrame, max_seconds: int = MAX_SECONDS) -> DataFrame:
    """One row per error record, with the request it most likely comes from.

    That is the client's latest access request at or before the error's time by
    at most ``max_seconds``; of several at the same time, the one with the
    smallest ``log_id``.  Errors without a client address or a time, or without
    such a request, keep NULLs.  Repeated error records each give their own row.
    """
    slot_micros = max(max_seconds, 1) * 1_000_000
    time = F.unix_micros("event_timestamp")
    rows = logs.where(F.col("log_type").isin("access", "error")).select(
        "log_id", "app_name", "status_code", (F.col("log_type") == "error").alias("is_error"),
        _client(F.col("ip_address")).alias("client"), time.alias("time"),
        F.floor(time / slot_micros).alias("slot"))
    known = F.col("client").isNotNull() & F.col("time").isNotNull()
    request = F.struct("time", "log_id", "app_name", "status_code")
    placed = rows.where(known)

    last_of_slot = (placed.where(~F.col("is_error")).groupBy("client", (F.col("slot") + 1).alias("slot"))
                    .agg(F.min_by(request, F.struct(-F.col("time"), "log_id")).alias("before")))
    # At equal times requests come first, the one with the smallest id last of them.
    order = Window.partitionBy("client", "slot").orderBy("time", "is_error", F.desc("log_id"))
    in_slot = F.last(F.when(~F.col("is_error"), request), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    linked = (placed.withColumn("latest", in_slot).where("is_error")
              .join(last_of_slot, ["client", "slot"], "left")
              .withColumn("request", F.coalesce("latest", "before")))
    near = F.col("time") - F.col("request.time") <= max_seconds * 1_000_000
    linked = linked.select("log_id", "app_name", "time", F.when(near, F.col("request")).alias("request"))
    unknown = rows.where("is_error").where(~known).select(
        "log_id", "app_name", "time", F.lit(None).cast(linked.schema["request"].dataType).alias("request"))
    return linked.unionByName(unknown).select(
        F.col("log_id").alias("error_log_id"), F.col("app_name").alias("service"),
        F.col("request.log_id").alias("request_log_id"), F.col("request.app_name").alias("request_app"),
        F.col("request.status_code").alias("request_status"),
        ((F.col("time") - F.col("request.time")) / 1e6).alias("seconds_before"))


LINK_ERRORS_TO_REQUESTS_SQL = """
WITH named AS (
  SELECT *, row_number() OVER () AS n, epoch_us(event_timestamp) AS t,
         CASE WHEN trim(ip_address, ' ') NOT IN ('', '-', 'unknown') THEN trim(ip_address, ' ') END AS client
  FROM processed_logs
)
SELECT e.log_id AS error_log_id, e.app_name AS service, r.log_id AS request_log_id,
       r.app_name AS request_app, r.status_code AS request_status, (e.t - r.t) / 1e6 AS seconds_before
FROM named e LEFT JOIN named r
  ON r.log_type = 'access' AND r.client = e.client AND r.t BETWEEN e.t - 300000000 AND e.t
WHERE e.log_type = 'error'
QUALIFY row_number() OVER (PARTITION BY e.n ORDER BY r.t DESC NULLS LAST, r.log_id) = 1
"""


def explain_error_spikes(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` services, status codes and clients with the most extra errors on each day with a spike.

    ``excess`` is a value's errors that day less its average on the 14 days before,
    as far as the table goes back.  Ranks compare whole numbers - the excess times
    the number of those days - so ties are exact and go by value.
    """
    dated = logs.select("log_type", "app_name", "status_code", "ip_address", day_date().alias("day"))
    first_day = dated.agg(F.min("day")).first()[0]
    spikes = error_spike_days(logs).select(
        F.col("date").alias("spike"),
        F.least(F.lit(SPIKE_BASELINE_DAYS), F.date_diff("date", F.lit(first_day))).alias("days"))
    windows = spikes.select("*", F.explode(F.sequence(F.date_sub("spike", SPIKE_BASELINE_DAYS), "spike")).alias("day"))
    dimensions = {"service": "app_name", "status_code": "status_code", "ip_address": "ip_address"}
    values = F.explode(F.array(*(F.struct(F.lit(name).alias("dimension"), F.col(column).cast("string").alias("value"))
                                 for name, column in dimensions.items())))
    per_day = (dated.where("log_type = 'error'").select("day", values.alias("v"))
               .where("v.value IS NOT NULL").groupBy("day", "v.dimension", "v.value").count())
    # At most 15 rows for each day that the table spans.
    compared = (per_day.join(F.broadcast(windows), "day").groupBy("spike", "days", "dimension", "value").agg(
        F.sum(F.when(F.col("day") == F.col("spike"), F.col("count")).otherwise(0)).alias("errors"),
        F.sum(F.when(F.col("day") < F.col("spike"), F.col("count")).otherwise(0)).alias("before"))
        .where("errors > 0").withColumn("scaled", F.col("errors") * F.col("days") - F.col("before")))
    largest = Window.partitionBy("spike", "dimension").orderBy(F.desc("scaled"), "value")
    return (compared.withColumn("excess_rank", F.row_number().over(largest)).where(F.col("excess_rank") <= k)
            .select(F.col("spike").alias("date"), "dimension", "excess_rank", "value", "errors",
                    (F.col("before") / F.col("days")).alias("baseline_errors"),
                    (F.col("scaled") / F.col("days")).alias("excess")))


EXPLAIN_ERROR_SPIKES_SQL = f"""
WITH spikes AS ({ERROR_SPIKE_DAYS_SQL}),
dated AS (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS d FROM processed_logs
),
windows AS (
  SELECT date AS spike, least(14, date - (SELECT min(d) FROM dated)) AS days FROM spikes
),
errors AS (
  SELECT d, 'service' AS dimension, app_name AS value FROM dated WHERE log_type = 'error'
  UNION ALL SELECT d, 'status_code', CAST(status_code AS VARCHAR) FROM dated WHERE log_type = 'error'
  UNION ALL SELECT d, 'ip_address', ip_address FROM dated WHERE log_type = 'error'
),
compared AS (
  SELECT spike, days, dimension, value, count(*) FILTER (d = spike) AS errors, count(*) FILTER (d < spike) AS before
  FROM windows JOIN errors ON d BETWEEN spike - 14 AND spike
  WHERE value IS NOT NULL GROUP BY ALL HAVING errors > 0
)
SELECT spike AS date, dimension,
       row_number() OVER (PARTITION BY spike, dimension ORDER BY errors * days - before DESC, value) AS excess_rank,
       value, errors, before / days AS baseline_errors, (errors * days - before) / days AS excess
FROM compared QUALIFY excess_rank <= 10
"""
