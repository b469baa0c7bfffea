"""Reports over the load balancer's own request log: endpoint performance and clients that probe for pages.

Both count rows per distinct value first, partly before the shuffle: latencies
of an endpoint, missing paths of a client.  A busy endpoint or a client with a
large share of all requests is then a bounded or at least evenly spread set of
counts, and the exact percentiles and distinct paths follow from those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.columns import utc_date
from logtide.operators.tracing import NO_CLIENT

# A whole segment of a path that is a number or a UUID.
ID_SEGMENT = r"(?<![^/])([0-9]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})(?![^/])"
PERCENTILES = [50, 95, 99]


def _without_query(path: Column) -> Column:
    return F.substring_index(path, "?", 1)


def endpoint_performance(requests: DataFrame) -> DataFrame:
    """Traffic, server errors, bytes and latency percentiles per UTC day, method and endpoint.

    An endpoint is a path without query, its numbers and UUIDs written ``{id}``.
    A percentile is the smallest latency that at least that share of the answered
    requests don't exceed.  Requests without a path are left out.
    """
    keys = ["activity_date", "method", "endpoint"]
    latency = F.when(F.col("latency_ms") >= 0, F.col("latency_ms"))
    counts = (requests.where(F.col("path").isNotNull())
              .groupBy(utc_date(F.col("received_at")).alias("activity_date"), "method",
                       F.regexp_replace(_without_query(F.col("path")), ID_SEGMENT, "{id}").alias("endpoint"),
                       latency.alias("latency"))
              .agg(F.count("*").alias("n"), F.count_if(F.col("status_code").between(500, 599)).alias("errors"),
                   F.sum(F.coalesce("response_bytes", F.lit(0))).alias("bytes")))
    answered = F.when(F.col("latency").isNotNull(), F.col("n")).otherwise(0)
    endpoint = Window.partitionBy(*keys)
    ranked = (counts.withColumn("total", F.sum(answered).over(endpoint))
              .withColumn("up_to", F.sum(answered).over(endpoint.orderBy("latency"))))
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("requests"), F.sum("errors").alias("server_errors"), F.sum("bytes").alias("bytes_sent"),
        *(F.min(F.when(100 * F.col("up_to") >= p * F.col("total"), F.col("latency"))).alias(f"latency_p{p}")
          for p in PERCENTILES))


ENDPOINT_PERFORMANCE_SQL = """
WITH r AS (
  SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS activity_date, method,
         array_to_string(list_transform(string_split(split_part(path, '?', 1), '/'), lambda s: CASE WHEN regexp_full_match(
           s, '[0-9]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}') THEN '{id}' ELSE s END), '/') AS endpoint,
         status_code, response_bytes, CASE WHEN latency_ms >= 0 THEN latency_ms END AS ms
  FROM edge_requests WHERE path IS NOT NULL
)
SELECT activity_date, method, endpoint, count(*) AS requests,
       count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
       CAST(sum(coalesce(response_bytes, 0)) AS BIGINT) AS bytes_sent,
       list_sort(list(ms) FILTER (ms IS NOT NULL))[CAST((count(ms) * 50 + 99) // 100 AS INT)] AS latency_p50,
       list_sort(list(ms) FILTER (ms IS NOT NULL))[CAST((count(ms) * 95 + 99) // 100 AS INT)] AS latency_p95,
       list_sort(list(ms) FILTER (ms IS NOT NULL))[CAST((count(ms) * 99 + 99) // 100 AS INT)] AS latency_p99
FROM r GROUP BY ALL
"""


def path_probe_scanners(requests: DataFrame, min_paths: int = 20, min_share: float = 0.5) -> DataFrame:
    """Clients that asked for many different pages that don't exist, per UTC day.

    At least ``min_paths`` different paths, queries aside, must be missing, and at
    least ``min_share`` of the client's requests that day.
    """
    missed = F.col("status_code") == 404
    per_path = (requests.where(~F.col("client_ip").isin(NO_CLIENT))
                .groupBy(utc_date(F.col("received_at")).alias("activity_date"), "client_ip",
                         F.when(missed, _without_query(F.col("path"))).alias("missed_path"))
                .agg(F.count("*").alias("requests"), F.count_if(missed).alias("missed"),
                     F.min(F.when(missed, F.col("received_at"))).alias("first"),
                     F.max(F.when(missed, F.col("received_at"))).alias("last")))
    clients = per_path.groupBy("activity_date", "client_ip").agg(
        F.sum("requests").alias("requests"), F.sum("missed").alias("missed_requests"),
        F.count("missed_path").alias("missed_paths"), F.min("first").alias("first_miss"), F.max("last").alias("last_miss"))
    return clients.where((F.col("missed_paths") >= min_paths)
                         & (F.col("missed_requests") / F.col("requests") >= min_share))


PATH_PROBE_SCANNERS_SQL = """
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS activity_date, client_ip, count(*) AS requests,
       count(*) FILTER (status_code = 404) AS missed_requests,
       count(DISTINCT split_part(path, '?', 1)) FILTER (status_code = 404) AS missed_paths,
       min(received_at) FILTER (status_code = 404) AS first_miss, max(received_at) FILTER (status_code = 404) AS last_miss
FROM edge_requests WHERE client_ip NOT IN ('', '-', 'unknown')
GROUP BY ALL HAVING missed_paths >= 20 AND missed_requests / requests >= 0.5
"""
