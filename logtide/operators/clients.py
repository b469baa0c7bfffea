"""Client behaviour: scanner and crawler detection from request patterns.

Per client IP, over all days, the report gathers how much traffic it
sends, how much of each day it takes, how many of its requests fail, how
many distinct user agents it presents and whether those agents announce
automation.  Rules on those features label the IP:

* ``scanner`` -- takes a large share of some day's rows, or sends many
  requests most of which fail (probing for paths that do not exist);
* ``crawler`` -- most of its access requests carry an automation agent;
* other IPs are ordinary clients and are not listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.metrics import DAY_KEYS
from logtide.session import checkpointed

# User-agent words that mark automated clients.
AUTOMATION_AGENT = r"(?i)(bot|crawl|spider|scan|curl|wget|python|java-|httpclient|netclient)"

# Detection thresholds.
PEAK_DAY_SHARE = 0.05
MIN_FAILING_REQUESTS = 50
FAILING_SHARE = 0.5
AUTOMATION_SHARE = 0.5


def client_profiles(logs: DataFrame) -> DataFrame:
    """Per IP: request volume, active days, peak daily share and failure mix.

    One scan of ``logs``: rows are first counted per (day, IP, agent) with a
    map-side partial aggregate, so even an IP holding a third of all rows
    reaches the shuffle as a few pre-summed rows per task.  That aggregate
    is checkpointed to the shared folder, and per-day shares, day totals
    and distinct agents all read it, so ``logs`` is scanned once.
    """
    with_ip = logs.where(F.col("ip_address").isNotNull() & (F.col("ip_address") != ""))
    fine = with_ip.groupBy(*DAY_KEYS, "ip_address", "device").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status_code") >= 400).alias("failing"),
        F.count_if(F.col("log_type") == "access").alias("access"),
        F.count_if(F.col("device").rlike(AUTOMATION_AGENT)).alias("automated"))
    fine = checkpointed(fine)
    per_day = fine.groupBy(*DAY_KEYS, "ip_address").agg(
        *(F.sum(c).alias(c) for c in ("n", "failing", "access", "automated")))
    day_totals = per_day.groupBy(*DAY_KEYS).agg(F.sum("n").alias("day_total"))
    shares = per_day.join(day_totals, DAY_KEYS).withColumn("share", F.col("n") / F.col("day_total"))
    agents = (fine.where(F.col("device").isNotNull())
              .groupBy("ip_address").agg(F.count_distinct("device").alias("distinct_agents")))
    profile = shares.groupBy("ip_address").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).cast("bigint").alias("active_days"),
        F.max("share").alias("peak_day_share"),
        F.sum("failing").cast("bigint").alias("failing_records"),
        F.sum("access").cast("bigint").alias("access_records"),
        F.sum("automated").cast("bigint").alias("automated_records"))
    return profile.join(agents, "ip_address", "left").fillna(0, ["distinct_agents"])


def scanner_ips(logs: DataFrame) -> DataFrame:
    """IPs classified as ``scanner`` or ``crawler``, with the features used."""
    p = client_profiles(logs)
    failing_share = F.col("failing_records") / F.col("records")
    automated_share = F.try_divide(F.col("automated_records"), F.col("access_records"))
    kind = (F.when((F.col("peak_day_share") >= PEAK_DAY_SHARE)
                   | ((F.col("failing_records") >= MIN_FAILING_REQUESTS)
                      & (failing_share >= FAILING_SHARE)), F.lit("scanner"))
            .when(automated_share >= AUTOMATION_SHARE, F.lit("crawler")))
    return (p.withColumn("classification", kind).where(F.col("classification").isNotNull())
            .select("ip_address", "classification", "records", "active_days", "peak_day_share",
                    failing_share.alias("failing_share"), "distinct_agents",
                    F.coalesce(automated_share, F.lit(0.0)).alias("automated_share")))
