"""Storage notifications: object state and reconciliation with the listing.

Notifications arrive at least once and out of order.  Per key, the event
with the largest sequencer decides; sequencers are hexadecimal numbers of
any length, compared by digit count and then digit by digit, so no
conversion can overflow.  Redeliveries are identical rows and never change
a maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.columns import landing_key, url_decode_key
from logtide.operators.validate import LANDING_ROOT, RAW_PREFIX

CREATED_PREFIX = "ObjectCreated"


def sequencer_order(seq: Column) -> Column:
    """A sort key that orders hexadecimal sequencers numerically."""
    digits = F.regexp_replace(F.upper(seq), "^0+", "")
    return F.struct(F.length(digits).alias("n"), digits.alias("hex"))


def decoded_events(events: DataFrame) -> DataFrame:
    """Events with ``key`` URL-decoded ('+' as a space, %XX as UTF-8)."""
    return events.withColumn("key", url_decode_key(F.col("object_key")))


def object_state(events: DataFrame) -> DataFrame:
    """Current state per key from the deciding (latest-sequencer) event."""
    order = F.struct(sequencer_order(F.col("sequencer")).alias("s"),
                     F.col("event_name"), F.col("notification_id"))
    latest = (decoded_events(events).groupBy("key").agg(
        F.max_by(F.struct("event_name", "event_time", "object_size", "etag"), order).alias("e")))
    present = F.col("e.event_name").startswith(CREATED_PREFIX)
    return latest.select(
        F.col("key").alias("object_key"), present.alias("present"),
        F.col("e.event_time").alias("event_time"),
        F.when(present, F.col("e.object_size")).alias("object_size"),
        F.when(present, F.col("e.etag")).alias("etag"))


def stuck_raw_files(landed: DataFrame, events: DataFrame,
                    landing_root: str = LANDING_ROOT) -> DataFrame:
    """Raw keys listed without a creation notice, and announced keys not listed."""
    listed = (landed.select(landing_key(F.col("path"), landing_root).alias("key"))
              .where(F.col("key").startswith(RAW_PREFIX)))
    raw_events = decoded_events(events).where(F.col("key").startswith(RAW_PREFIX))
    created = (raw_events.where(F.col("event_name").startswith(CREATED_PREFIX))
               .select("key").distinct())
    no_notice = (listed.join(created, "key", "left_anti")
                 .select(F.col("key").alias("object_key"), F.lit("no_notification").alias("issue")))
    state = object_state(raw_events.drop("key"))
    not_listed = (state.where(F.col("present"))
                  .join(listed.withColumnRenamed("key", "object_key"), "object_key", "left_anti")
                  .select("object_key", F.lit("not_listed").alias("issue")))
    return no_notice.unionByName(not_listed)


# The same reconciliation in DuckDB SQL over the two tables, used to check
# the job: sequencers compare by digit count, then digits, after leading
# zeros are dropped.
STUCK_RAW_FILES_SQL = """
WITH listed AS (
  SELECT DISTINCT substr(path, length('file:/lake/landing/') + 1) AS k FROM landed_files
  WHERE starts_with(path, 'file:/lake/landing/raw/')
),
raw_events AS (
  SELECT DISTINCT url_decode(replace(object_key, '+', ' ')) AS k, event_name, sequencer,
         notification_id
  FROM object_events
  WHERE starts_with(url_decode(replace(object_key, '+', ' ')), 'raw/')
),
latest AS (
  SELECT k, arg_max(event_name, (length(ltrim(upper(sequencer), '0')),
                                 ltrim(upper(sequencer), '0'), event_name,
                                 notification_id)) AS last_event
  FROM raw_events GROUP BY k
)
SELECT k AS object_key, 'no_notification' AS issue FROM listed
WHERE k NOT IN (SELECT k FROM raw_events WHERE starts_with(event_name, 'ObjectCreated'))
UNION ALL
SELECT k AS object_key, 'not_listed' AS issue FROM latest
WHERE starts_with(last_event, 'ObjectCreated') AND k NOT IN (SELECT k FROM listed)
"""


# Current object state in DuckDB SQL, used to check the stream's result.
OBJECT_STATE_SQL = """
WITH events AS (
  SELECT DISTINCT url_decode(replace(object_key, '+', ' ')) AS k, event_name, event_time,
         object_size, etag, sequencer, notification_id
  FROM object_events
),
latest AS (
  SELECT k, arg_max((event_name, event_time, object_size, etag),
                    (length(ltrim(upper(sequencer), '0')), ltrim(upper(sequencer), '0'),
                     event_name, notification_id)) AS e
  FROM events GROUP BY k
)
SELECT k AS object_key, starts_with(e[1], 'ObjectCreated') AS present,
       e[2] AS event_time,
       CASE WHEN starts_with(e[1], 'ObjectCreated') THEN CAST(e[3] AS BIGINT) END AS object_size,
       CASE WHEN starts_with(e[1], 'ObjectCreated') THEN e[4] END AS etag
FROM latest
"""
