"""Late-arriving files per event day, against a direct computation."""

from __future__ import annotations

import datetime as dt

from logtide.operators import runs
from logtide.plans import lake

from .landed import DIRTY_API, DIRTY_WEB, DIRTY_XML, landed, ndjson

UTC = dt.timezone.utc

NEXT_DAY = ndjson([{"timestamp": "2024-11-30T08:00:00Z", "ip": "10.0.0.5",
                    "user_agent": "desktop", "status": 200, "request_type": "GET"}])

# Made-up uploads: (key, bytes, upload time, counts as a current file).
UPLOADS = [
    ("raw/web_2024-11-29.ndjson", DIRTY_WEB, dt.datetime(2024, 11, 29, 23, 0, tzinfo=UTC), True),
    ("raw/api_2024-11-29.json.gz", DIRTY_API, dt.datetime(2024, 11, 30, 2, 30, tzinfo=UTC), True),
    ("raw/errors_2024-11-29.xml", DIRTY_XML, dt.datetime(2024, 12, 1, 0, 0, tzinfo=UTC), True),
    # Same bytes as the first file, uploaded later: a duplicate, not counted.
    ("raw/web_2024-11-29-retry.ndjson", DIRTY_WEB, dt.datetime(2024, 12, 2, 0, 0, tzinfo=UTC),
     False),
    ("raw/web_2024-11-30.ndjson", NEXT_DAY, dt.datetime(2024, 11, 30, 12, 0, tzinfo=UTC), True),
]

EVENT_DAYS = {"raw/web_2024-11-29.ndjson": dt.date(2024, 11, 29),
              "raw/api_2024-11-29.json.gz": dt.date(2024, 11, 29),
              "raw/errors_2024-11-29.xml": dt.date(2024, 11, 29),
              "raw/web_2024-11-30.ndjson": dt.date(2024, 11, 30)}


def _expected():
    per_day = {}
    for key, _, when, current in UPLOADS:
        if not current:
            continue
        day = EVENT_DAYS[key]
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), UTC)
        hours = (when - end).total_seconds() / 3600
        files, late, worst = per_day.get(day, (0, 0, None))
        if hours >= 0:
            late, worst = late + 1, hours if worst is None else max(worst, hours)
        per_day[day] = (files + 1, late, worst)
    return sorted((day, *v) for day, v in per_day.items())


def test_late_file_lag_counts_current_files_only(spark):
    files = landed(spark, [(k, data, when) for k, data, when, _ in UPLOADS])
    manifest = lake.build_manifest(spark, files)
    want = _expected()
    assert want == [(dt.date(2024, 11, 29), 3, 2, 24.0), (dt.date(2024, 11, 30), 1, 0, None)]
    for zone in ("UTC", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = sorted(tuple(r) for r in runs.late_file_lag(manifest).collect())
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == want, zone
