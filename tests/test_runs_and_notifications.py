"""Run requests and storage notifications."""

from __future__ import annotations

import datetime as dt

from logtide.operators import notifications, runs

UTC = dt.timezone.utc


def _t(h: int, day: int = 1) -> dt.datetime:
    return dt.datetime(2024, 12, day, h, tzinfo=UTC)


REQUEST_SCHEMA = ("request_id bigint, requested_at timestamp, process_date string, "
                  "trigger_kind string, requested_by string, status string, "
                  "failed_stage string, finished_at timestamp")


def test_resolve_run_dates(spark):
    texts = ["2024-11-05", "2024-11-5", "2024/11/05", " 2024-11-05", "", "2024-02-30",
             "yesterday", "2024-02-29", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)],
                               "request_id bigint, process_date string")
    got = {r.request_id: (r.process_date, r.reason) for r in runs.resolve_run_dates(df).collect()}
    assert got[0] == (dt.date(2024, 11, 5), None)
    assert got[7] == (dt.date(2024, 2, 29), None)
    for i in (1, 2, 3, 4, 5, 6, 8):
        assert got[i] == (None, "bad_date")


def test_day_run_status(spark):
    rows = [(1, _t(1), "2024-11-30", "schedule", "scheduler", "FAILED", "normalize", _t(2)),
            (2, _t(3), "2024-11-30", "manual", "ops-oncall", "SUCCEEDED", None, _t(4)),
            (3, _t(3), "2024-11-30", "manual", "ops-oncall", "RUNNING", None, None),
            (4, _t(5), "2024-11-5", "manual", "ops-oncall", "SUCCEEDED", None, _t(6))]
    df = spark.createDataFrame(rows, REQUEST_SCHEMA)
    got = runs.day_run_status(df).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.process_date, r.attempts, r.last_status, r.ever_succeeded) == \
        (dt.date(2024, 11, 30), 3, "RUNNING", True)
    assert r.last_success_at == _t(4).astimezone().replace(tzinfo=None) or \
        r.last_success_at.astimezone(UTC) == _t(4)


def test_stale_days(spark):
    manifest = spark.createDataFrame(
        [("a", "validated", dt.date(2024, 11, 30), _t(1)),
         ("b", "validated", dt.date(2024, 11, 30), _t(9)),
         ("c", "validated", dt.date(2024, 11, 29), _t(1)),
         ("d", "superseded", dt.date(2024, 11, 28), _t(9)),
         ("e", "validated", dt.date(2024, 11, 27), _t(1))],
        "path string, status string, event_date date, modification_time timestamp")
    requests = spark.createDataFrame(
        [(1, _t(1), "2024-11-30", "manual", "x", "SUCCEEDED", None, _t(5)),
         (2, _t(1), "2024-11-29", "manual", "x", "SUCCEEDED", None, _t(5)),
         (3, _t(1), "2024-11-27", "manual", "x", "FAILED", "aggregate", _t(5))], REQUEST_SCHEMA)
    got = {r.process_date: r.files_after_run
           for r in runs.stale_days_for_rerun(manifest, requests).collect()}
    assert got == {dt.date(2024, 11, 30): 1, dt.date(2024, 11, 27): 1}


EVENT_SCHEMA = ("notification_id string, event_time timestamp, event_name string, "
                "bucket_name string, object_key string, object_size bigint, etag string, "
                "sequencer string")


def test_object_state_orders_sequencers_numerically(spark):
    # Made-up notifications: a redelivery, out-of-order arrival, and a
    # sequencer that is longer (larger) although it sorts lower as text.
    rows = [("n1", _t(1), "ObjectCreated:Put", "b", "raw/a+b%C3%A9.ndjson", 10, "e1", "0F"),
            ("n2", _t(2), "ObjectRemoved:Delete", "b", "raw/a+b%C3%A9.ndjson", None, None, "1A"),
            ("n2", _t(2), "ObjectRemoved:Delete", "b", "raw/a+b%C3%A9.ndjson", None, None, "1A"),
            ("n3", _t(3), "ObjectCreated:Put", "b", "raw/c.xml", 5, "e3", "100"),
            ("n4", _t(1), "ObjectRemoved:Delete", "b", "raw/c.xml", None, None, "FF")]
    got = {r.object_key: r for r in notifications.object_state(
        spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    assert set(got) == {"raw/a bé.ndjson", "raw/c.xml"}
    assert got["raw/a bé.ndjson"].present is False
    assert got["raw/a bé.ndjson"].object_size is None
    assert got["raw/c.xml"].present is True and got["raw/c.xml"].object_size == 5


def test_stuck_raw_files(spark):
    landed = spark.createDataFrame(
        [("file:/lake/landing/raw/x y.ndjson",), ("file:/lake/landing/raw/quiet.xml",),
         ("file:/lake/landing/tmp/other.ndjson",)], "path string")
    rows = [("n1", _t(1), "ObjectCreated:Put", "b", "raw/x+y.ndjson", 1, "e", "01"),
            ("n2", _t(1), "ObjectCreated:Put", "b", "raw/gone.ndjson", 1, "e", "01"),
            ("n3", _t(1), "ObjectCreated:Put", "b", "raw/removed.ndjson", 1, "e", "01"),
            ("n4", _t(2), "ObjectRemoved:Delete", "b", "raw/removed.ndjson", None, None, "02")]
    got = sorted(tuple(r) for r in notifications.stuck_raw_files(
        landed, spark.createDataFrame(rows, EVENT_SCHEMA)).collect())
    assert got == [("raw/gone.ndjson", "not_listed"), ("raw/quiet.xml", "no_notification")]


def test_stuck_raw_files_matches_sql(spark, sf001, odd, data_root):
    from logtide import jobs

    from .conftest import duck_for
    from .helpers import assert_same_rows

    for folder in (sf001, odd, str(data_root / "sf0.1")):
        want = duck_for(folder).sql(notifications.STUCK_RAW_FILES_SQL).fetchall()
        assert_same_rows(jobs.stuck_raw_files(spark, folder).collect(), want)


def test_run_request_queries_match_sql(spark, sf001, odd, data_root):
    from logtide import jobs

    from .conftest import duck_for
    from .helpers import assert_same_rows

    for folder in (sf001, odd, str(data_root / "sf0.1")):
        duck = duck_for(folder)
        assert_same_rows(jobs.resolve_run_dates(spark, folder).collect(),
                         duck.sql(runs.RESOLVE_RUN_DATES_SQL).fetchall())
        assert_same_rows(jobs.day_run_status(spark, folder).collect(),
                         duck.sql(runs.DAY_RUN_STATUS_SQL).fetchall())


def test_object_state_stream_matches_sql(spark, sf001, odd):
    from logtide import jobs

    from .conftest import duck_for
    from .helpers import assert_same_rows

    for folder in (sf001, odd):
        want = duck_for(folder).sql(notifications.OBJECT_STATE_SQL).fetchall()
        assert_same_rows(jobs.object_state_stream(spark, folder).collect(), want)
