"""Landed files to logs, rejects, run summary and gold, in both quality modes."""

from __future__ import annotations

import datetime as dt

import pytest

from logtide.operators import normalize, validate
from logtide.plans import lake

from .landed import at, dirty_day, landed, ndjson


def test_dirty_day_row_values(spark):
    records = lake.landed_records(spark, dirty_day(spark))
    rows = {(r.raw_format, r.ip_address, r.status_code): r
            for r in normalize.kept_logs(records).collect()}
    offset = rows[("ndjson", "10.0.0.2", 503)]
    assert offset.event_timestamp.astimezone(dt.timezone.utc) == \
        dt.datetime(2024, 11, 30, 4, 30, tzinfo=dt.timezone.utc)
    assert (offset.year, offset.month, offset.day) == (2024, 11, 29)
    junk = rows[("ndjson", "10.0.0.3", None)]
    assert junk.event_timestamp is None and junk.request_type is None
    corrupt = rows[("ndjson", None, None)]
    assert corrupt.device is None and corrupt.app_name == "web_app_1"
    padded = rows[("xml", "10.0.0.9", 500)]
    assert padded.app_name == "auth" and padded.request_type == "ERROR"
    assert rows[("xml", "", 502)].app_name == "billing"
    reasons = sorted(r.reason for r in normalize.rejected_rows(records).collect())
    assert reasons == ["bad_status", "bad_timestamp", "bad_timestamp"]


def test_strict_reasons_follow_rule_order(spark):
    records = lake.landed_records(spark, dirty_day(spark), strict=True)
    reasons = sorted(r.reason for r in normalize.rejected_rows(records).collect())
    assert reasons == ["bad_status", "bad_timestamp", "bad_timestamp", "bad_timestamp",
                       "corrupt_record", "missing_ip", "missing_ip"]


def test_log_ids_are_unique_and_repeatable(spark):
    first = sorted(r.log_id for r in normalize.kept_logs(
        lake.landed_records(spark, dirty_day(spark))).collect())
    second = sorted(r.log_id for r in normalize.kept_logs(
        lake.landed_records(spark, dirty_day(spark))).collect())
    assert first == second and len(set(first)) == len(first)


def _web(n: int, day: int = 29) -> bytes:
    # Made-up access records for the test.
    return ndjson([{"timestamp": f"2024-11-{day:02d}T10:{i % 60:02d}:00Z", "ip": f"10.1.0.{i}",
                    "user_agent": "desktop", "status": 200, "request_type": "GET"}
                   for i in range(n)])


def test_correction_replaces_earlier_file(spark):
    files = landed(spark, [("raw/web/a.ndjson", _web(50), at(1)),
                           ("raw/web/resend/a.ndjson", _web(70), at(5))])
    manifest = lake.build_manifest(spark, files)
    statuses = {r.path.rsplit("raw/", 1)[1]: (r.status, r.superseded_by)
                for r in manifest.collect()}
    assert statuses["web/a.ndjson"][0] == "superseded"
    assert statuses["web/resend/a.ndjson"] == ("validated", None)
    logs = normalize.kept_logs(lake.landed_records(spark, files, manifest=manifest))
    assert logs.count() == 70


def test_same_bytes_count_once(spark):
    data = _web(10)
    files = landed(spark, [("raw/web/b.ndjson", data, at(1)),
                           ("raw/web/b-retry1.ndjson", data, at(2))])
    manifest = lake.build_manifest(spark, files).collect()
    by_name = {r.file_name: r for r in manifest}
    assert by_name["b.ndjson"].status == "validated"
    assert by_name["b-retry1.ndjson"].status == "duplicate"
    assert by_name["b-retry1.ndjson"].kept_path.endswith("raw/web/b.ndjson")


def test_routing_ignores_other_prefixes_and_names_destinations(spark):
    files = landed(spark, [("tmp/x.ndjson", _web(1), at(1)),
                           ("raw/web/_hidden.ndjson", _web(1, 5), at(1)),
                           ("raw/web/a.XML", b"<r/>", at(1)),
                           ("raw/web/empty.ndjson", b"", at(1))])
    rows = {r.file_name: r for r in validate.validate_route_files(files).collect()}
    assert set(rows) == {"_hidden.ndjson", "a.XML", "empty.ndjson"}
    assert rows["_hidden.ndjson"].dest_key == \
        "validated/ndjson/year=2024/month=11/day=05/_hidden.ndjson"
    assert (rows["a.XML"].status, rows["a.XML"].reason, rows["a.XML"].dest_key) == \
        ("rejected", "unsupported_type", "rejected/a.XML")
    assert rows["empty.ndjson"].reason == "no_timestamp"


def _gold(spark, layout):
    return {r.activity_date: r for r in spark.read.parquet(layout.daily_activity).collect()}
