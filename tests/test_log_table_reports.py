"""Reports over the log table match their reference SQL, run by DuckDB.

Each report runs over the sample log tables and over the odd-rows copy
(NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from logtide.operators import metrics, reports
from logtide.sources.tables import read_processed_logs

from .conftest import duck_for
from .helpers import assert_same_rows

DAY = "2024-11-29"
RANGE = ("2024-11-01", "2024-11-30")

ORDERED = {"request_trend", "daily_error_rate", "requests_per_app"}


def test_latest_errors_order(spark, sf001):
    rows = reports.latest_errors(read_processed_logs(spark, sf001), DAY, 50).collect()
    expected = duck_for(sf001).sql(reports.LATEST_ERRORS_SQL).fetchall()
    assert_same_rows(rows, expected, ordered=True)
    assert len(rows) <= 50


def test_gold_long_forms_equal_map_entries(spark, sf001):
    logs = read_processed_logs(spark, sf001)
    gold = metrics.daily_activity(logs).collect()
    from_maps = sorted((g.activity_date, k, v) for g in gold
                       for k, v in g.requests_by_device.items())
    long_rows = sorted((r.activity_date.isoformat(), r.device, r.requests)
                       for r in metrics.device_requests_long(logs).collect())
    assert from_maps == long_rows


def test_gold_fills_empty_days_with_zeros(spark):
    logs = spark.createDataFrame(
        [("a", "1.1.1.1", "desk", "GET", "access", 2024, 11, 1),
         ("b", None, None, "ERROR", "error", 2024, 11, 4),
         ("c", "", "desk ", "get", "access", 2024, 11, 4)],
        "log_id string, ip_address string, device string, request_type string, "
        "log_type string, year int, month int, day int")
    rows = {r.activity_date: r for r in metrics.daily_activity(logs).collect()}
    assert sorted(rows) == ["2024-11-01", "2024-11-02", "2024-11-03", "2024-11-04"]
    empty = rows["2024-11-02"]
    assert (empty.total_requests, empty.total_errors, empty.unique_ips) == (0, 0, 0)
    assert empty.requests_by_device == {} and empty.requests_by_type == {}
    last = rows["2024-11-04"]
    assert (last.total_requests, last.total_errors, last.unique_ips) == (1, 1, 1)
    assert last.requests_by_device == {"desk ": 1}
    assert last.requests_by_type == {"ERROR": 1, "get": 1}


def test_gold_scans_logs_once(spark, sf001):
    plan = metrics.daily_activity(read_processed_logs(spark, sf001))._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_single_day_report_pushes_filters(spark, sf001):
    df = reports.records_by_log_type(read_processed_logs(spark, sf001), DAY)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(year)" in plan
    assert "EqualTo(year,2024)" in plan and "EqualTo(month,11)" in plan
