"""Error windows and client sessions against plain-Python counts.

The rows are made up for the tests: they sit on window and gap boundaries,
tie on time, lack an IP or a time, fall before 1970, and cross midnight.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from logtide.operators import timeline
from logtide.streaming import ingest

from .helpers import assert_same_rows

UTC = dt.timezone.utc
SCHEMA = ("log_id string, event_timestamp timestamp, ip_address string, "
          "log_type string, app_name string")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


GAP = dt.timedelta(minutes=30)
T0 = ts("2024-11-29T23:40:00")
ROWS = [
    # One IP: exactly one gap apart stays in one session, across midnight.
    ("a1", T0, "10.0.0.1", "access", "web"),
    ("a2", T0 + GAP, "10.0.0.1", "access", "web"),
    # A microsecond more than the gap opens a new session.
    ("a3", T0 + 2 * GAP + dt.timedelta(microseconds=1), "10.0.0.1", "access", "web"),
    ("a4", T0 + 2 * GAP + dt.timedelta(microseconds=1), "10.0.0.1", "access", "api"),
    ("a5", T0 + dt.timedelta(hours=5), "10.0.0.1", "access", "web"),
    # Repeated rows and an IP that differs only by a space.
    ("b1", ts("2024-11-29T08:00:00"), "10.0.0.2", "access", "web"),
    ("b1", ts("2024-11-29T08:00:00"), "10.0.0.2", "access", "web"),
    ("b2", ts("2024-11-29T08:00:00"), " 10.0.0.2", "access", "web"),
    # Before 1970, on both sides of a slot edge.
    ("c1", ts("1969-12-31T23:59:59"), "10.0.0.3", "access", "web"),
    ("c2", ts("1970-01-01T00:29:58"), "10.0.0.3", "access", "web"),
    ("c3", ts("1970-01-01T01:00:00"), "10.0.0.3", "access", "web"),
    # Not placed or not attributed; errors are not requests.
    ("d1", None, "10.0.0.1", "access", "web"),
    ("d2", ts("2024-11-29T09:00:00"), None, "access", "web"),
    ("e1", ts("2024-11-29T09:00:00"), "10.0.0.1", "error", "auth"),
    ("e2", ts("2024-11-29T09:04:59.999999"), "10.0.0.9", "error", "auth"),
    ("e3", ts("2024-11-29T09:05:00"), None, "error", "auth"),
    ("e4", ts("2024-11-29T09:05:00"), None, "error", "billing"),
    ("e5", None, None, "error", "auth"),
    ("e6", ts("1969-12-31T23:57:00"), None, "error", "auth"),
]


def brute_sessions(rows, gap=GAP):
    times = defaultdict(list)
    for _, t, ip, kind, _ in rows:
        if kind == "access" and ip is not None and t is not None:
            times[ip].append(t)
    out = []
    for ip, ts_ in times.items():
        ts_.sort()
        sessions = [[ts_[0]]]
        for t in ts_[1:]:
            if t - sessions[-1][-1] > gap:
                sessions.append([t])
            else:
                sessions[-1].append(t)
        for n, s in enumerate(sessions, start=1):
            out.append((ip, n, s[0], s[-1], (s[-1] - s[0]).total_seconds(), len(s)))
    return out


def brute_bursts(rows, minutes=5):
    width = minutes * 60
    counts = defaultdict(int)
    for _, t, _, kind, app in rows:
        if kind == "error" and t is not None:
            start = int(t.timestamp()) // width * width
            counts[(app, start)] += 1
    return [(app, dt.datetime.fromtimestamp(s, UTC), dt.datetime.fromtimestamp(s + width, UTC), n)
            for (app, s), n in counts.items()]


def test_ip_sessions_equal_brute_force(spark):
    logs = spark.createDataFrame(ROWS, SCHEMA)
    actual = timeline.ip_sessions(logs).collect()
    assert_same_rows(actual, brute_sessions(ROWS))
    first_ip = sorted((r.session_number, r.requests) for r in actual if r.ip_address == "10.0.0.1")
    assert first_ip == [(1, 2), (2, 2), (3, 1)]


def test_ip_sessions_other_gap(spark):
    logs = spark.createDataFrame(ROWS, SCHEMA)
    actual = timeline.ip_sessions(logs, gap_minutes=7).collect()
    assert_same_rows(actual, brute_sessions(ROWS, dt.timedelta(minutes=7)))


def brute_session_features(rows, gap=GAP):
    by_day = defaultdict(list)
    for ip, _, start, _, seconds, n in brute_sessions(rows, gap):
        by_day[(ip, start.date())].append((seconds, n))
    out = []
    for (ip, day), sessions in by_day.items():
        lengths = sorted(s for s, _ in sessions)
        mid = len(lengths) // 2
        median = lengths[mid] if len(lengths) % 2 else (lengths[mid - 1] + lengths[mid]) / 2
        requests = sum(n for _, n in sessions)
        out.append((ip, day, len(sessions), requests, median, lengths[-1],
                    requests / len(sessions)))
    return out


def test_ip_session_features_equal_brute_force(spark):
    logs = spark.createDataFrame(ROWS, SCHEMA)
    actual = timeline.ip_session_features(logs).collect()
    assert_same_rows(actual, brute_session_features(ROWS))
    # The session that crosses midnight counts on the day it started.
    first_ip = sorted((r.session_day, r.sessions, r.requests)
                      for r in actual if r.ip_address == "10.0.0.1")
    assert first_ip == [(dt.date(2024, 11, 29), 1, 2), (dt.date(2024, 11, 30), 2, 3)]
    pre_epoch = [r.session_day for r in actual if r.ip_address == "10.0.0.3"]
    assert sorted(pre_epoch) == [dt.date(1969, 12, 31), dt.date(1970, 1, 1)]


def test_ip_session_features_other_gap(spark):
    logs = spark.createDataFrame(ROWS, SCHEMA)
    actual = timeline.ip_session_features(logs, gap_minutes=7).collect()
    assert_same_rows(actual, brute_session_features(ROWS, dt.timedelta(minutes=7)))


def test_ip_sessions_order_rows_of_slots_only(spark, sf001):
    from logtide.sources.tables import read_processed_logs
    plan = timeline.ip_sessions(read_processed_logs(spark, sf001))._jdf.queryExecution() \
        .executedPlan().toString()
    # One shuffle on (IP, slot) after a partial aggregate, one on IP for the
    # ordered pass over slot rows; the session grouping reuses the latter.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_count" in plan



def test_session_features_reuse_the_ip_partitioning(spark, sf001):
    from logtide.sources.tables import read_processed_logs
    plan = timeline.ip_session_features(read_processed_logs(spark, sf001))._jdf \
        .queryExecution().executedPlan().toString()
    # Grouping by (IP, day) is satisfied by the hash partitioning on IP.
    assert plan.count("Exchange hashpartitioning") == 2


def test_error_bursts_equal_brute_force(spark):
    logs = spark.createDataFrame(ROWS, SCHEMA)
    assert_same_rows(timeline.error_burst_windows(logs).collect(), brute_bursts(ROWS))
    assert_same_rows(timeline.error_burst_windows(logs, minutes=15).collect(),
                     brute_bursts(ROWS, 15))
    busy = timeline.error_burst_windows(logs, min_errors=2).collect()
    assert [(r.app_name, r.errors) for r in busy] == [("auth", 2)]


def _write_file(folder, name, rows):
    table = pa.table({
        "log_id": [r[0] for r in rows],
        "event_timestamp": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
        "ip_address": [r[2] for r in rows],
        "log_type": [r[3] for r in rows],
        "app_name": [r[4] for r in rows],
    })
    pq.write_table(table, str(folder / name))


def test_error_burst_stream_equals_batch_however_late_rows_come(spark, tmp_path):
    src = tmp_path / "logs"
    src.mkdir()
    base = ts("2024-11-29T10:00:00")
    files = [
        [(f"x{i}", base + dt.timedelta(minutes=i), None, "error", "auth" if i % 3 else "billing")
         for i in range(part * 20, part * 20 + 20)]
        for part in range(3)
    ]
    for n, rows in enumerate(files):
        _write_file(src, f"part-{n}.parquet", rows)
    schema = spark.createDataFrame([], SCHEMA).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(src))
    root = str(tmp_path / "run1")
    got = ingest.run_error_bursts(spark, stream, root).collect()
    every = [r for rows in files for r in rows]
    assert_same_rows(got, brute_bursts(every))
    assert len(spark.read.parquet(f"{root}/bursts").select("batch_id").distinct().collect()) >= 3

    # A later file, read after a restart, with rows of windows counted before,
    # one of them a day old.
    late = [("y1", base + dt.timedelta(minutes=59, seconds=30), None, "error", "auth"),
            ("y2", base - dt.timedelta(days=1), None, "error", "auth")]
    _write_file(src, "part-3.parquet", late)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(src))
    got = ingest.run_error_bursts(spark, stream, root).collect()
    assert_same_rows(got, brute_bursts(every + late))
