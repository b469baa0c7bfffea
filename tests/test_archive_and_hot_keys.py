"""Archive appends, upload-time ranges and keys that many files share."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from logtide import jobs
from logtide.operators import metrics, validate
from logtide.plans import lake

from .landed import at, landed, ndjson


def _web(day: int, ip: str) -> bytes:
    return ndjson([{"timestamp": f"2024-11-{day}T10:00:00Z", "ip": ip, "status": 200}])


def test_archive_is_appended_once_a_run(spark, tmp_path):
    files = {"raw/a.ndjson": _web(28, "10.0.0.1"), "raw/b.ndjson": _web(29, "10.0.0.2"), "raw/bad.xml": b"<e>"}
    landed(spark, [(k, v, at(n)) for n, (k, v) in enumerate(files.items())]).write.parquet(
        str(tmp_path / "landed_files.parquet"))
    archive = str(tmp_path / "archive")

    def run(run_id: str) -> list:
        table = jobs.archive_lineage(spark, str(tmp_path), run_id, "2024-12-01T02:03:04Z", archive)
        return sorted((r.archive_name, r.content_sha256, bytes(r.content)) for r in table.collect())

    def rows(run_id: str) -> list:
        return [(f"{k.removeprefix('raw/')}_20241201020304_{run_id}", hashlib.sha256(v).hexdigest(), v)
                for k, v in files.items() if k != "raw/bad.xml"]

    assert run("r1") == rows("r1")
    assert run("r1") == rows("r1")
    assert run("r2") == sorted(rows("r1") + rows("r2"))


def test_scan_is_limited_to_upload_times_of_the_day(spark, tmp_path):
    path = str(tmp_path / "landed")
    landed(spark, [("raw/a.ndjson", _web(28, "10.0.0.1"), at(1, day=28)),
                   ("raw/b.ndjson", _web(29, "10.0.0.2"), at(1, day=29)),
                   ("raw/late.ndjson", _web(28, "10.0.0.3"), at(5, day=28))]).write.parquet(path)
    table = spark.read.parquet(path)
    manifest = lake.build_manifest(spark, table)
    day = spark.sql("select date'2024-11-28' as date")
    found = lake.current_file_bytes(table, manifest, day)
    assert sorted(r.path.rsplit("/", 1)[1] for r in found.collect()) == ["a.ndjson", "late.ndjson"]
    pushed = re.findall(r"PushedFilters: \[.*", found._jdf.queryExecution().toString())
    assert any("GreaterThanOrEqual(modification_time,2024-11-28" in filters for filters in pushed), pushed


def test_shared_keys_are_spread_and_resolved(spark):
    """One destination holds 300 versions, one content 300 copies; both rules agree with plain Python."""
    rows = [(f"p{k:04}", "same" if k < 300 else f"d{k}", "copy" if 300 <= k < 600 else f"c{k}", at(k % 24, k % 60))
            for k in range(700)]
    files = (spark.createDataFrame(rows, "path string, dest_key string, content_sha256 string, modification_time timestamp")
             .withColumn("status", F.lit(validate.VALIDATED)))
    newest = max(rows[:300], key=lambda r: (r[3], r[0]))[0]
    corrected = {r.path: r.superseded_by for r in validate.apply_corrections(files).collect()}
    assert corrected == {r[0]: newest if r[1] == "same" and r[0] != newest else None for r in rows}
    earliest = min(rows[300:600], key=lambda r: (r[3], r[0]))[0]
    kept = {r.path: r.kept_path for r in validate.resolve_duplicate_files(files).collect()}
    assert kept == {r[0]: earliest if r[2] == "copy" else r[0] for r in rows}


def test_gold_has_every_day_between_the_first_and_the_last(spark):
    logs = spark.createDataFrame(
        [(2024, 2, 27, "access", "10.0.0.1", "mobile", "GET"), (2024, 3, 1, "error", None, None, "ERROR")],
        "year int, month int, day int, log_type string, ip_address string, device string, request_type string")
    rows = {r.activity_date: (r.total_requests, r.total_errors, r.requests_by_device)
            for r in metrics.daily_activity(logs).collect()}
    assert rows == {"2024-02-27": (1, 0, {"mobile": 1}), "2024-02-28": (0, 0, {}), "2024-02-29": (0, 0, {}),
                    "2024-03-01": (0, 1, {})}
    assert metrics.daily_activity(logs.limit(0)).count() == 0
