"""Merging files, restoring from the archive, new columns, restated metrics, and days that a merge opens up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from logtide.functions.file_checks import file_verdict
from logtide.operators import archive, metrics, normalize
from logtide.plans import lake, restore
from logtide.session import shared_dir
from logtide.sinks import compaction
from tests.helpers import normalized
from tests.landed import at, dirty_day, ndjson


def test_merging_reads_fragmented_partitions_alone_whatever_their_values(spark):
    path = f"{shared_dir(spark, 'test')}/logs"
    table = spark.createDataFrame([(k, None if k % 2 else "a: b/c", k % 3 or None) for k in range(60)], "n int, kind string, day int")
    table.repartition(4).write.partitionBy("kind", "day").parquet(path)
    # Text where the table has a number: reading this single file as declared would fail.
    single = spark.createDataFrame([("x", "single", 1)] * 3, "n string, kind string, day int").coalesce(1)
    single.write.mode("append").partitionBy("kind", "day").parquet(path)
    report = compaction.compact_table(spark, path, table.schema, ["kind", "day"]).collect()
    assert {(r.kind, r.day, r.records, r.files_before > 1, r.files_after) for r in report} == {
        ("single", 1, 3, False, 1), *((kind, day, 10, True, 1) for kind in (None, "a: b/c") for day in (None, 1, 2))}
    merged = spark.read.schema(table.schema).parquet(path).where("kind IS NULL OR kind != 'single'")
    assert normalized(merged.collect()) == normalized(table.collect())


@pytest.mark.parametrize("days", [["05"], ["05", "5"]])
def test_folders_that_a_merge_would_not_replace_are_left_alone(spark, days):
    path = f"{shared_dir(spark, 'test')}/logs"
    for day in days:
        rows = spark.range(40).select(F.col("id").alias("n"), F.lit(day).alias("day"))
        rows.repartition(3 - len(days)).write.mode("append").partitionBy("day").parquet(path)
    with pytest.raises(RuntimeError, match="wouldn't replace"):
        compaction.compact_table(spark, path, "n long, day int", ["day"])
    assert spark.read.parquet(path).count() == 40 * len(days)


def test_an_empty_table_has_nothing_to_merge(spark):
    assert compaction.compact_table(spark, shared_dir(spark, "test"), "n int, day int", ["day"]).collect() == []


def test_logs_come_back_from_the_archive_without_damaged_files(spark):
    files = dirty_day(spark)
    current = lake.current_file_bytes(files, lake.build_manifest(spark, files), columns=("file_name", "format", "content_sha256"))
    rows = archive.archive_rows(current, "run-7", "2024-12-01T00:00:00Z")
    other = archive.archive_rows(current, "run-8", "2024-12-02T00:00:00Z")
    damaged = rows.withColumn("content", F.when(F.col("file_name") == "errors.xml", F.lit(b"<errors/>")).otherwise(F.col("content")))
    expected = normalize.kept_logs(lake.landed_records(spark, files)).drop("log_id")
    for archived, wanted, n_damaged in ((rows, expected, 0), (damaged, expected.where("log_type = 'access'"), 1)):
        root = shared_dir(spark, "test")
        got = restore.restore_logs(spark, archived.unionByName(other), "run-7", f"{root}/logs", f"{root}/damaged")
        assert normalized(got.drop("log_id").collect()) == normalized(wanted.collect())
        assert got.select("log_id").distinct().count() == got.count()
        assert [r.damage for r in spark.read.parquet(f"{root}/damaged").collect()] == ["bad_checksum"] * n_damaged
    root = shared_dir(spark, "test")
    assert restore.restore_logs(spark, rows, "run-9", f"{root}/logs", f"{root}/damaged").count() == 0


def test_values_that_json_lacks_make_a_file_malformed():
    good = json.dumps({"timestamp": "2024-11-05T00:00:00Z"})
    for constant in ("NaN", "Infinity", "-Infinity"):
        assert file_verdict("ndjson", f'{{"a":{constant}}}\n{good}'.encode()) == (None, "malformed")
    assert file_verdict("ndjson", f'{good}\n{{"a":NaN}}'.encode()) == (dt.date(2024, 11, 5), None)


def test_drift_counts_whole_objects_only(spark):
    # The last two lines are damaged on purpose.
    lines = ['{"timestamp":"2024-11-05T00:00:00Z","x":1}', '{"x":1} oops', '{"x":1}{"x":2}']
    files = spark.createDataFrame([("a", "ndjson", dt.date(2024, 11, 5), "\n".join(lines).encode())],
                                  "path string, format string, event_date date, content binary")
    assert {r.field: r.records for r in normalize.schema_drift(files).collect()} == {
        "x": 1, "ip": 1, "user_agent": 1, "status": 1, "request_type": 1}
