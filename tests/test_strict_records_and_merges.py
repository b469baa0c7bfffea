"""Strict record parsing, streams that see late files, empty lakes, and day replacement."""

from __future__ import annotations

import datetime as dt
import gzip

from pyspark.sql import functions as F
from logtide.functions.columns import parse_error_time, parse_event_time, url_decode_key
from logtide.operators import normalize
from logtide.sources.tables import read_landed_files

GOOD = '{"timestamp":"2024-11-05T00:00:00Z","ip":"10.0.0.1","user_agent":"a","status":200,"request_type":"GET"}'


def landed(spark, files):
    rows = [(f"file:/lake/landing/raw/{name}", dt.datetime(2024, 11, 6), len(data), data) for name, data in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def save(df, folder, name):
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_only_whole_json_objects_are_records(spark):
    # Lines damaged on purpose: none of them is one JSON object.
    bad = ["{'ip':'10.0.0.9'}", GOOD + " oops", GOOD + GOOD, GOOD + "," + GOOD, GOOD + "]", "[" + GOOD + "]", '"x"', "5"]
    array = f'[{GOOD}, "{{\\"ip\\":\\"10.0.0.9\\"}}"]'
    files = landed(spark, {"a.ndjson": "\n".join([GOOD, *bad]).encode(), "b.json.gz": gzip.compress(array.encode())})
    current = files.select("path", F.when(F.col("path").endswith("gz"), "json_gzip").otherwise("ndjson").alias("format"),
                           F.lit(dt.date(2024, 11, 5)).alias("event_date"), "content")
    logs = normalize.normalized_records(current).collect()
    assert len(logs) == 3 + len(bad)
    assert [r.ip_address for r in logs if r.ip_address] == ["10.0.0.1", "10.0.0.1"]
    strict = normalize.normalized_records(current, strict=True).where("reason is not null").collect()
    assert {r.reason for r in strict} == {"corrupt_record"} and len(strict) == 1 + len(bad)


def test_a_filter_does_not_parse_records_again(spark):
    files = landed(spark, {"a.ndjson": GOOD.encode()}).select(
        "path", F.lit("ndjson").alias("format"), F.lit(dt.date(2024, 11, 5)).alias("event_date"), "content")
    records = normalize.normalized_records(files, strict=True)
    for rows in (normalize.kept_logs(records), normalize.rejected_rows(records), normalize.schema_drift(files)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(ArrayType(StructType(") == 1


def test_times_and_keys_are_read_to_their_end(spark):
    row = spark.createDataFrame([("2024-11-05T00:00:00Z\n", "a%2Fb%zz+c%")], "t string, k string").select(
        parse_event_time(F.col("t")), parse_error_time(F.col("t")), url_decode_key(F.col("k"))).first()
    assert tuple(row) == (None, None, "a/b%zz c%")
