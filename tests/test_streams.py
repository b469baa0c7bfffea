"""Streams give the batch results however the input is split or restarted."""

from __future__ import annotations

import duckdb
from pyspark.sql import Window
from pyspark.sql import functions as F

from logtide import jobs
from logtide.operators import notifications, validate
from logtide.sources import tables
from logtide.streaming import ingest

from .helpers import assert_same_rows


def _split_landed(spark, folder, target, parts=3):
    """Write the landed table as several files in upload order, one stream batch each."""
    landed = tables.read_landed_files(spark, folder)
    ordered = landed.withColumn(
        "part", F.ntile(parts).over(Window.orderBy("modification_time", "path")))
    for i in range(1, parts + 1):
        ordered.where(F.col("part") == i).drop("part").coalesce(1) \
            .write.mode("overwrite").parquet(f"{target}/part={i}")
    return landed.schema


def _stream_of(spark, schema, target):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(target))


def test_file_ingest_split_and_restarted_equals_batch(spark, sf0001, tmp_path):
    schema = _split_landed(spark, sf0001, str(tmp_path / "landed"))
    root = str(tmp_path / "ingest")
    first = ingest.run_file_ingest(spark, _stream_of(spark, schema, str(tmp_path / "landed")),
                                   root).collect()
    again = ingest.run_file_ingest(spark, _stream_of(spark, schema, str(tmp_path / "landed")),
                                   root).collect()
    batches = {r.batch_id for r in spark.read.parquet(f"{root}/manifest").select("batch_id")
               .distinct().collect()}
    assert len(batches) == 3
    expected = jobs.validate_route_files(spark, sf0001).collect()
    assert_same_rows(first, expected)
    assert_same_rows(again, expected)


def test_event_validation_handles_each_listed_key_once(spark, sf0001, tmp_path):
    events = ingest.table_stream(spark, sf0001, tables.OBJECT_EVENTS)
    landed = tables.read_landed_files(spark, sf0001)
    got = ingest.run_event_validation(spark, events, lambda: landed, str(tmp_path / "ev")).collect()
    keys = duckdb.sql(
        f"SELECT DISTINCT url_decode(replace(object_key, '+', ' ')) FROM "
        f"'{sf0001}/object_events.parquet' WHERE event_name LIKE 'ObjectCreated%'").fetchall()
    announced = {validate.LANDING_ROOT + k for (k,) in keys if k.startswith("raw/")}
    expected = [r for r in validate.validate_route_files(landed).collect() if r.path in announced]
    assert_same_rows(got, expected)
    assert len({r.path for r in got}) == len(got)


def test_object_state_stream_equals_batch(spark, sf0001, tmp_path):
    events = ingest.table_stream(spark, sf0001, tables.OBJECT_EVENTS)
    streamed = ingest.run_object_state(spark, events, str(tmp_path / "state")).collect()
    batch = notifications.object_state(tables.read_object_events(spark, sf0001)).collect()
    assert_same_rows(streamed, batch)
