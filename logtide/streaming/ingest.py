"""Structured Streaming versions of ingest, normalization and metrics.

Files and notifications arrive continuously.  Every job here is a
``foreachBatch`` stream with its progress in a checkpoint folder:

* each micro-batch writes its output under ``batch_id=<n>`` with overwrite,
  so a batch replayed after a failure replaces its own output and nothing
  is written twice;
* readers resolve the batches (latest batch per key), so the final table
  is the same however the input was split into batches.

Late and corrected files need no watermark: a batch that touches a day
recomputes that whole day from the current manifest, which is exactly what
a batch rerun of the day would give.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from logtide.operators import notifications, timeline, validate
from logtide.plans import daily, lake
from logtide.session import checkpointed
from logtide.sinks import tables

BATCH_COLUMN = "batch_id"


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of the lake folder, one file or a folder of part files, read as a stream of its files."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader: DataStreamReader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path}*")  # a pattern may match a single file, a plain path may not


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def latest_per_key(spark: SparkSession, path: str, key: str | list[str],
                   columns: list[str]) -> DataFrame:
    """Resolve a batch-partitioned table: the row of the latest batch per key."""
    df = spark.read.parquet(path)
    keys = [key] if isinstance(key, str) else list(key)
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.col(BATCH_COLUMN)).alias("r"))
            .select("r.*"))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start_file_ingest(files: DataFrame, manifest_path: str, checkpoint: str,
                      available_now: bool = True,
                      landing_root: str = validate.LANDING_ROOT) -> StreamingQuery:
    """Validate and route landed files as they arrive into a batch-partitioned manifest."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(validate.inspect_files(batch, landing_root), manifest_path, batch_id)

    writer = files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def file_ingest_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    """The routing manifest accumulated by the file-ingest stream, one row per path."""
    cols = validate.MANIFEST_COLUMNS + ["modification_time", "length", "content_sha256"]
    return latest_per_key(spark, manifest_path, "path", cols)


def run_file_ingest(spark: SparkSession, files: DataFrame, root: str,
                    landing_root: str = validate.LANDING_ROOT) -> DataFrame:
    """Run the file-ingest stream until the available input is consumed."""
    _run(start_file_ingest(files, f"{root}/manifest", f"{root}/checkpoints/ingest",
                           landing_root=landing_root))
    return file_ingest_manifest(spark, f"{root}/manifest").select(*validate.MANIFEST_COLUMNS)


def start_event_validation(events: DataFrame, read_landed: Callable[[], DataFrame], out_path: str,
                           checkpoint: str, landing_root: str = validate.LANDING_ROOT,
                           available_now: bool = True) -> StreamingQuery:
    """Validate each raw file once, when a creation notice for its key arrives.

    Keys of other prefixes, keys without a listed file, and keys handled in
    an earlier batch (redeliveries) add nothing.  Every batch lists the landed
    files anew with ``read_landed``, so it sees those that came meanwhile.
    """
    spark = events.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        keys = (notifications.decoded_events(batch)
                .where(F.col("event_name").startswith(notifications.CREATED_PREFIX)
                       & F.col("key").startswith(validate.RAW_PREFIX))
                .select(F.concat(F.lit(landing_root), F.col("key")).alias("path")).distinct())
        try:
            handled = spark.read.parquet(out_path)
            keys = keys.join(handled.where(F.col(BATCH_COLUMN) != batch_id).select("path"),
                             "path", "left_anti")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
        files = read_landed().join(keys, "path", "left_semi")
        _write_batch(validate.inspect_files(files, landing_root), out_path, batch_id)

    writer = events.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_event_validation(spark: SparkSession, events: DataFrame,
                         read_landed: Callable[[], DataFrame], root: str) -> DataFrame:
    _run(start_event_validation(events, read_landed, f"{root}/validated",
                                f"{root}/checkpoints/events"))
    cols = validate.MANIFEST_COLUMNS
    return latest_per_key(spark, f"{root}/validated", "path", cols).select(*cols)


def start_object_state(events: DataFrame, state_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep each key's deciding event in the stream's state store.

    The aggregation state survives restarts in the checkpoint; each batch
    writes the keys it changed, and readers take the latest batch per key.
    """
    order = F.struct(notifications.sequencer_order(F.col("sequencer")).alias("s"),
                     F.col("event_name"), F.col("notification_id"))
    latest = (notifications.decoded_events(events).groupBy("key").agg(
        F.max_by(F.struct("event_name", "event_time", "object_size", "etag"), order).alias("e")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        present = F.col("e.event_name").startswith(notifications.CREATED_PREFIX)
        _write_batch(batch.select(
            F.col("key").alias("object_key"), present.alias("present"),
            F.col("e.event_time").alias("event_time"),
            F.when(present, F.col("e.object_size")).alias("object_size"),
            F.when(present, F.col("e.etag")).alias("etag")), state_path, batch_id)

    writer = (latest.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


OBJECT_STATE_COLUMNS = ["object_key", "present", "event_time", "object_size", "etag"]


def run_object_state(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    _run(start_object_state(events, f"{root}/state", f"{root}/checkpoints/state"))
    return latest_per_key(spark, f"{root}/state", "object_key", OBJECT_STATE_COLUMNS)


def start_error_bursts(logs: DataFrame, out_path: str, checkpoint: str,
                       minutes: int = timeline.BURST_WINDOW_MINUTES,
                       available_now: bool = True) -> StreamingQuery:
    """Count error records per service and tumbling window as log rows stream in.

    Each batch writes the counts of its own rows and readers add them up, so
    the stream keeps no state and a row counts however late it arrives.
    """
    errors = (logs.where((F.col("log_type") == "error") & F.col("event_timestamp").isNotNull())
              .select("log_type", "app_name", "event_timestamp"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(timeline.burst_counts(batch, minutes).select(
            "app_name", F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"), "errors"), out_path, batch_id)

    writer = errors.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_error_bursts(spark: SparkSession, logs: DataFrame, root: str,
                     minutes: int = timeline.BURST_WINDOW_MINUTES) -> DataFrame:
    """Run the error-window stream until the available log rows are consumed."""
    _run(start_error_bursts(logs, f"{root}/bursts", f"{root}/checkpoints/bursts", minutes))
    return (spark.read.parquet(f"{root}/bursts").groupBy("app_name", "window_start", "window_end")
            .agg(F.sum("errors").alias("errors")))


def start_lake_stream(files: DataFrame, read_landed: Callable[[], DataFrame], layout: daily.LakeLayout,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep logs, rejects, run summaries and gold current as files land.

    Each batch is validated into the manifest; then every day touched by
    the batch is recomputed whole from the current files of the resolved
    manifest (so a correction replaces the rows of the file it supersedes
    and a repeated upload adds nothing), and those days are replaced in the
    tables.  ``read_landed`` lists the raw zone anew for every batch, for the
    bytes of a day's files, those that landed since the start included.
    """
    spark = files.sparkSession
    inspected_path = f"{layout.manifest}_inspected"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(validate.inspect_files(batch), inspected_path, batch_id)
        mine = spark.read.parquet(f"{inspected_path}/{BATCH_COLUMN}={batch_id}")
        touched = (mine.where(F.col("status") == validate.VALIDATED)
                   .select(F.col("event_date").alias("date")).distinct())
        if not tables.day_tuples(touched):
            return
        cols = validate.MANIFEST_COLUMNS + ["modification_time", "length", "content_sha256"]
        inspected = latest_per_key(spark, inspected_path, "path", cols)
        manifest = checkpointed(validate.resolve_manifest(inspected))
        daily.process_days(spark, read_landed(), touched, layout, manifest=manifest)

    writer = files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_lake_stream(spark: SparkSession, files: DataFrame, read_landed: Callable[[], DataFrame],
                    root: str) -> daily.LakeLayout:
    layout = daily.LakeLayout(root)
    _run(start_lake_stream(files, read_landed, layout, f"{root}/checkpoints/lake"))
    return layout
