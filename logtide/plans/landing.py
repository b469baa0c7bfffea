"""Routing of a real landing folder: files are copied to where the manifest says they belong.

Good files are stored unchanged by format and event day below ``validated/``.
Rejected ones are kept below ``rejected/<reason>/`` under the key they landed
with, so that none overwrites another.  The files that landed stay below
``raw/``; whoever owns the folder may expire them once this job is through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import validate
from logtide.plans import lake
from logtide.session import checkpointed, ship_package
from logtide.sources.files import located, read_landed_folder

STORED_COLUMNS = ["stored_key", "format", "event_date", "length", "content_sha256"]
_CHUNK = 1 << 20


def copied(files: DataFrame, root: str) -> DataFrame:
    """Copy files below ``root`` from ``source_key`` to ``stored_key``.

    Returns ``stored_key, length, content_sha256``, read back from the copies.
    A copy made twice, after a lost task or in a later run, has the same bytes.
    """
    ship_package(files.sparkSession)

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = located(root)
        for batch in batches:
            rows = []
            for source, target in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system.create_dir(f"{base}/{target}".rpartition("/")[0], recursive=True)
                system.copy_file(f"{base}/{source}", f"{base}/{target}")
                digest, length = hashlib.sha256(), 0
                with system.open_input_file(f"{base}/{target}") as stored:
                    while chunk := stored.read(_CHUNK):
                        digest.update(chunk)
                        length += len(chunk)
                rows.append({"stored_key": target, "length": length, "content_sha256": digest.hexdigest()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("stored_key", pa.string()), ("length", pa.int64()), ("content_sha256", pa.string())]))

    tasks = files.sparkSession.sparkContext.defaultParallelism
    return (files.select("source_key", "stored_key").repartition(tasks, "stored_key")
            .mapInArrow(copy, "stored_key string, length long, content_sha256 string"))


def route_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Check and store every file below ``raw/`` of a landing folder.

    Returns ``stored_key, format, event_date, length, content_sha256`` of the
    files stored below ``validated/``.  Of several versions of one file the
    newest is stored.  A later run over the same folder gives the same rows.
    """
    root = root.rstrip("/") + "/"
    inspected = lake.inspected_files(spark, read_landed_folder(spark, root + validate.RAW_PREFIX), root)
    key = F.substring("path", len(root) + 1, 1 << 30)
    current = (validate.apply_corrections(inspected).where(F.col("status") == validate.VALIDATED).select("path")
               .join(inspected, "path"))
    rejected = inspected.where(F.col("status") == validate.REJECTED).withColumn("dest_key", F.concat(
        F.lit("rejected/"), "reason", F.lit("/"), F.substring(key, len(validate.RAW_PREFIX) + 1, 1 << 30)))
    routed = current.select(*inspected.columns).unionByName(rejected.select(*inspected.columns))
    stored = checkpointed(copied(routed.select(key.alias("source_key"), F.col("dest_key").alias("stored_key")), root))
    return (current.select(F.col("dest_key").alias("stored_key"), "format", "event_date").join(stored, "stored_key")
            .select(*STORED_COLUMNS))
