"""Raw log files read straight from a landing folder.

``read_landed_folder`` gives one row per file with its path, modification
time, length and bytes -- the columns of the ``landed_files`` table -- so
every validation and normalization step runs unchanged on a folder of an
object store.  Tasks list the folder, a level at a time, and read the files;
empty files and names that begin with ``_`` or ``.``, which Spark's own file
sources pass over, count like any other.

``stream_landed_folder`` uses Spark's ``binaryFile`` source, which never hands
out such files.  Where they may land, run ``read_landed_folder`` from time to
time: a file routed before gets the same verdict again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.session import checkpointed, ship_package

LANDED_COLUMNS = ["path", "modification_time", "length", "content"]

# The fixed schema of Spark's binaryFile source; a stream must declare it.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there, without a slash at the end."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").strip("/")
    system, path = fs.FileSystem.from_uri(uri)
    return system, path.rstrip("/")


def listed_files(spark: SparkSession, root: str) -> DataFrame:
    """``key, modification_time, length`` of every file below ``root``; keys are relative to it."""
    ship_package(spark)

    def children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = located(root)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = system.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/")))
                yield pa.RecordBatch.from_arrays([
                    pa.array([f.path[len(base) + 1:] for f in found], pa.string()),
                    pa.array([f.type == fs.FileType.Directory for f in found], pa.bool_()),
                    pa.array([f.mtime for f in found], pa.timestamp("us", "UTC")),
                    pa.array([f.size for f in found], pa.int64())], names)

    names = ["key", "is_folder", "modification_time", "length"]
    tasks = spark.sparkContext.defaultParallelism
    folders, levels = spark.createDataFrame([("",)], "key string"), []
    while not levels or not folders.isEmpty():
        level = checkpointed(folders.select("key").repartition(tasks, "key").mapInArrow(
            children, "key string, is_folder boolean, modification_time timestamp, length long"))
        levels.append(level.where("not is_folder").drop("is_folder"))
        folders = level.where("is_folder")
    return reduce(DataFrame.unionByName, levels)


def read_landed_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` (all prefixes), as ``landed_files`` rows.

    Routing by prefix and suffix is the validator's job, so nothing is filtered here.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = located(root)
        for batch in batches:
            for k, key in enumerate(batch.column(0).to_pylist()):  # one file at a time in memory
                with system.open_input_file(f"{base}/{key}") as source:
                    content = pa.array([source.read()], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.slice(k, 1).columns, content],
                                                 ["key", "modification_time", "length", "content"])

    files = listed_files(spark, root).repartition(spark.sparkContext.defaultParallelism, "key")
    return (files.mapInArrow(read, "key string, modification_time timestamp, length long, content binary")
            .withColumn("path", F.concat(F.lit(root.rstrip("/") + "/"), "key")).select(*LANDED_COLUMNS))


def stream_landed_folder(spark: SparkSession, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving below ``root``, as a stream of ``landed_files`` rows.

    The file source remembers which files it has handed out in its
    checkpoint, so each file enters the stream once across restarts.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.load(root).withColumnRenamed("modificationTime", "modification_time")
            .select(*LANDED_COLUMNS))
