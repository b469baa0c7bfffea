"""Merges the small files that daily runs and retries leave in a partitioned table.

Only partitions with more files than their size calls for are rewritten.  Their
rows are first written to a folder of their own.  Row counts and a checksum over
all columns have to agree per partition before the copy replaces the old files,
partition by partition; until then a failed run has changed nothing.
"""

from __future__ import annotations

from contextlib import contextmanager
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtide.session import checkpointed, shared_dir

TARGET_MB = 128
_LISTED = StructType().add("path", "string").add("modificationTime", "timestamp").add("length", "long").add("content", "binary")


def data_files(spark: SparkSession, path: str, partitions: StructType = StructType()) -> DataFrame:
    """The partition columns, ``files``, ``bytes`` and ``folders`` of each partition, from the listing of files alone.

    Types of partition columns that ``partitions`` doesn't declare are inferred.
    """
    listed = (spark.read.format("binaryFile").schema(StructType([*_LISTED, *partitions]))
              .option("pathGlobFilter", "*.parquet").load(path))
    keys = [c for c in listed.columns if c not in _LISTED.names]
    folder = F.slice(F.split("path", "/"), -1 - len(keys), len(keys))
    return listed.groupBy(*keys).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"),
                                     F.collect_set(folder).alias("folders"))


def _contents(table: DataFrame, partitions: list[str]) -> DataFrame:
    """Rows and a checksum of each partition; the order of rows doesn't count, repeated rows do."""
    row = F.xxhash64(*(F.to_json(c) if table.schema[c].dataType.typeName() in ("map", "variant") else F.col(c)
                       for c in table.columns))
    return table.groupBy(*partitions).agg(F.count("*").alias("records"),
                                          F.sum(row.cast("decimal(38,0)")).alias("checksum"))


@contextmanager
def _whole_files(spark: SparkSession, size: int) -> Iterator[None]:
    """Scans give each file of up to ``size`` bytes a task of its own meanwhile."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, str(size))
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def compact_table(spark: SparkSession, path: str, schema: StructType | str, partitions: list[str],
                  target_mb: int = TARGET_MB) -> DataFrame:
    """Merge small files of the table at ``path``; one row per partition tells what changed.

    Returns the partition columns, ``records``, ``files_before`` and ``files_after``.
    ``schema`` is the table's declared one, so that columns which some files lack
    survive.  A partition whose files together are smaller than ``target_mb`` ends up
    with one; a larger one is spread evenly over as many as it needs.  Raises an error,
    and leaves the table as it is, if the copy differs from the original, or if Spark
    names its folders differently (``day=5`` for ``day=05``) and so wouldn't replace them.
    """
    target = target_mb << 20

    def table() -> DataFrame:
        return spark.read.schema(schema).parquet(path)

    def files(stored: str = path) -> DataFrame:
        return data_files(spark, stored, table().select(*partitions).schema)

    counted = ["records", "files_before", "files_after"]
    if table().select(*partitions).first() is None:
        return table().select(*partitions, *(F.lit(0).cast("long").alias(c) for c in counted))
    before = checkpointed(files())
    planned = checkpointed(before.withColumn("wanted", F.greatest(F.lit(1), F.ceil(F.col("bytes") / target)))
                           .where(F.col("files") > F.col("wanted"))
                           .select(*partitions, "folders", "wanted", (F.sum("wanted").over(Window.orderBy(*partitions))
                                                           - F.col("wanted")).alias("first_file")))
    # As it names partition columns alone, Spark applies this filter to folders, not to rows.
    partition = F.to_json(F.struct(*partitions))
    merging = planned.select(partition.alias("partition"), "wanted").collect()
    to_merge = partition.isin([row.partition for row in merging])
    records = table().where(~to_merge).groupBy(*partitions).agg(F.count("*").alias("records"))
    if merging:
        fragmented = table().where(to_merge)
        columns = fragmented.columns
        # A row for each partition to merge: far fewer than files, let alone rows.
        scattered = (fragmented.join(F.broadcast(planned), [fragmented[c].eqNullSafe(planned[c]) for c in partitions])
                     .select(fragmented["*"], (F.col("first_file") + F.pmod(F.xxhash64(fragmented[columns[0]]), F.col("wanted")))
                             .alias("file")))
        copy = f"{shared_dir(spark, 'compaction')}/table"
        # Rows are sorted by partition before they are written, so a task gets those of one file alone.
        (scattered.repartitionById(sum(row.wanted for row in merging), F.col("file").cast("int")).select(*columns)
         .write.partitionBy(*partitions).parquet(copy))
        merged = spark.read.schema(schema).parquet(copy)
        old = checkpointed(_contents(fragmented, partitions))
        changed = old.exceptAll(_contents(merged, partitions)).count()
        if changed:
            raise RuntimeError(f"{changed} partitions of the merged copy {copy} differ from {path}")
        renamed = planned.select(*partitions, "folders").exceptAll(files(copy).select(*partitions, "folders")).count()
        if renamed:
            raise RuntimeError(f"{renamed} partitions of {path} are in folders that the merged copy {copy} wouldn't replace")
        with _whole_files(spark, 2 * target):
            (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*partitions).parquet(path))
        records = records.unionByName(old.drop("checksum"))
    counts = (records.unionByName(before.select(*partitions, F.col("files").alias("files_before")), allowMissingColumns=True)
              .unionByName(files().select(*partitions, F.col("files").alias("files_after")), allowMissingColumns=True))
    return (counts.groupBy(*partitions).agg(*(F.max(c).alias(c) for c in counted))
            .where(F.col("records").isNotNull()))
