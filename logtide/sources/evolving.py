"""Reading a table whose partitions were written with different columns.

Over time the log table gains columns (a new input field carried
through, a type widened in a later job version).  Old partitions keep
their old files.  Reading with schema merging gives one table whose
columns are the union; partitions written before a column existed read it
as NULL.  The merged table is registered in the session catalog, with its
partitions discovered from the folder layout, so SQL can query it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_evolving_table(spark: SparkSession, path: str) -> DataFrame:
    """All partitions under ``path`` as one DataFrame with the union of their columns."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def register_evolving_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register the partitioned table at ``path`` as ``name`` for SQL and return it.

    The table is external: dropping it never touches the files.  Partition
    folders are discovered from the layout, including ones written after
    an earlier registration.
    """
    merged = read_evolving_table(spark, path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in merged.schema.fields)
    partition_cols = [c for c in ("log_type", "year", "month", "day") if c in merged.columns]
    partitioned = f" PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{partitioned} "
              f"OPTIONS (mergeSchema 'true') LOCATION '{path}'")
    if partition_cols:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)
