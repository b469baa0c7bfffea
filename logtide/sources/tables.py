"""Readers for the lake's Parquet tables.

Each table lives as ``<folder>/<name>.parquet``.  Readers return lazy
DataFrames; Catalyst prunes columns and pushes filters into the scan, so
callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_FILES = "landed_files"
OBJECT_EVENTS = "object_events"
PROCESSED_LOGS = "processed_logs"
RUN_REQUESTS = "run_requests"
EDGE_REQUESTS = "edge_requests"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed object: ``path, modification_time, length, content``."""
    return read_table(spark, folder, LANDED_FILES)


def read_processed_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The normalized ``logs`` table written by earlier daily runs."""
    return read_table(spark, folder, PROCESSED_LOGS)


def read_object_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, OBJECT_EVENTS)


def read_edge_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests as the load balancer in front of the applications logged them."""
    return read_table(spark, folder, EDGE_REQUESTS)


def read_run_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RUN_REQUESTS)
