"""Readers for the Parquet tables the jobs consume.

Tables live as ``<data_dir>/<name>.parquet`` (a file or a folder of part files). The readers
keep the stored schema, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_files(data_dir: str, name: str) -> str:
    """A glob that matches exactly the table's own path. A stream over it reads a single file and
    a folder of part files alike."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airlines")


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airports")


def location_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "location_responses")


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles")
