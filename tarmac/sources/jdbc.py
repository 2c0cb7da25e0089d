"""Parallel reads of a warehouse table over JDBC.

``read_table_in_ranges`` asks the database for the id bounds (one pushed-down aggregate query),
then lets Spark split [min, max] into ``num_partitions`` id ranges, each read by its own task
over its own connection. Spark's first range also takes NULL ids, so no row is lost. Filters and
column selections applied to the result are pushed into each range query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def id_bounds(spark: SparkSession, url: str, table: str, id_column: str,
              properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    query = f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return row[0], row[1]


def read_table_in_ranges(spark: SparkSession, url: str, table: str, id_column: str,
                         num_partitions: int = 8, fetch_size: int = 10_000,
                         properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel id ranges."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    lo, hi = id_bounds(spark, url, table, id_column, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=id_column, lowerBound=int(lo),
                           upperBound=int(hi) + 1, numPartitions=num_partitions,
                           properties=props)
