"""The history of every location of the API, as versions.

A version is an unbroken stretch of valid runs of a feed that list a location with the same values. The
listings of each valid run are stored once, and the history of a feed is derived from its stored
runs, so it doesn't depend on the order in which runs are loaded. Invalid runs change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import checked_broadcast
from tarmac.plans.locations import RUN, location_records, location_run_check
from tarmac.session import reliable, run_dir
from tarmac.sinks import replace_partitions
from tarmac.sources import tables

VALUES = ["name", "type", "dimension", "resident_cnt"]
LISTINGS = ("id long, name string, type string, dimension string, resident_cnt int, feed string,"
            " run_date date")
VERSIONS = ("id long, name string, type string, dimension string, resident_cnt int, first_run date,"
            " last_run date, runs long, is_current boolean, feed string")


def valid_listings(responses: DataFrame) -> DataFrame:
    """Each location of each valid run, with the values of its first listing. A valid run without
    locations is a row without an id."""
    runs = reliable(location_run_check(responses).where("valid").select(*RUN), "valid_runs")
    records = location_records(responses).join(checked_broadcast(runs), RUN, "left_semi")
    first = F.min_by(F.struct(*VALUES), F.struct("page", "pos")).alias("first")
    listed = records.groupBy(*RUN, "id").agg(first).select(*RUN, "id", "first.*")
    return runs.join(listed, RUN, "left").select("id", *VALUES, *RUN)


def versions(listings: DataFrame) -> DataFrame:
    """Versions of the locations in ``listings``, which holds all valid runs of its feeds."""
    order = Window.partitionBy("feed").orderBy("run_date")
    runs = listings.select(*RUN).distinct().select(
        *RUN, F.row_number().over(order).alias("number"),
        F.max("run_date").over(Window.partitionBy("feed")).alias("latest"))
    # Within a stretch of runs that follow each other, the run's number grows like the count of rows.
    alike = Window.partitionBy("feed", "id", *VALUES).orderBy("number")
    stretch = F.col("number") - F.row_number().over(alike)
    return (listings.where("id IS NOT NULL").join(runs, RUN).withColumn("stretch", stretch)
            .groupBy("feed", "id", *VALUES, "stretch").agg(
                F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"),
                F.count("*").alias("runs"), F.first("latest").alias("latest"))
            .select("feed", "id", *VALUES, "first_run", "last_run", "runs",
                    (F.col("last_run") == F.col("latest")).alias("is_current")))


def load_location_versions(responses: DataFrame, folder: str) -> DataFrame:
    """Add the valid runs of ``responses`` to the history under ``folder`` and return all of it: feed, id,
    name, type, dimension, resident_cnt, first_run, last_run, runs and is_current.

    Runs may be loaded in any order and again. Only the feeds with a valid run here are rewritten."""
    spark = responses.sparkSession
    found = reliable(valid_listings(responses), "location_listings")
    replace_partitions(found.repartition(*RUN), f"{folder}/listings", RUN)
    feeds = found.select("feed").distinct()
    stored = spark.read.schema(LISTINGS).parquet(f"{folder}/listings").join(
        checked_broadcast(feeds), "feed", "left_semi")
    # A feed whose runs list nothing has a row without an id, which replaces earlier versions.
    rewritten = feeds.join(versions(stored), "feed", "left")
    replace_partitions(rewritten.repartition("feed"), f"{folder}/versions", ["feed"])
    return (spark.read.schema(VERSIONS).parquet(f"{folder}/versions").where("id IS NOT NULL")
            .select("feed", "id", *VALUES, "first_run", "last_run", "runs", "is_current"))


def run_location_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all stored runs into a new history."""
    return load_location_versions(tables.location_responses(spark, data_dir),
                                  run_dir(spark, "location_versions"))
