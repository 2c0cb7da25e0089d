"""Article lookups driven by a run calendar.

A daily job runs Monday to Saturday and reads the heading of the article whose id is the run
date's ISO weekday number. Rather than one lookup per run, the whole calendar is joined to the
articles in one pass; only ids 1..6 can match, so that range is pushed into the article scan
and the join side stays tiny.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.dates import iso_weekday, run_calendar
from tarmac.operators.joins import checked_broadcast
from tarmac.operators.quality import key_violations
from tarmac.session import run_dir, run_table_name
from tarmac.sinks.tables import publish_table
from tarmac.sources import tables

RUN_WEEKDAYS = (1, 2, 3, 4, 5, 6)


def weekday_headings(spark: SparkSession, articles: DataFrame, start: str | dt.date = "2022-03-01",
                     end: str | dt.date = "2022-03-14",
                     weekdays: tuple[int, ...] = RUN_WEEKDAYS) -> DataFrame:
    """One row per run date in [start, end] whose ISO weekday is in ``weekdays``, with each
    distinct heading of the article whose id equals that weekday (NULL when there is none)."""
    calendar = (run_calendar(spark, start, end)
                .withColumn("day_of_week", iso_weekday(F.col("ds")))
                .where(F.col("day_of_week").isin(*weekdays)))
    lookup = (articles.where(F.col("id").between(min(weekdays), max(weekdays)))
              .select(F.col("id").alias("_id"), "heading").distinct())
    return (calendar.join(checked_broadcast(lookup), F.col("day_of_week") == F.col("_id"), "left")
            .select("ds", "day_of_week", "heading"))


def heading_for_date(spark: SparkSession, articles: DataFrame,
                     ds: str | dt.date = "2022-03-01") -> DataFrame:
    """The run for one date: empty on a Sunday, else the distinct headings of article
    id = ISO weekday of ``ds`` (one NULL row when there is no such article)."""
    return weekday_headings(spark, articles, ds, ds)


def article_key_violations(articles: DataFrame) -> DataFrame:
    """Article ids that are NULL or occur in more than one row, with their row counts."""
    return key_violations(articles.select("id"), ["id"], "n")


def articles_snapshot(articles: DataFrame, table: str, base: str) -> DataFrame:
    """Copy the articles unchanged into the Parquet catalog table ``table`` (a new version
    folder under ``base``); the previous copy is replaced only when the whole read succeeds."""
    return publish_table(articles.select("id", "heading"), table, base)


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder


def run_weekday_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_headings(spark, tables.articles(spark, data_dir))


def run_heading_for_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return heading_for_date(spark, tables.articles(spark, data_dir))


def run_article_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return article_key_violations(tables.articles(spark, data_dir))


def run_articles_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot an exported articles table into Parquet (its row groups are read in parallel);
    a live warehouse is read with ``tarmac.sources.jdbc.read_table_in_ranges`` instead."""
    base = run_dir(spark, "articles_snapshot")
    return articles_snapshot(tables.articles(spark, data_dir),
                             run_table_name("tarmac_articles", base), base)
