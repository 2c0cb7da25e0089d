"""Grouped flight statistics.

Every measure here is algebraic (counts, sums, min, max, exact moments), so Spark computes a
partial aggregate in each map task and shuffles one row per key and task. A hub airport holding
a large share of the rows therefore costs no more shuffle than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.stats import merge_moment_aggs, moment_aggs, pearson_from_moments

DELAY = "DEPARTURE_DELAY"
WEEKDAY = "DAY_OF_WEEK"
_MOMENTS = "_dm_"

DELAY_STAT_COLUMNS = ["avg_delay", "min_delay", "max_delay", "corr_delay2day_of_week"]


def delay_partials(flights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per-key partial state of the delay statistics; partials merge by sum/min/max."""
    delay = F.col(DELAY)
    return flights.groupBy(*keys).agg(
        F.count(delay).alias("_delay_n"),
        F.sum(delay.cast("bigint")).alias("_delay_sum"),
        F.min(delay).alias("min_delay"),
        F.max(delay).alias("max_delay"),
        *moment_aggs(delay, F.col(WEEKDAY), _MOMENTS),
    )


def merge_delay_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine partial states of the same keys (for example from several stream batches)."""
    return partials.groupBy(*keys).agg(
        F.sum("_delay_n").alias("_delay_n"),
        F.sum("_delay_sum").alias("_delay_sum"),
        F.min("min_delay").alias("min_delay"),
        F.max("max_delay").alias("max_delay"),
        *merge_moment_aggs(_MOMENTS),
    )


def finish_delay_stats(partials: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Final columns from partial state, keeping keys whose worst delay reaches ``threshold``.

    The threshold is applied after aggregation: filtering rows first would change the mean,
    minimum and correlation. Groups whose delays are all NULL have a NULL maximum and drop.
    """
    avg = (F.col("_delay_sum").cast("double") / F.col("_delay_n")).alias("avg_delay")
    corr = F.round(pearson_from_moments(_MOMENTS), 6).alias("corr_delay2day_of_week")
    return (partials.where(F.col("max_delay") >= threshold)
            .select(*keys, avg, "min_delay", "max_delay", corr))


def delay_stats(flights: DataFrame, keys: Sequence[str], threshold: int = 1000) -> DataFrame:
    """avg, min and max departure delay and its correlation with the weekday, per key.

    NULL keys form their own group; every row counts, repeated rows included.
    """
    return finish_delay_stats(delay_partials(flights, keys), keys, threshold)


def traffic(flights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row count and mean air time per key.

    ``tail_count`` counts rows whose first key is non-NULL (so a NULL first key counts 0);
    ``avg_air_time`` is the mean of non-NULL AIR_TIME, NULL when there is none.
    """
    keys = list(keys)
    return flights.groupBy(*keys).agg(
        F.count(F.col(keys[0])).alias("tail_count"),
        F.avg("AIR_TIME").alias("avg_air_time"),
    )


def count_by(df: DataFrame, key: str | Column, name: str = "count") -> DataFrame:
    """Rows per non-NULL value of ``key``."""
    col = F.col(key) if isinstance(key, str) else key
    return df.where(col.isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
