"""Streaming flight reports.

Each job reads the flight files of a landing folder as a stream and leaves a result whose final
content equals the batch report over all files read, however the files are split into batches.
``result`` and ``checkpoint`` are folders owned by the job; restarting with the same checkpoint
resumes after the last committed batch.

By default a job drains the files that have landed and returns its result. Given
``processing_time`` (for example ``"1 minute"``) it instead keeps running and returns the
``StreamingQuery``; the result folder is then updated after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.dates import flight_date, utc_midnight
from tarmac.operators.aggregate import delay_partials, finish_delay_stats
from tarmac.operators.joins import checked_broadcast
from tarmac.operators.quality import unmatched_codes, with_violations
from tarmac.operators.topk import top_k
from tarmac.plans.dashboard import dimension_codes, flight_codes, flight_dashboard
from tarmac.plans.flight_quality import conform_flights
from tarmac.schemas import FLIGHTS
from tarmac.sinks.tables import session_conf
from tarmac.streaming.common import file_stream, overwrite_each_batch, run


def flight_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered flight files under the declared 32-column schema, as a stream."""
    return file_stream(spark, folder, FLIGHTS, pattern, max_files_per_trigger)


def _complete(aggregated: DataFrame, result: str, checkpoint: str, finish,
              processing_time: str | None = None):
    writer = (aggregated.writeStream.outputMode("complete")
              .foreachBatch(overwrite_each_batch(result, finish)))
    query = run(writer, checkpoint, processing_time=processing_time)
    return query if processing_time else aggregated.sparkSession.read.parquet(result)


def _append(rows: DataFrame, result: str, checkpoint: str, processing_time: str | None = None,
            partition_by: tuple[str, ...] = ()):
    writer = rows.writeStream.format("parquet").outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = run(writer, checkpoint, path=result, processing_time=processing_time)
    return query if processing_time else rows.sparkSession.read.parquet(result)


def stream_top_aircraft(stream: DataFrame, result: str, checkpoint: str, k: int = 10,
                        processing_time: str | None = None):
    """Per-tail counts in the state store; after each batch the top k replace the result."""
    counts = (stream.where(F.col("TAIL_NUMBER").isNotNull())
              .groupBy("TAIL_NUMBER").agg(F.count(F.lit(1)).alias("count")))
    out = _complete(counts, result, checkpoint,
                    lambda df: top_k(df, [F.desc("count"), F.asc("TAIL_NUMBER")], k).coalesce(1),
                    processing_time)
    return out if processing_time else out.orderBy(F.desc("count"), F.asc("TAIL_NUMBER"))


def stream_airport_delay_stats(stream: DataFrame, result: str, checkpoint: str,
                               threshold: int = 1000, processing_time: str | None = None):
    """Per-airport partial delay state (count, sum, min, max, exact moments); the published
    statistics are finished from the state after each batch."""
    keys = ["ORIGIN_AIRPORT"]
    return _complete(delay_partials(stream, keys), result, checkpoint,
                     lambda df: finish_delay_stats(df, keys, threshold), processing_time)


def stream_traffic_air_time(stream: DataFrame, result: str, checkpoint: str,
                            processing_time: str | None = None):
    keys = ["ORIGIN_AIRPORT"]
    partial = stream.groupBy(*keys).agg(
        F.count(F.col(keys[0])).alias("tail_count"),
        F.sum("AIR_TIME").alias("_air_sum"),
        F.count("AIR_TIME").alias("_air_n"))
    return _complete(partial, result, checkpoint, lambda df: df.select(
        *keys, "tail_count", (F.col("_air_sum") / F.col("_air_n")).alias("avg_air_time")),
        processing_time)


def stream_unknown_code_counts(stream: DataFrame, airlines: DataFrame, airports: DataFrame,
                               result: str, checkpoint: str, processing_time: str | None = None):
    """Flight rows per (role, code) in state; codes matching a list are removed when the
    result is published, so a list can be corrected without replaying the stream."""
    dims = checked_broadcast(dimension_codes(airlines, airports).distinct())
    return _complete(flight_codes(stream), result, checkpoint,
                     lambda df: unmatched_codes(df, dims).select("role", "code", "flights"),
                     processing_time)


def stream_daily_departures(stream: DataFrame, result: str, checkpoint: str,
                            lateness_days: int = 3, processing_time: str | None = None,
                            closed_days: str | None = None, allowance_hours: int = 24):
    """Departures per flight date and origin, split into rows delivered in time and rows
    delivered at or after UTC midnight of flight date + ``lateness_days``.

    Lateness is decided per row from its own dates, never from batch arrival, so the counts do
    not depend on how deliveries are split into batches. Rows without a valid date are ignored.

    Days are closed by the deliveries themselves: a day is closed once a delivery has been read
    that is stamped ``allowance_hours`` or more after the day's cutoff. The allowance is for rows
    that are read out of order. Closing says that a day is expected to be complete and ends no
    counting: a row read later still counts, as late or not by its own stamp. After every batch the
    closed days are written to ``closed_days`` (default ``<result>_closed_days``) as (flight_date,
    closed_by, allowance_hours), ``closed_by`` being the latest delivery time seen.
    """
    day = flight_date(F.col("YEAR"), F.col("MONTH"), F.col("DAY"))
    rows = stream.select(day.alias("flight_date"), "ORIGIN_AIRPORT", "LOADED_AT").where(
        F.col("flight_date").isNotNull())
    cutoff = utc_midnight(F.date_add(F.col("flight_date"), lateness_days))
    late = F.col("LOADED_AT") >= cutoff
    counts = rows.groupBy("flight_date", "ORIGIN_AIRPORT").agg(
        F.count_if(~late | F.col("LOADED_AT").isNull()).alias("flights"),
        F.count_if(late).alias("late_rows"),
        F.max("LOADED_AT").alias("_last_delivery"))
    closed_path = closed_days or f"{result.rstrip('/')}_closed_days"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.drop("_last_delivery").write.mode("overwrite").parquet(result)
            horizon = batch.agg(F.max("_last_delivery")).first()[0]
            closed = batch.select("flight_date").distinct()
            allowed = cutoff + F.make_dt_interval(hours=F.lit(allowance_hours))
            closed = (closed.where(allowed <= F.lit(horizon)) if horizon is not None
                      else closed.limit(0))
            (closed.withColumn("closed_by", F.lit(horizon).cast("timestamp"))
             .withColumn("allowance_hours", F.lit(allowance_hours))
             .coalesce(1).write.mode("overwrite").parquet(closed_path))
        finally:
            batch.unpersist()

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    query = run(writer, checkpoint, processing_time=processing_time)
    return query if processing_time else stream.sparkSession.read.parquet(result)


def stream_flight_dashboard(stream: DataFrame, airlines: DataFrame, airports: DataFrame,
                            result: str, checkpoint: str, processing_time: str | None = None):
    """Stream-static joins against the broadcast code lists, appended through the file sink."""
    return _append(flight_dashboard(stream, airlines, airports), result, checkpoint,
                   processing_time)


def stream_flights_quarantine(stream: DataFrame, result: str, checkpoint: str,
                              processing_time: str | None = None):
    """Tag each row with the domain rules it breaks and append it once, under
    ``outcome=clean`` or ``outcome=quarantine``; returns (clean, quarantine)."""
    tagged = with_violations(stream).withColumn(
        "outcome", F.when(F.size("violations") > 0, "quarantine").otherwise("clean"))
    # Two outcome folders: each task keeps both files open instead of sorting its rows first.
    with session_conf(stream.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "2"):
        written = _append(tagged, result, checkpoint, processing_time, ("outcome",))
    if processing_time:
        return written
    clean = written.where(F.col("outcome") == "clean").drop("violations", "outcome")
    quarantine = written.where(F.col("outcome") == "quarantine").drop("outcome")
    return clean, quarantine


def stream_incremental_load(stream: DataFrame, target: str, checkpoint: str,
                            processing_time: str | None = None):
    """Append each delivery to the flights table exactly once under the declared schema."""
    return _append(conform_flights(stream), target, checkpoint, processing_time)
