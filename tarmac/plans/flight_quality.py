"""Loading and cleaning the delivered flight records.

* ``conform_flights`` applies the declared 32-column schema, failing on a missing column or a
  value that does not survive the cast; ``run_flights_load`` publishes the conformed table.
* ``flight_duplicate_rows`` / ``flights_dedup`` find and remove exact repeats.
* ``flights_domain_violations`` tags rows breaking the documented domains; the quarantine job
  writes clean and quarantined rows in one pass.
* ``flights_conform_check`` reports the stored schema against the declared one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.quality import (
    conform_report,
    domain_violations,
    drop_exact_duplicates,
    duplicate_rows,
    with_violations,
)
from tarmac.schemas import FLIGHT_COLUMNS
from tarmac.session import run_dir, run_table_name
from tarmac.sinks.tables import publish_table, session_conf
from tarmac.sources import tables
from tarmac.sources.conformance import file_schema_problems


class SchemaMismatch(ValueError):
    """The stored data cannot be read under the declared schema."""


def conform(df: DataFrame, declared: Sequence[tuple[str, str]]) -> DataFrame:
    """``df`` with exactly the declared columns, in order, cast to the declared types.

    A missing column raises at once. Columns whose stored type differs are cast; one
    aggregate pass first counts values that do not survive the cast unchanged (for example
    1.5 into an int, ' 12' into an int, an overflow) and raises when there is any.
    """
    stored = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = [name for name, _ in declared if name not in stored]
    if missing:
        raise SchemaMismatch(f"missing declared columns: {missing}")
    changed = [(name, kind) for name, kind in declared if stored[name] != kind]
    if changed:
        checks = []
        for name, kind in changed:
            value = F.col(name)
            back = value.try_cast(kind).try_cast(stored[name])
            bad = value.isNotNull() & ~back.eqNullSafe(value)
            checks.append(F.count_if(bad).alias(name))
        counts = df.agg(*checks).first().asDict()
        broken = {name: n for name, n in counts.items() if n}
        if broken:
            raise SchemaMismatch(f"values not representable in the declared types: {broken}")
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in declared])


def conform_flights(flights: DataFrame) -> DataFrame:
    return conform(flights, FLIGHT_COLUMNS)


def check_delivered_files(flights: DataFrame) -> None:
    """Raise when any file behind ``flights`` lacks a declared column (Spark would read the
    column as NULL for that file instead of failing)."""
    problems = file_schema_problems(flights.sparkSession, flights.inputFiles(), FLIGHT_COLUMNS)
    lacking = problems.where(F.col("problem") == "missing").persist()
    missing, total = lacking.limit(20).collect(), lacking.count()
    lacking.unpersist()
    if missing:
        raise SchemaMismatch(f"delivered files lack {total} declared columns, such as "
                             + ", ".join(f"{r['file']}: {r['column_name']}" for r in missing))


def flights_conform_check(spark: SparkSession, flights: DataFrame) -> DataFrame:
    """The stored schema beside the declared one. A column that any delivered file lacks or
    stores in another type is reported so, whatever the other files have."""
    report = conform_report(spark, flights.schema, FLIGHT_COLUMNS)
    worst = file_schema_problems(spark, flights.inputFiles(), FLIGHT_COLUMNS).groupBy(
        "column_name").agg(F.max("problem").alias("_problem"))
    return report.join(F.broadcast(worst), "column_name", "left").select(
        "column_name", "declared_type",
        F.when(F.coalesce("_problem", F.lit("")) != "missing", F.col("found_type"))
        .alias("found_type"), F.coalesce(F.when(F.col("status") == "ok", F.col("_problem")),
                                         "status").alias("status"))


def flight_duplicate_rows(flights: DataFrame) -> DataFrame:
    """Distinct flight rows delivered at least twice, with their number of copies."""
    return duplicate_rows(flights, "copies")


def flights_dedup(flights: DataFrame) -> DataFrame:
    return drop_exact_duplicates(flights)


def flights_domain_violations(flights: DataFrame) -> DataFrame:
    return domain_violations(flights)


def quarantine_flights(flights: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write every row once under ``path``, split into ``outcome=clean`` (clean rows) and
    ``outcome=quarantine`` (rows with their broken rules); returns (clean, quarantine).

    One scan and one write: the rule check runs once per row, and clean plus quarantined rows
    always equal the input rows.
    """
    tagged = with_violations(flights).withColumn(
        "outcome", F.when(F.size("violations") > 0, "quarantine").otherwise("clean"))
    # Two outcome folders: each task keeps both files open instead of sorting its rows first.
    with session_conf(flights.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "2"):
        tagged.write.mode("overwrite").partitionBy("outcome").parquet(path)
    # Without rows no file is written from which the schema could be read.
    written = flights.sparkSession.read.schema(tagged.schema).parquet(path)
    clean = written.where(F.col("outcome") == "clean").drop("violations", "outcome")
    quarantine = written.where(F.col("outcome") == "quarantine").drop("outcome")
    return clean, quarantine


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder


def run_flights_load(spark: SparkSession, data_dir: str, table: str | None = None,
                     base: str | None = None) -> DataFrame:
    """Conform the delivered flight files and publish them as catalog table ``table`` (a new
    version folder under ``base``); a failed load leaves the previous version in place."""
    base = base or run_dir(spark, "flights_table")
    table = table or run_table_name("tarmac_flights", base)
    delivered = tables.flights(spark, data_dir)
    check_delivered_files(delivered)
    return publish_table(conform_flights(delivered), table, base)


def run_flights_conform_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights_conform_check(spark, tables.flights(spark, data_dir))


def run_flight_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_duplicate_rows(tables.flights(spark, data_dir))


def run_flights_dedup(spark: SparkSession, data_dir: str, table: str | None = None,
                      base: str | None = None) -> DataFrame:
    """Publish the deduplicated flights as catalog table ``table`` and return it."""
    base = base or run_dir(spark, "flights_dedup")
    table = table or run_table_name("tarmac_flights_dedup", base)
    return publish_table(flights_dedup(tables.flights(spark, data_dir)), table, base)


def run_flights_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean and quarantine tables and return the quarantined rows."""
    _, quarantine = quarantine_flights(tables.flights(spark, data_dir),
                                       run_dir(spark, "flights_quarantine"))
    return quarantine
