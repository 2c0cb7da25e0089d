"""Per-file schema checks of delivered Parquet files.

Spark reads a folder of Parquet files under one schema; a file lacking a column silently yields
NULLs for it. ``file_schema_problems`` instead opens every file's footer (only the footer, in
parallel on the executors) and reports each declared column a file lacks or stores in another
type, so a load can be refused before it writes anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

PROBLEMS_SCHEMA = "file string, column_name string, declared_type string, found_type string, problem string"


def arrow_uri(path: str) -> str:
    """``path`` as the Arrow file systems name it: they know s3, not Hadoop's s3a and s3n."""
    scheme, colon, rest = path.partition(":")
    return f"s3:{rest}" if colon and scheme in ("s3a", "s3n") else path


def _footer_checker(declared: list[tuple[str, str]]):
    """The per-task check; self-contained so executors need only pyarrow and pandas."""

    def spark_name(arrow_type) -> str:
        import pyarrow as pa

        checks = [
            (pa.types.is_int8, "tinyint"), (pa.types.is_int16, "smallint"),
            (pa.types.is_int32, "int"), (pa.types.is_int64, "bigint"),
            (pa.types.is_float32, "float"), (pa.types.is_float64, "double"),
            (pa.types.is_string, "string"), (pa.types.is_large_string, "string"),
            (pa.types.is_boolean, "boolean"), (pa.types.is_date32, "date"),
            (pa.types.is_timestamp, "timestamp"),
        ]
        for test, name in checks:
            if test(arrow_type):
                return name
        return str(arrow_type)

    def check(batches):
        import pandas as pd
        import pyarrow.parquet as pq
        from pyarrow import fs

        for batch in batches:
            rows = []
            for path in batch["file"]:
                filesystem, local = fs.FileSystem.from_uri(path)
                stored = {f.name: spark_name(f.type) for f in pq.read_schema(local, filesystem=filesystem)}
                for name, kind in declared:
                    found = stored.get(name)
                    if found is None:
                        rows.append((path, name, kind, None, "missing"))
                    elif found != kind:
                        rows.append((path, name, kind, found, "different"))
            yield pd.DataFrame(rows, columns=["file", "column_name", "declared_type", "found_type",
                                              "problem"])

    return check


def file_schema_problems(spark: SparkSession, files: Sequence[str],
                         declared: Sequence[tuple[str, str]], files_per_task: int = 64) -> DataFrame:
    """(file, column_name, declared_type, found_type, problem) for every declared column that a
    file lacks ('missing') or stores in another type ('different')."""
    files = list(files)
    tasks = max(1, -(-len(files) // files_per_task))
    paths = spark.createDataFrame([(arrow_uri(f),) for f in files], "file string").repartition(tasks)
    return paths.mapInPandas(_footer_checker(list(declared)), PROBLEMS_SCHEMA)
