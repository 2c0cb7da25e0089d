"""Session construction and the shared working folder.

Intermediate tables, staging folders and stream checkpoints live under the folder that the
cluster names in ``spark.checkpoint.dir``. That folder must be visible to every executor (HDFS,
S3, a shared mount); a machine-local folder is accepted only when Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Joins broadcast a side only when its size is proven: by an explicit, count-checked broadcast
# (tarmac.operators.joins) or by adaptive execution after it has measured the side's actual
# shuffle output. Planner estimates alone never trigger a broadcast.
DEFAULT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tarmac", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with adaptive execution on and a UTC session clock."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared working folder named by ``spark.checkpoint.dir``.

    When the setting is absent, a local-mode session gets a fresh temporary folder (tests and
    laptops); a cluster session raises, because a machine-local folder would not survive the
    loss of an executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tarmac-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared working folder for one run of a job."""
    return f"{shared_dir(spark)}/tarmac/{name}/{uuid.uuid4().hex}"


def run_table_name(prefix: str, folder: str) -> str:
    """A catalog table name unique to one run folder made by ``run_dir``."""
    return f"{prefix}_{folder.rstrip('/').rsplit('/', 1)[-1]}"


def reliable(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` once as Parquet under the shared working folder and read it back.

    Several consumers then read the stored rows instead of recomputing them, and the lineage is
    cut, so a lost executor never sends the job back to the original inputs. (A reliable RDD
    checkpoint would compute the rows twice: once for the action, once for the checkpoint.)
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
