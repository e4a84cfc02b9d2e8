"""Spark session and storage-location helpers.

Jobs that store tables write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach. The folder is read from the
session; it is only set here when the session has none, as in local tests.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins from runtime
# sizes, coalesces small shuffle partitions and splits skewed join partitions.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "loanlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when the session names none."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if d:
        return d
    return spark.sparkContext.getCheckpointDir()


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. A single-machine session that has none gets a
    fresh local one; on a cluster that is an error, as every executor would write to its
    own disk. The folder is also registered as the reliable checkpoint folder of the
    SparkContext."""
    d = shared_dir(spark)
    if not d:
        if not re.match(r"local($|\[)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        d = tempfile.mkdtemp(prefix="loanlens-")
        spark.conf.set("spark.checkpoint.dir", d)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path for stored tables under the shared folder."""
    return os.path.join(ensure_shared_dir(spark), "loanlens", *parts)


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return output_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def stage_path(spark: SparkSession, name: str = "stage") -> str:
    """A fresh folder for intermediate rows. Spark's driver deletes it when it ends, since
    DataFrames that were returned to the caller may read it until then."""
    path = run_path(spark, name)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(hadoop)
    files.deleteOnExit(hadoop)
    return path


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``. A store that can't be reached is an error, not
    a missing table."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def cut_lineage(df: DataFrame, **options: object) -> DataFrame:
    """Store ``df`` once as a Parquet table in a fresh folder under the shared
    checkpoint folder and return the stored table. ``options`` are the writer's.

    Later stages read the stored rows, with column pruning and filter pushdown,
    instead of recomputing the lineage, and a lost executor re-reads files rather
    than re-running the plan. The plan runs exactly once: an eager RDD checkpoint of
    an uncached DataFrame would run it a second time to write its files."""
    spark = df.sparkSession
    path = stage_path(spark)
    df.write.mode("overwrite").options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
