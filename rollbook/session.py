"""Spark session settings and shared storage locations.

Jobs that cut lineage or write intermediate tables use the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session (tests, a
laptop run) may fall back to a private scratch folder when that is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: UTC timestamps, adaptive execution (runtime
# broadcast conversion behind a size check, skew-join splitting, partition
# coalescing), input split sizes and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Documents are nested: one parquet row explodes into hundreds of rows, so
    # input splits are kept small (32 MB) to spread that work over more tasks,
    # and the open cost is low so that even a small archive uses every core.
    "spark.sql.files.maxPartitionBytes": str(32 * 1024 * 1024),
    "spark.sql.files.openCostInBytes": str(1024 * 1024),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "rollbook", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``driver_memory`` applies when this call starts the JVM; in local mode the
    driver also runs the tasks, so it is the memory of the whole job.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. A local-mode session with
    no setting gets one private folder per application, also used as the
    ``DataFrame.checkpoint`` folder. A cluster session without the setting is
    an error: a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="rollbook-")
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_ROOTS[app], "rdd"))
    return _LOCAL_ROOTS[app]


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the shared root for one run of one job."""
    return os.path.join(shared_root(spark), purpose, f"run-{uuid.uuid4().hex}")


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written once under the shared root and read back, so that later steps
    don't repeat their work and Spark knows their size."""
    path = os.path.join(new_run_dir(rows.sparkSession, purpose), "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
