"""Session defaults and the shared workspace for stored tables.

Stored tables (master, clean, CSV exports, stream sinks and their
checkpoints) go under the folder the cluster names in `spark.checkpoint.dir`,
which must be shared storage that every executor and the Spark driver can
reach.  The library never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here is designed for: adaptive execution re-plans joins
# at runtime (broadcast only when a shuffle stage proved small, split skewed
# partitions such as the hot product), and a zoneless UTC session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "orderlens", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Raises if the session has none: tables written to a machine-local folder
    would not survive the loss of the executor or host that wrote them.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before storing tables"
        )
    return path.rstrip("/")


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one stored table of this run."""
    return f"{workspace(spark)}/orderlens/{name}-{uuid.uuid4().hex}"
