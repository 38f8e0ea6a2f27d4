"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library assumes; tune the partition counts per cluster.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or set by ``setCheckpointDir``).

    Jobs that must write intermediate tables or cut lineage put them here, never in a
    machine-local temporary folder.
    """
    d = None
    try:
        d = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    except Exception:
        d = None  # sessions without a local SparkContext (Spark Connect) only expose the conf
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d and spark.conf.get("spark.master", "").split("[")[0] == "local":
        # Driver and tasks share one machine here, so a folder of its own serves as shared storage.
        d = tempfile.mkdtemp(prefix="motorlake-")
        spark.sparkContext.setCheckpointDir(d)
    if not d:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a path every executor can reach"
        )
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/motorlake/{purpose}-{uuid.uuid4().hex[:12]}"
