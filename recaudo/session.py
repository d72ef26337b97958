"""Spark session settings and the shared folder that jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic, UTC dates and adaptive execution
# (runtime coalescing, skew-join splitting and broadcast conversion).
#
# Joins carry no broadcast hints except where the small side has a bound fixed by
# the calendar. Spark broadcasts a side only when its size is known to be under
# the thresholds below: from file sizes when planning, and from the measured
# output of the finished shuffle stage at run time. Anything larger stays a
# shuffle join, split further where a key is skewed.
BROADCAST_LIMIT = "32MB"

DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": BROADCAST_LIMIT,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": BROADCAST_LIMIT,
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "recaudo",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder jobs write their tables, checkpoints and streaming
    state to, so that a lost executor or a restarted driver finds them again.

    It is ``spark.checkpoint.dir`` when the cluster names one, else the SQL warehouse
    folder. On a cluster that folder must not be a local path, which other machines
    would not see: ``ValueError`` is raised then.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith(("/", "file:")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        path = f"{warehouse.rstrip('/')}/recaudo-work"
    return path.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder below the shared folder, unique to one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
