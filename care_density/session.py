"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime re-planning,
# partition coalescing, skew-join splitting) and UTC timestamps, so hours and
# days of the request log do not depend on the machine's zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "care_density",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, exports and streaming state.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``), so every
    executor can reach it and lineage can be cut there with ``checkpoint()``.
    Only a local-mode session without one gets a fresh folder of its own; on
    a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="care-density-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")
