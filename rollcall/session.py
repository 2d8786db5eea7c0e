"""Spark session settings and the shared working folder for jobs that write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# The site clock: a scan's day is its calendar date in this zone.
SITE_TIME_ZONE = "UTC"

# Settings every job relies on: one site time zone (a scan's day is its date
# in this zone), adaptive execution for runtime join and skew decisions.
BASE_CONF = {
    "spark.sql.session.timeZone": SITE_TIME_ZONE,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rollcall",
                  conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_site_zone(spark: SparkSession, zone: str = SITE_TIME_ZONE) -> None:
    """Make day boundaries (``to_date``, day windows) follow the site clock."""
    if spark.conf.get("spark.sql.session.timeZone", None) != zone:
        spark.conf.set("spark.sql.session.timeZone", zone)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present: jobs that cut lineage, keep
    streaming checkpoints or write intermediate tables put them there. A
    local session without the setting gets a fresh temporary folder, which
    is then recorded in the session so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="rollcall-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path
