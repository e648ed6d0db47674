"""Session settings, table lookup and the shared work folder.

Jobs take a *data folder* holding one Parquet table per name
(``<folder>/<name>.parquet``) and find their scratch space under the
cluster's ``spark.checkpoint.dir``, which must be shared storage on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_LOCAL_DIRS: dict[str, str] = {}

# Settings the jobs rely on: UTC timestamps, adaptive execution (partition
# coalescing and skew splitting at run time).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "xmlshred", **conf) -> SparkSession:
    """A session with the recommended settings plus ``conf`` (pass dotted keys
    with ``**{"spark.x.y": v}``)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """A session of the same application in which column names count by case, so
    that a table may hold ``Note`` and ``note``. The caller's session stays as it is."""
    own = spark.newSession()
    own.conf.set("spark.sql.caseSensitive", "true")
    return own


def session_like(spark: SparkSession, **conf) -> SparkSession:
    """A session of the same application with the caller's settings, apart from those in ``conf``."""
    own = spark.newSession()
    for k, v in {**spark.conf.getAll, **conf}.items():
        if own.conf.isModifiable(k):
            own.conf.set(k, v)
    return own


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reads the session setting; on a cluster it must be set to shared storage.
    Only a local-mode session (one machine, nothing to share) without the
    setting gets a fresh temporary folder. The SparkContext's own checkpoint
    folder is pointed there too, so ``DataFrame.checkpoint()`` writes to the
    same place."""
    sc = spark.sparkContext
    d = spark.conf.get(CHECKPOINT_CONF, None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for intermediate tables")
        d = _LOCAL_DIRS.get(sc.applicationId)
        if d is None:
            d = _LOCAL_DIRS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="xmlshred-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(d)
    return d


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one run of one job."""
    return os.path.join(checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
