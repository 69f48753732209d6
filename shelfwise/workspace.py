"""Where jobs write the tables they publish and the data they stage.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees it and it survives the loss of
any one machine. Each run takes a fresh sub-folder; nothing here deletes data.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    When a local session has none, one is made in the machine's temporary area
    and recorded on the session; a cluster session without one is an error,
    because a machine-local folder would not be visible to the executors.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs")
    local = tempfile.mkdtemp(prefix="shelfwise-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job under the shared root."""
    return f"{shared_root(spark)}/shelfwise/{label}-{uuid.uuid4().hex[:12]}"


class Lake:
    """Layered table locations (raw, staging, marts, ...) under one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Lake":
        return cls(new_run_dir(spark, label))
