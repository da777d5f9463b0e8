"""Shared storage locations for intermediate and output data.

Jobs that write tables, folders or checkpoints take explicit paths. When a
caller has no path of its own, folders are created under the session's
checkpoint directory (``spark.checkpoint.dir``), which on a cluster is shared
storage. Only a session on a single machine may leave that unset; folders are
then created under its SQL warehouse directory.
"""

import uuid

from pyspark.sql import SparkSession


def _checkpoint_dir(spark: SparkSession):
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        require_single_machine(sc.master)
    return conf or None


def require_single_machine(master: str) -> None:
    """Raise an error on a cluster, where folders of one machine are out of reach for the others."""
    if master != "local" and not master.startswith("local["):
        raise ValueError("spark.checkpoint.dir is not set: it has to name a folder on storage that all machines share")


def base_dir(spark: SparkSession) -> str:
    """Root folder for this library's outputs in the current session."""
    found = _checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; set under the warehouse only when unset."""
    found = _checkpoint_dir(spark)
    if not found:
        found = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(found)
    return found


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path (not created) for one run's output."""
    return f"{base_dir(spark)}/domstat/{name}-{uuid.uuid4().hex[:12]}"
