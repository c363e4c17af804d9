"""Session-level helpers: where a job may write its intermediate tables.

Jobs that publish tables or cut lineage write under the shared folder that the
cluster names in ``spark.checkpoint.dir``.  On a cluster that folder is a shared
file system (HDFS, S3, ...), so every executor can read what another wrote and a
lost executor does not lose data.  Only a local-mode session without the setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).  When
    it is unset and the session runs in local mode, a private temporary folder is
    created and registered as the checkpoint directory; a cluster session without
    the setting is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can read"
        )
    folder = tempfile.mkdtemp(prefix="mercato-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a directory; return the shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/mercato/{label}-{uuid.uuid4().hex[:12]}"
