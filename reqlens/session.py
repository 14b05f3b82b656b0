"""Working folders of a job.

Jobs that write (zones, reports, stream checkpoints) put their output under a
working root. Unless a caller gives one, the root is the folder the cluster
names in ``spark.checkpoint.dir``, which must be shared storage on a cluster, or
else a folder of the session's warehouse.

Every run takes a new, uniquely named sub-folder, so runs never overwrite each
other's output or stream checkpoints.
"""

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, by default under its warehouse."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the session's checkpoint folder."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A new folder for one run of ``job`` under ``root`` or the checkpoint folder."""
    base = (root or checkpoint_root(spark)).rstrip("/")
    return f"{base}/{job}/{uuid.uuid4().hex}"
