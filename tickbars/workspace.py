"""Where jobs keep checkpoints, staged outputs and stream sinks.

On a cluster this must be shared storage that survives the loss of any
executor, so the root is the folder the session names in ``spark.checkpoint.dir``
(or the one set with ``SparkContext.setCheckpointDir``).  Each run takes a
fresh, uniquely named sub-folder so that reruns never pick up old state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to storage every executor can reach."
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder path for one run of ``job`` under the checkpoint root.

    Nothing is created here; Spark's writers and stream checkpoints create the
    folders they need on whatever file system the path names.
    """
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"
