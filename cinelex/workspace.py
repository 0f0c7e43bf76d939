"""Where jobs keep the files they write: reports, tables, checkpoints.

Everything goes under the folder the session names in ``spark.checkpoint.dir``,
which on a cluster is shared storage every executor can reach. The library
never falls back to a machine-local folder; a session without the setting is an
error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared working folder."""
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not folder:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at storage shared by all executors"
        )
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
