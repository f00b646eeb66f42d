"""Where jobs keep the tables they write.

Tables go under the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir`` or the context's checkpoint directory).  Only when
none is set, as in local tests, does this module set one of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint directory."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="revlake-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
