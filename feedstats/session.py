"""Session settings the jobs rely on, and where they keep their own files."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Every timestamp in the feed is a UTC instant; zone-less JSON times mean UTC.
SESSION_TIME_ZONE = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job depends on, whatever session it is given.

    The session time zone decides how zone-less JSON times are read and how
    minutes and hours are cut, so it is fixed to UTC. Adaptive execution stays
    on so skewed joins are split and small shuffles coalesced at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only
    a local-mode session without one gets a fresh folder under the system
    temporary directory; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            # Make DataFrame.checkpoint() write to the same shared folder.
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running feed jobs")
    root = tempfile.mkdtemp(prefix="feedstats-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, under the checkpoint root.

    Each run gets its own folder, so reruns never read or overwrite the files
    of an earlier run.
    """
    base = checkpoint_root(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "feedstats", f"{job}-{uuid.uuid4().hex[:12]}")
