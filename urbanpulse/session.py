"""Session-level helpers: where jobs may write, and cutting long lineage.

Jobs that persist intermediate or final tables write under the shared folder
the cluster names in ``spark.checkpoint.dir``.  Each run takes a fresh
sub-folder, so nothing is ever cleaned up by deleting paths.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context or from ``spark.checkpoint.dir``.  Only a
    local session without one (a test, a laptop) gets a fresh temporary
    folder; a cluster session must name a shared folder itself.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote session exposes no context: use the setting as given.
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        return found.rstrip("/")
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    local = tempfile.mkdtemp(prefix="urbanpulse-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/urbanpulse/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back.

    Cuts lineage at a stage boundary so a lost executor only recomputes from
    the written table, and lets several answers share one parse.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
