"""Shared storage for intermediate tables and stream state.

Costly results (model responses) and stream checkpoints must live on storage
every executor can reach and that outlives any one executor. The cluster
names that folder in ``spark.checkpoint.dir``; this module reads it from the
session. Only a single-machine ``local`` session without the setting gets a
private folder of its own, since there the local disk is the shared disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises ``RuntimeError`` on a cluster session without
    ``spark.checkpoint.dir``: a machine-local folder would lose data when an
    executor is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    sc = spark.sparkContext
    set_by_context = sc._jsc.sc().getCheckpointDir()
    if set_by_context.isDefined():
        return set_by_context.get()
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared "
            "storage that every executor can reach"
        )
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="pairsmith-")
    return _LOCAL_ROOTS[app]


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A fresh, unused path under the shared folder for one table or stream."""
    return os.path.join(shared_root(spark), kind, uuid.uuid4().hex)


def save_and_reload(df, kind: str):
    """Write ``df`` once to a fresh shared path and return a scan of it.

    Cuts the lineage of costly steps such as inference: later actions read
    the saved rows instead of recomputing them, and a lost executor costs
    only the re-read of its files.
    """
    spark = df.sparkSession
    path = scratch_path(spark, kind)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _versions(spark: SparkSession, path: str, name: str = "") -> list[str]:
    """Folders ``version-N`` under ``path`` that hold a file ``name``, oldest first."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "version-*", name))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    paths = [f.getPath().getParent() if name else f.getPath() for f in found]
    return [str(p.toString()) for p in sorted(paths, key=lambda p: int(p.getName().split("-")[1]))]


def next_version(spark: SparkSession, path: str) -> str:
    """The folder for the next version of the table at ``path``. Writing it replaces
    the table for new readers once it is finished. A stopped write changes nothing,
    running readers keep their files, and older versions are left to their owner."""
    taken = _versions(spark, path)
    return os.path.join(path, f"version-{int(taken[-1].rsplit('-', 1)[1]) + 1 if taken else 0}")


def latest_version(spark: SparkSession, path: str) -> str:
    """The newest finished version of the table at ``path``."""
    if not (finished := _versions(spark, path, "_SUCCESS")):
        raise FileNotFoundError(f"{path} holds no finished version")
    return finished[-1]
