"""Where runs keep their stores: under the shared folder named by ``spark.checkpoint.dir``.

The cluster names one shared checkpoint folder; every run takes a fresh
sub-folder of it and a fresh catalog database, so concurrent runs never
touch each other's tables.  The folder is read from the session; only a
single-machine session (``local`` master) without one gets a fresh
temporary folder, since there every executor shares the machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class NoCheckpointDirError(RuntimeError):
    """The session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellpress-checkpoint-"))
        found = sc.getCheckpointDir()
    if not found:
        raise NoCheckpointDirError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder shared by the cluster")
    return found.rstrip("/")


def run_root(spark: SparkSession, label: str = "run") -> tuple[str, str]:
    """A fresh folder and database name for one run."""
    tag = uuid.uuid4().hex[:16]
    return f"{checkpoint_root(spark)}/cellpress/{label}-{tag}", f"cellpress_{label}_{tag}"


def new_store(spark: SparkSession, label: str = "run", file_format: str = "parquet"):
    """A cell store in a fresh folder and database."""
    from cellpress.sinks.store import CellStore

    root, database = run_root(spark, label)
    return CellStore(spark, root, database, file_format)
