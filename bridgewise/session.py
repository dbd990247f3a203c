"""Session helpers: the shared checkpoint folder and scratch tables.

Iterative jobs cut their lineage with reliable checkpoints or written tables in
the folder named by ``spark.checkpoint.dir``.  On a cluster that folder must be
shared storage; it is read from the session.  Only a local-mode session without
the setting gets a private folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bridgewise-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder on shared storage"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run's table."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/bridgewise-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` (eagerly) so later stages do not replay its lineage.

    Reliable checkpoints live in the shared checkpoint folder and survive the
    loss of the executors that computed them.  Writing a reliable checkpoint
    runs a second job over the same partitions, so ``df`` is persisted (memory,
    spilling to disk) for the length of the write; otherwise that job would
    recompute the whole lineage.  The copy is released once the files exist.
    """
    checkpoint_root(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist(blocking=False)


def conf_int(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, None)
    return default if value in (None, "") else int(value)


def default_parallelism(spark: SparkSession) -> int:
    return max(1, int(spark.sparkContext.defaultParallelism))


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``bridgewise`` importable in Python workers (once per SparkContext).

    Only the Arrow-batch operators run Python inside tasks.  When the package is
    installed on every node, set ``bridgewise.shipPackage=false`` to skip this.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED or spark.conf.get("bridgewise.shipPackage", "true") == "false":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="bridgewise-pkg-"), "bridgewise.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
