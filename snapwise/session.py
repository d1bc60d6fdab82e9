"""Session-level settings the jobs read: shared scratch and warehouse folders.

Jobs never invent machine-local paths. Scratch data (checkpoints, streaming
state, intermediate tables) lives under the folder the cluster names in
``spark.checkpoint.dir``. Written tables go to ``snapwise.warehouse.dir`` when
set, else to a ``warehouse`` folder beside the checkpoints.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "snapwise.warehouse.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    session without one cannot run jobs that cut lineage, so this fails
    loudly instead of falling back to a local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running snapwise jobs"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/snapwise-{purpose}-{uuid.uuid4().hex[:12]}"


def warehouse_root(spark: SparkSession, source: str | None = None) -> str:
    """Folder where marts and raw tables are written.

    When ``source`` is given, tables built from different input folders are
    kept apart under a short digest of that folder's path.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None) or f"{checkpoint_root(spark)}/warehouse"
    root = root.rstrip("/")
    if source is None:
        return root
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{root}/{digest}"
