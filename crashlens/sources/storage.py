"""Where jobs keep intermediate state: the cluster's shared checkpoint folder.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, and stateful
jobs keep stream checkpoints and maintained answers on shared storage.  The
folder comes from the session's ``spark.checkpoint.dir``.  Only when that is
unset is a checkpoint folder derived from the session's warehouse folder, so
that a plain session still works; a cluster should set ``spark.checkpoint.dir``
to shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_FALLBACK_SUBDIR = "_crashlens_checkpoints"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or derived, see above)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/{_FALLBACK_SUBDIR}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable; set a folder only if none is set.

    A Spark Connect session has no SparkContext on the client; there the
    server's ``spark.checkpoint.dir`` applies as configured.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        return shared_dir(spark)
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_dir(spark)}/rdd"
    sc.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"
