"""Session settings and the shared work area.

Jobs that write intermediate or result tables take their folder from the
cluster's ``spark.checkpoint.dir`` (a shared, fault-tolerant file system), so
lineage can be cut with ``checkpoint()`` or a written table that survives the
loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Folder chosen for a local session without the setting, per application id.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When the setting is missing the session must be local (tests, notebooks);
    a fresh local folder is then created and registered. On a cluster a missing
    setting is an error, as a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs on a cluster")
        root = _LOCAL_ROOTS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="encore-checkpoints-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_area(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/encore/{job}/{uuid.uuid4().hex}"
