"""Where the library keeps checkpoints and the tables it writes.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``, and jobs that need it fail when that is unset: the
library never picks a folder of its own. An explicit ``tillroll.tablesDir`` setting
overrides the table location.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession

TABLES_DIR_KEY = "tillroll.tablesDir"
# Version of the stored layout (tables, feed state, stream output). A new
# layout gets a new folder, so it never reads state written in an older one.
LAYOUT_VERSION = "v6"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current is None and configured:
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    if current is None:
        raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all "
                           "executors share; checkpoints and written tables go there.")
    return configured or posixpath.dirname(current.rstrip("/"))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes sure ``Dataset.checkpoint`` has a reliable target."""
    checkpoint_root(spark)


def tables_root(spark: SparkSession) -> str:
    explicit = spark.conf.get(TABLES_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    return posixpath.join(checkpoint_root(spark).rstrip("/"), "tillroll-tables")


def dataset_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables derived from one input folder.

    Outputs of different inputs never overwrite each other.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return posixpath.join(tables_root(spark), LAYOUT_VERSION, key)
