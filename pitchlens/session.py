"""Session-level helpers: where jobs keep intermediate tables.

Jobs that reuse a result several times, or hand it between stages, cut
its lineage by writing it to the shared folder the cluster names in
``spark.checkpoint.dir``. A lost executor then costs a re-read, not a
recomputation from the raw deliveries. The library never picks a
machine-local folder: the setting comes from the session.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, or None when unset."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if root:
        return root
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one job's stored output.

    It lies under the shared checkpoint folder, or under the session's
    table warehouse when no checkpoint folder is set.
    """
    root = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return posixpath.join(root.rstrip("/"), "pitchlens", f"{name}-{uuid.uuid4().hex}")


def stable(df: DataFrame) -> DataFrame:
    """``df`` materialised once for repeated use.

    Checkpointed to the shared folder when the session names one, which
    also cuts lineage; otherwise kept in memory and on local disk.
    """
    if checkpoint_root(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
