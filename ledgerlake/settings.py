"""Where a job writes, and the run-wide constants it stamps on rows.

Paths are never hard-coded: a job writes under the lake folder named by the
session setting ``spark.ledgerlake.lakeDir`` or, when that is unset, under
the session's warehouse folder.  Lineage cuts and streaming checkpoints go
under ``spark.checkpoint.dir``, which on a cluster is a shared folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

LAKE_DIR_CONF = "spark.ledgerlake.lakeDir"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def lake_dir(spark: SparkSession, explicit: str | None = None) -> str:
    """Root folder of the bronze, silver and gold layers and the reports."""
    if explicit:
        return explicit
    conf = spark.conf.get(LAKE_DIR_CONF, None)
    if conf:
        return conf
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return _join(warehouse, "ledgerlake")


def layer_path(spark: SparkSession, layer: str, table: str, root: str | None = None) -> str:
    """Folder of one layer table, e.g. ``layer_path(spark, "silver", "clean_transactions")``."""
    return _join(lake_dir(spark, root), layer, table)


def output_path(spark: SparkSession, *parts: str, root: str | None = None) -> str:
    """Folder for reports, exports and model artifacts under the lake root."""
    return _join(lake_dir(spark, root), *parts)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, checkpoints go under the lake folder, which
    lives in the warehouse and so on shared storage as well; a machine-local
    temporary folder is never used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = _join(lake_dir(spark), "_checkpoints")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's work."""
    return _join(checkpoint_root(spark), "ledgerlake", f"{purpose}-{uuid.uuid4().hex}")


def load_time() -> _dt.datetime:
    """One load timestamp for every row a run writes (an aware UTC instant)."""
    return _dt.datetime.now(_dt.timezone.utc)
