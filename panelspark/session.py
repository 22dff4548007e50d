"""Session helpers: where jobs keep their stage tables.

Stage outputs (share tables, panels, model tables) are written as Parquet under
the shared folder that the cluster names in ``spark.checkpoint.dir``; the same
folder serves ``DataFrame.checkpoint``.  A job never invents a local folder: if
the setting is missing it stops with an error that says so.
"""

from __future__ import annotations

import hashlib
import posixpath
from urllib.parse import quote

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for stage tables and checkpoints."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors "
        "(for example an object-store or HDFS path) before running panelspark jobs"
    )


def stage_path(spark: SparkSession, tables_dir: str, job: str, table: str) -> str:
    """Folder of one stage table of one job run on one input folder.

    The input folder is part of the path, so runs on different inputs never
    replace each other's tables.  A rerun on the same inputs replaces its earlier
    output, so a result of the earlier run can no longer be read; to keep both,
    give each run a name in the session setting ``spark.panelspark.run``."""
    inputs = tables_dir.rstrip("/")
    tag = f"{posixpath.basename(inputs)}-{hashlib.sha1(inputs.encode()).hexdigest()[:10]}"
    run = spark.conf.get("spark.panelspark.run", "")
    folder = f"{tag}/run-{quote(run, safe='')}" if run else tag
    return f"{shared_dir(spark)}/panelspark/{folder}/{job}/{table}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at :func:`shared_dir` when nothing else did."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/panelspark/_checkpoints")
