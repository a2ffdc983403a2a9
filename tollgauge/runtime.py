"""Session-level helpers: where jobs write, and size-checked broadcasts."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "spark.tollgauge.outputDir"


def shared_root(spark: SparkSession) -> str:
    """Folder that every executor can reach.

    Uses ``spark.tollgauge.outputDir`` when set, else the cluster's
    ``spark.checkpoint.dir``.  Only a local-mode session without either setting
    falls back to a fresh folder on this machine, since there the driver is the
    only executor.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "") or ""
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tollgauge-")
        spark.conf.set(OUTPUT_DIR_CONF, root)
        return root
    raise RuntimeError(
        f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder shared by the cluster"
    )


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, under the shared root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/tollgauge/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: reuse the cluster setting when present.

    A session without a local SparkContext (Spark Connect) relies on the server's
    ``spark.checkpoint.dir``.
    """
    try:
        sc = spark.sparkContext
    except PySparkNotImplementedError:
        return
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or f"{shared_root(spark)}/tollgauge/_checkpoints")


_SIZE_CHECKS: dict[tuple[int, int, int, int], bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint for a dimension whose row count is checked first.

    Above ``max_rows`` the frame is returned unhinted so that the planner falls back
    to a shuffled join instead of shipping an unbounded table to every executor.
    The check runs once per session, plan (``semanticHash``), set of input files and
    bound, so a table that gained files is counted again.
    """
    key = (id(df.sparkSession), df.semanticHash(), hash(frozenset(df.inputFiles())), max_rows)
    small = _SIZE_CHECKS.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        _SIZE_CHECKS[key] = small
    return F.broadcast(df) if small else df
