"""Session settings and shared storage locations."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: zoneless timestamps are read without a shift,
# adaptive execution re-plans joins and shuffles at runtime (broadcast only
# after the planner has measured a side, skew splitting, partition coalescing).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "kiln", **conf: str) -> SparkSession:
    """Return a session with the settings above plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on for this session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql.") and not key.startswith("spark.sql.parquet.infer"):
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A location under the cluster's shared checkpoint folder.

    Streaming checkpoints, merge logs and materialized tables go here, so that
    every executor sees them and they survive the loss of any one machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A single-machine session: its own disk is the shared storage.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kiln-"))
        base = spark.sparkContext.getCheckpointDir()
    return "/".join([base.rstrip("/"), "kiln", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused location under :func:`shared_dir` for one run."""
    return shared_dir(spark, *parts, uuid.uuid4().hex[:12])


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at the new location ``path`` and read it back.

    Reading the written table back cuts the lineage, so later stages and
    retries start from stored data instead of recomputing the plan. The write
    fails rather than replace anything already at ``path``.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
