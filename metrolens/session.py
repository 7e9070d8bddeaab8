"""Session helpers: a tuned local session for tests and tools, and the shared
folders (checkpoints, output tables) a job reads from the session settings."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.metrolens.output.dir"


def build_session(master: str = "local[*]", app_name: str = "metrolens",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with AQE on, the UI off and wall-clock timestamps pinned to UTC."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, honouring ``spark.checkpoint.dir``.

    On a cluster the folder must be shared storage, so it is taken from the
    session.  Only when nothing is configured does it fall back to a folder
    under the SQL warehouse directory, which is shared storage on a cluster too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def output_root(spark: SparkSession) -> str:
    """Root folder for stored tables: ``spark.metrolens.output.dir`` or the warehouse.

    Like Spark's own tables, they need a folder that all executors share; a path
    doesn't tell whether it is one, as shared disks are mounted as local folders.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    return configured or _join(spark.conf.get("spark.sql.warehouse.dir"), "metrolens")


def dataset_output_dir(spark: SparkSession, data_dir: str) -> str:
    """Output folder for tables derived from one input folder; folders of equal names get different ones."""
    full = data_dir if ":" in data_dir else os.path.abspath(data_dir)
    full = "/" + full.removeprefix("file:").strip("/")
    name = f"{os.path.basename(full) or 'default'}-{zlib.crc32(full.encode()):08x}"
    return _join(output_root(spark), name)


def _join(base: str, leaf: str) -> str:
    return base.rstrip("/") + "/" + leaf
