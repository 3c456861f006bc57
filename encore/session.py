"""Where jobs keep their outputs, and a session for running jobs locally."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It is read from the session (``spark.checkpoint.dir`` or a folder set with
    ``setCheckpointDir``). Only a local session without one gets a fresh
    temporary folder; on a cluster the setting is required, because a
    machine-local folder would not survive an executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="encore-"))
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's outputs inside the shared folder."""
    return os.path.join(shared_dir(spark), "encore", *parts)


def local_session(app_name: str = "encore", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def run_key(*parts: str) -> str:
    """A short stable folder name for the inputs a job ran on."""
    import hashlib

    return hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:12]


#: The tables that jobs read.
INPUTS = ("train_listens", "test_listens", "user_factors", "track_factors", "track_dictionary", "trial_results")


def input_key(spark: SparkSession, tables_dir: str, *settings, tables: tuple[str, ...] = INPUTS) -> str:
    """A folder name for work on the present state of some tables with some settings.

    It changes when a file of a table is added, removed or written again, so
    saved work is reused only for the input it was made from. Only the files'
    names, lengths and times are read.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables_dir)
        .where(F.col("path").rlike(f"/({'|'.join(tables)})[.]parquet"))
        .select("path", "length", F.unix_micros("modificationTime").alias("time"))
    )
    state = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "time").cast("decimal(38,0)"))).first()
    return run_key(tables_dir, *map(str, state), *map(repr, settings))


def ship_with_tasks(module) -> None:
    """Send the code of ``module`` along with every task that calls into it.

    Functions that run inside Pandas UDFs are then serialized by value, so
    executors run them without this package being installed there.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
