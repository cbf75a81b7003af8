"""Where jobs put the files and tables they make.

On a cluster, intermediate results must live on storage every executor can
reach. The session's checkpoint folder (``spark.checkpoint.dir``) is that
shared place; jobs read it from the session and make a fresh sub-folder per
run, so a run never reuses or removes another run's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session, for run folders and checkpoints.

    Uses the SparkContext checkpoint folder when one is set, else the
    ``spark.checkpoint.dir`` setting. Without either, a local session uses its
    warehouse folder and a cluster raises.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir() or folder
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tripledger-{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Iterative jobs call this every few rounds so that plans stay short and a
    lost executor recomputes from the checkpoint, not from the first round.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(new_run_dir(spark, "checkpoints"))
    return df.checkpoint(eager=True)


def database_at(spark: SparkSession, database: str, run_dir: str) -> str:
    """Create ``database`` at ``run_dir`` when the session does not have it yet."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{run_dir}/{database}.db'")
    return database


def run_database(spark: SparkSession, label: str) -> str:
    """A new, empty database for one run of a job, stored in that run's own folder.

    Jobs that build tables only to return them use it, so they never touch
    the tables of lasting databases.
    """
    run = new_run_dir(spark, label)
    return database_at(spark, run.rsplit("/", 1)[1].replace("-", "_"), run)
