"""Landed tables and the shared work folder."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.

    Landed tables, stream checkpoints and helper tables go there because every
    executor must see them. A session without the setting is an error: a
    machine-local folder would scatter the files over the cluster."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_folder(spark).rstrip("/"), "barsmith", job, uuid.uuid4().hex)
