"""Intermediate tables of one job, kept in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.store import ensure_checkpoint_dir, materialize, remove_staged


class Scratch:
    """A folder of its own under ``spark.checkpoint.dir`` for one run of one job.

    A kept table has no lineage before it: when an executor is lost, Spark
    reads the files again instead of repeating the steps that made them. The
    tables that a returned DataFrame still reads stay until the folder is
    cleaned by whoever runs the cluster.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{ensure_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"

    def keep(self, table: DataFrame, name: str) -> DataFrame:
        return materialize(table, f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables of this run that nothing reads any more."""
        for name in names:
            remove_staged(self.spark, f"{self.folder}/{name}")
