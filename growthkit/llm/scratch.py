"""Intermediate tables of one run, in the shared folder that the cluster names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from growthkit.session import work_path


class Scratch:
    """Writes intermediate results as Parquet under ``spark.checkpoint.dir`` and reads them back.

    That cuts the lineage: when an executor is lost, Spark recomputes from the
    table.  ``drop`` deletes a table of this run once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = work_path(spark, name, uuid.uuid4().hex)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
