"""Writing tables: Snappy Parquet folders, optionally registered in the catalog.

Writes go through Spark's commit protocol, so a failed job leaves no partial
output: an overwrite replaces the folder only when every task succeeded, and
with dynamic partition overwrite only the partitions the job wrote are
replaced.  Each function returns the written table read back, which is what
later jobs will see.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from growthkit.session import work_path

log = logging.getLogger(__name__)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] | list = (),
                table: str | None = None, replace_partitions: bool = False) -> DataFrame:
    """Write ``df`` as Snappy Parquet at ``path`` and return the table read back.

    ``replace_partitions`` (with ``mode="overwrite"`` and ``partition_by``)
    replaces only the partitions present in ``df``.  ``table`` registers or
    refreshes a catalog table over the folder.
    """
    w = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if partition_by:
        # Stated explicitly so the session's default cannot turn a full
        # rewrite into a partial one, or the reverse.
        w = w.option("partitionOverwriteMode", "dynamic" if replace_partitions else "static")
    w.parquet(path)
    spark = df.sparkSession
    if table:
        register_table(spark, table, path, bool(partition_by))
        return spark.table(table)
    return spark.read.parquet(path)


def register_table(spark: SparkSession, table: str, path: str, partitioned: bool = False) -> None:
    """Create a catalog table over a Parquet folder, or refresh the existing one."""
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order: missing ones NULL, extra ones dropped (with a warning).

    Keeps a registered history's schema when the source table drifts.
    """
    have = {f.name for f in df.schema.fields}
    extra = sorted(have - {f.name for f in schema.fields})
    if extra:
        log.warning("dropping columns not in the target schema: %s", ", ".join(extra))
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result as a Parquet table under the shared folder and read it back.

    Later steps that read a result several times then scan the table
    instead of recomputing its plan, and the lineage is cut there, so a lost
    executor recomputes from the table.  Each call writes a new folder under
    ``<spark.checkpoint.dir>/growthkit/stages``; the returned DataFrame reads
    it, so the folder is left in place.
    """
    spark = df.sparkSession
    path = work_path(spark, "stages", uuid.uuid4().hex, name)
    df.write.mode("errorifexists").option("compression", "snappy").parquet(path)
    return spark.read.parquet(path)


class Stages:
    """Intermediate tables of one computation, deleted when its ``with`` block ends.

    ``keep`` writes a step and reads it back, so that later steps scan a table:
    they never recompute it, and a join with it can be split when a key is very
    frequent.  ``result`` writes what outlives the block.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path = spark, work_path(spark, "stages", name, uuid.uuid4().hex)

    def __enter__(self) -> Stages:
        return self

    def __exit__(self, *error) -> None:
        self.drop("steps")

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        return write_table(df, f"{self.path}/steps/{name}", mode="errorifexists")

    def result(self, df: DataFrame) -> DataFrame:
        return write_table(df, f"{self.path}/result", mode="errorifexists")

    def drop(self, name: str) -> None:
        """Delete a table of this computation that nothing reads any more."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str | None = None) -> DataFrame:
    """Store ``df`` as a catalog table bucketed and sorted by ``key`` and return it.

    Tables bucketed on the same key with the same number of buckets join
    and group on that key without a shuffle: the platform reports then fold
    links per account and join them to the accounts in place.  Use the same
    ``buckets`` for the account table (``uuid``) and the link table
    (``user_id``).
    """
    w = df.write.mode("overwrite").option("compression", "snappy").bucketBy(buckets, key).sortBy(key)
    if path:
        w = w.option("path", path)
    w.saveAsTable(table)
    return df.sparkSession.table(table)
