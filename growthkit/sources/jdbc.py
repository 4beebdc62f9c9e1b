"""Reading the operational database over JDBC.

:func:`read_table` copies a whole table; :func:`read_query` runs a query
inside the database (which then does the filtering and joining) and reads
its result.  Both read in parallel when given a numeric or date
``partition_column`` with bounds: Spark issues one range query per
partition, so executors pull disjoint slices at once instead of one
connection reading everything.  Filters on the returned DataFrame that the
source can evaluate (``=``, ``IN``, comparisons) are pushed into the SQL
sent to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _reader(spark: SparkSession, url: str, properties: dict | None, fetch_size: int):
    r = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r


def _partitioned(reader, partition_column, lower_bound, upper_bound, num_partitions):
    if partition_column is None:
        return reader
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
    return (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower_bound=None, upper_bound=None,
               num_partitions: int | None = None, fetch_size: int = 10000) -> DataFrame:
    """A whole database table as a DataFrame, read in parallel slices when partitioned."""
    reader = _reader(spark, url, properties, fetch_size).option("dbtable", table)
    return _partitioned(reader, partition_column, lower_bound, upper_bound, num_partitions).load()


def read_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None,
               partition_column: str | None = None, lower_bound=None, upper_bound=None,
               num_partitions: int | None = None, fetch_size: int = 10000) -> DataFrame:
    """The result of ``sql`` run inside the database, as a DataFrame.

    Spark's ``query`` option cannot be combined with partitioning, so a
    partitioned read wraps the query as a derived table instead.
    """
    reader = _reader(spark, url, properties, fetch_size)
    if partition_column is None:
        return reader.option("query", sql).load()
    reader = reader.option("dbtable", f"({sql}) query_result")
    return _partitioned(reader, partition_column, lower_bound, upper_bound, num_partitions).load()
