"""Stored report queries: load SQL text from storage and run it on Spark.

A template is Spark SQL text kept in a file (any file system Spark reads),
referring to its input tables as ``{name}`` and to its parameters as named
markers such as ``:as_of``.  Tables are bound from DataFrames and parameters
from values, so no text is pasted into the query: Spark parses, plans and
runs it like any other DataFrame.  Editing the stored text changes the
report without changing code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_template(spark: SparkSession, path: str) -> str:
    """The whole text of a stored query, read through Spark."""
    row = spark.read.text(path, wholetext=True).first()
    if row is None:
        raise FileNotFoundError(path)
    return row[0]


def run_template(spark: SparkSession, text: str, tables: dict[str, DataFrame], **params) -> DataFrame:
    """Run template text with ``tables`` bound to ``{name}`` references and ``params`` to ``:name`` markers."""
    return spark.sql(text, args=params or None, **tables)


def run_stored(spark: SparkSession, path: str, tables: dict[str, DataFrame], order_by: list[str] | None = None,
               ascending: bool = True, **params) -> DataFrame:
    """Load a stored query, run it, and optionally sort the result by caller-chosen columns.

    Missing values sort last either way.
    """
    df = run_template(spark, load_template(spark, path), tables, **params)
    if order_by:
        keys = [F.col(c).asc_nulls_last() if ascending else F.col(c).desc_nulls_last() for c in order_by]
        df = df.orderBy(*keys)
    return df
