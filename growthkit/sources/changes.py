"""A table's history kept by its changes.

Copying a whole table every day stores the same rows again and again.  Here each load
adds only the rows whose number of copies differs from the load before:
``modified_at`` is the load's time and ``change`` the copies gained or lost.  A changed
row is its old form below 0 and its new form above 0, and a deleted one is below 0.
Adding up the changes to any time gives the table as it was then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthkit.functions.days import to_timestamp
from growthkit.sources.sinks import align_to_schema, path_exists
from growthkit.sources.snapshots import load_time

OWN = ("modified_at", "change")


def _time(at) -> Column:
    return F.lit(to_timestamp(at)).cast("timestamp")


def rows_at(history: DataFrame, at=None) -> DataFrame:
    """The distinct rows of the table as of the last load up to ``at`` (default: the newest), with their ``copies``."""
    known = history if at is None else history.where(F.col("modified_at") <= _time(at))
    row = [c for c in history.columns if c not in OWN]
    return known.groupBy(*row).agg(F.sum("change").alias("copies")).where("copies > 0")


def table_at(history: DataFrame, at=None) -> DataFrame:
    """The whole table as of the last load up to ``at``, repeated rows included."""
    rows = rows_at(history, at)
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copy", "copies")


def append_changes(table: DataFrame, history_path: str, at: dt.datetime | str | None = None) -> DataFrame:
    """Add one load of ``table`` to the history and return its changes.

    Old and new rows meet in one aggregation, so the table is shuffled once and only
    changes are written.  An equal load adds no rows.  Running a load again, also after
    a stop, adds what is missing.  Loads must come in the order of time; the columns of
    the history win over those of a later load.
    """
    spark, at = table.sparkSession, load_time(at)
    row = [c for c in table.columns if c not in OWN]
    counted = table.select(*row, F.lit(1).cast("bigint").alias("change"))
    if path_exists(spark, history_path):
        history = spark.read.parquet(history_path)
        if not history.where(F.col("modified_at") > _time(at)).isEmpty():
            raise ValueError(f"the history already holds a load after {at.isoformat()}")
        row = [c for c in history.columns if c not in OWN]
        counted = align_to_schema(counted, history.select(*row, "change").schema) \
            .unionByName(history.select(*row, (-F.col("change")).alias("change")))
    changes = counted.groupBy(*row).agg(F.sum("change").alias("change")).where("change <> 0")
    changes.select(_time(at).alias("modified_at"), *row, "change").write.mode("append").parquet(history_path)
    return spark.read.parquet(history_path).where(F.col("modified_at") == _time(at))
