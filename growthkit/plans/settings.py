"""Views of the settings history: compaction, change log, validity intervals, point-in-time lookup.

The history holds one row per setting per load, so one setting's rows grow
with the data.  Ordered scans therefore run per setting *and day* (see
:mod:`growthkit.operators.sequence`), never with a whole setting in one task.
Values are copied as text and never parsed; names are case-sensitive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.functions.days import to_timestamp, ts_utc_day
from growthkit.operators.sequence import neighbour_in_order, running_max_in_order
from growthkit.session import fingerprint, work_path
from growthkit.sources import tables as T
from growthkit.sources.sinks import Stages, write_table


def _loads(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("meta_name", "meta_value", "modified_at",
                            ts_utc_day("modified_at").alias("day"))


def snapshot_daily_compaction(snapshots: DataFrame) -> DataFrame:
    """One row per setting and UTC day: the day's last load and the number of loads.

    A plain aggregation: each task keeps one candidate per setting and day
    before anything is shuffled.
    """
    return (_loads(snapshots).groupBy("meta_name", "day")
            .agg(F.max(F.struct("modified_at", "meta_value")).alias("last"), F.count("*").alias("loads"))
            .select("meta_name", "day", F.col("last.meta_value").alias("meta_value"),
                    F.col("last.modified_at").alias("modified_at"), "loads"))


def _with_previous_value(snapshots: DataFrame) -> DataFrame:
    x = neighbour_in_order(_loads(snapshots), ["meta_name"], "modified_at", "day", ["meta_value"], "prev_")
    changed = ~F.col("prev_exists") | ~F.col("meta_value").eqNullSafe(F.col("prev_meta_value"))
    return x.withColumn("starts_run", changed)


def meta_value_changes(snapshots: DataFrame) -> DataFrame:
    """Each load whose value differs from the setting's previous load, plus each first load.

    NULL equals NULL and differs from any text, including empty text.
    Repeated copies of one load appear once.
    """
    x = _with_previous_value(snapshots)
    return x.where("starts_run").select(
        "meta_name", "modified_at", "meta_value",
        F.when(F.col("prev_exists"), F.col("prev_meta_value")).alias("previous_value"))


def meta_value_intervals(snapshots: DataFrame) -> DataFrame:
    """Validity intervals: one row per run of consecutive loads with an unchanged value.

    ``valid_to`` is the start of the next run (NULL for the last);
    ``loads`` counts the history rows of the run.
    """
    # Both intermediate results are read several times below; they are
    # written once as tables instead of being recomputed per read.
    with Stages(snapshots.sparkSession, "intervals") as stages:
        x = stages.keep(_with_previous_value(snapshots), "flagged_loads")
        x = running_max_in_order(x, ["meta_name"], "modified_at", "day",
                                 F.when(F.col("starts_run"), F.col("modified_at")), "valid_from")
        runs = (x.groupBy("meta_name", "valid_from")
                 .agg(F.count("*").alias("loads"), F.max("meta_value").alias("meta_value"))
                 .withColumn("day", ts_utc_day("valid_from")))
        runs = neighbour_in_order(stages.keep(runs, "value_runs"), ["meta_name"], "valid_from", "day",
                                  ["valid_from"], "next_", "next")
        return stages.result(runs.select("meta_name", "meta_value", "valid_from", F.col("next_valid_from").alias("valid_to"),
                                         "loads"))


def meta_values_as_of(snapshots: DataFrame, at) -> DataFrame:
    """Each setting's value as last loaded at or before ``at``; settings loaded only later are absent."""
    ts = to_timestamp(at)
    return (snapshots.where(F.col("modified_at") <= F.lit(ts))
            .groupBy("meta_name").agg(F.max(F.struct("modified_at", "meta_value")).alias("last"))
            .select("meta_name", F.col("last.meta_value").alias("meta_value"),
                    F.col("last.modified_at").alias("modified_at")))


# --- jobs over a folder of tables ---------------------------------------------

def snapshot_daily_compaction_job(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the compacted history partitioned by day and return it."""
    path = out_path or work_path(spark, "settings_daily", fingerprint(base_dir))
    # One row per setting and day: cluster each day's rows into one file.
    compacted = snapshot_daily_compaction(T.meta_snapshots(spark, base_dir)).repartition("day")
    return write_table(compacted, path,
                       mode="overwrite", partition_by=["day"]) \
        .select("meta_name", "day", "meta_value", "modified_at", "loads")


def meta_value_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each load at which a setting's value changed, with the value before."""
    return meta_value_changes(T.meta_snapshots(spark, base_dir))


def meta_value_intervals_job(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the intervals, replacing the previous table, and return them."""
    path = out_path or work_path(spark, "settings_intervals", fingerprint(base_dir))
    return write_table(meta_value_intervals(T.meta_snapshots(spark, base_dir)), path, mode="overwrite")


def meta_values_as_of_job(spark: SparkSession, base_dir: str, at=None) -> DataFrame:
    """Settings as of ``at``; by default the end of the newest load day."""
    if at is None:
        next_day = T.default_report_day(spark, base_dir) + dt.timedelta(days=1)
        at = to_timestamp(next_day) - dt.timedelta(microseconds=1)
    return meta_values_as_of(T.meta_snapshots(spark, base_dir), at)
