"""Snapshot loads: copy an operational table into a stamped, append-only history.

The nightly job copies the whole live settings table into its history before
reporting, so the download report can compare today's counters with
yesterday's.  Every row of one load carries the same load time
(``modified_at``); loads are appended as Snappy Parquet and never rewrite
earlier files.  The history can be registered as a catalog table, whose
schema wins when the source drifts: history columns missing from the source
are NULL, source columns missing from the history are dropped.

A load is identified by its stamp: each function returns the rows it
appended, read back from the history by that stamp, so the result is what
the history durably holds.  The stamp is fixed on the driver before the
write (never ``current_timestamp()`` evaluated twice).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from growthkit.functions.days import to_timestamp, ts_utc_day
from growthkit.sources.sinks import align_to_schema, path_exists, register_table, stage_table

SETTINGS_HISTORY_SCHEMA = StructType([StructField("meta_name", StringType()),
                                      StructField("meta_value", StringType()),
                                      StructField("modified_at", TimestampType())])
SNAPSHOT_DATE = StructField("snapshot_date", DateType())
ACCOUNT_HISTORY_SCHEMA = StructType([StructField("uuid", StringType()), StructField("created_at", LongType()),
                                     StructField("reg_platform", StringType()), StructField("status", IntegerType()),
                                     StructField("mobile", StringType()), StructField("email", StringType()),
                                     StructField("modified_at", TimestampType()), SNAPSHOT_DATE])


def load_time(at=None) -> dt.datetime:
    """The stamp of a load: ``at`` as an aware UTC datetime, or now."""
    return to_timestamp(at) if at is not None else dt.datetime.now(dt.timezone.utc)


def stamp(df: DataFrame, at: dt.datetime, column: str = "modified_at") -> DataFrame:
    """Set ``column`` to the load time on every row, replacing a column of that name."""
    return df.withColumn(column, F.lit(load_time(at)).cast("timestamp"))


def history_schema(spark: SparkSession, path: str, table: str | None, default: StructType) -> StructType:
    """Schema of the registered table, else of the existing folder, else ``default``."""
    if table and spark.catalog.tableExists(table):
        return spark.table(table).schema
    if path_exists(spark, path):
        return spark.read.parquet(path).schema
    return default


def _loaded_at(spark: SparkSession, path: str, schema: StructType, at: dt.datetime) -> DataFrame:
    """The rows of a history that carry one stamp; of a history with a folder per day, only that day is read."""
    rows = spark.read.schema(schema).parquet(path).where(F.col("modified_at") == F.lit(at).cast("timestamp"))
    return rows.where(F.col("snapshot_date") == F.lit(at.astimezone(dt.timezone.utc).date())) \
        if "snapshot_date" in schema.fieldNames() else rows


def append_snapshot(df: DataFrame, path: str, at: dt.datetime, table: str | None = None,
                    partition_by: tuple[str, ...] = (), default_schema: StructType = SETTINGS_HISTORY_SCHEMA,
                    resume: bool = False) -> DataFrame:
    """Stamp ``df`` with ``at``, align it to the history schema and append it; return this load's rows.

    The table is written once, into the history, and read back from there.  An
    earlier load with the same stamp is known by its files and left out.
    ``resume`` completes a load that stopped part-way: only rows that the
    history does not yet hold under the stamp are appended.
    """
    spark, at = df.sparkSession, load_time(at)
    schema = history_schema(spark, path, table, default_schema)
    stamped = stamp(df, at)
    if "snapshot_date" in schema.fieldNames():
        stamped = stamped.withColumn("snapshot_date", ts_utc_day("modified_at"))
    rows, load, earlier = align_to_schema(stamped, schema), None, []
    if path_exists(spark, path):
        held = _loaded_at(spark, path, schema, at)
        earlier = [r[0] for r in held.select("_metadata.file_path").distinct().collect()]
        if resume and earlier:
            # The rows are compared with the history and returned, so they are kept as they are now.
            load = stage_table(rows, "load")
            rows = load.exceptAll(held)
    w = rows.write.mode("append").option("compression", "snappy")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    if table:
        register_table(spark, table, path, bool(partition_by))
    if load is not None:
        return load
    written = _loaded_at(spark, path, schema, at)
    if earlier:
        written = written.where(~F.col("_metadata.file_path").isin(earlier))
    return written.select(*schema.fieldNames())


def meta_snapshot_load(source: DataFrame, history_path: str, at=None, table: str | None = None) -> DataFrame:
    """Append one load of the whole settings table to an unpartitioned history."""
    return append_snapshot(source, history_path, load_time(at), table)


def meta_snapshot_load_partitioned(source: DataFrame, history_path: str, at=None,
                                   table: str | None = None) -> DataFrame:
    """Append one load into the history partition of its UTC day (``snapshot_date``).

    Appending adds files to the day's folder and never replaces a partition,
    so two loads on one day both remain; reports reading a few days prune the
    others by folder.
    """
    schema = StructType(SETTINGS_HISTORY_SCHEMA.fields + [SNAPSHOT_DATE])
    return append_snapshot(source, history_path, load_time(at), table, ("snapshot_date",), schema)


def users_snapshot_load(source: DataFrame, history_path: str, at=None, table: str | None = None) -> DataFrame:
    """Append the whole account table, stamped and partitioned by load day, to its history."""
    return append_snapshot(source, history_path, load_time(at), table, ("snapshot_date",),
                           ACCOUNT_HISTORY_SCHEMA)


# --- incremental loads -------------------------------------------------------

_RUN = "n bigint, state string, run string, since string, bookmark string"


def _last_run(spark: SparkSession, bookmark_path: str):
    """The newest entry of the run log: None, a ``begun`` run that has not finished, or a ``done`` one."""
    if not path_exists(spark, bookmark_path):
        return None
    return spark.read.json(bookmark_path, schema=_RUN).orderBy(F.desc_nulls_last("n"), F.desc("state"), F.desc("run")).first()


def _log_run(spark: SparkSession, bookmark_path: str, *values) -> None:
    spark.createDataFrame([values], _RUN).coalesce(1).write.mode("append").json(bookmark_path)


def meta_incremental_load(source: DataFrame, history_path: str, bookmark_path: str, at=None,
                          table: str | None = None, bookmark=None) -> DataFrame:
    """Append only the settings rows changed since the last committed load; return them.

    The bookmark is the highest ``updated_at`` taken so far.  A run logs its
    load time and new bookmark before it appends, and that it is done
    afterwards.  After a stop, the next run finishes the logged one: same rows,
    same load time, and only what the history lacks is appended.  On the first
    run every row is taken, including rows without ``updated_at``.  ``bookmark``
    takes the rows changed since a given time instead.
    """
    spark = source.sparkSession
    last = _last_run(spark, bookmark_path)
    resume = last is not None and last["state"] == "begun"
    ts = to_timestamp(last["run"]) if resume else load_time(at)
    since = last["since"] if resume else to_timestamp(bookmark).isoformat() if bookmark is not None \
        else None if last is None else last["bookmark"] or "none"
    taken = source
    if since is not None:
        taken = source.where(F.col("updated_at").isNotNull())
        if since != "none":
            taken = taken.where(F.col("updated_at") > F.lit(to_timestamp(since)))
    if resume and last["bookmark"]:
        taken = taken.where(F.col("updated_at").isNull() | (F.col("updated_at") <= F.lit(to_timestamp(last["bookmark"]))))
    if last is not None and not resume and last["run"] == ts.isoformat() and taken.isEmpty():
        # The same run again, after it finished: its rows are there already.
        return spark.read.parquet(history_path).where(F.col("modified_at") == F.lit(ts).cast("timestamp")) \
            .select(*SETTINGS_HISTORY_SCHEMA.fieldNames())
    n = (last["n"] or 0) + (not resume) if last is not None else 1
    mark = last["bookmark"] if resume else None
    if not resume:
        micros = taken.agg(F.unix_micros(F.max("updated_at"))).first()[0]
        if micros is not None:
            mark = (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)).isoformat()
        elif since not in (None, "none"):
            mark = since
        _log_run(spark, bookmark_path, n, "begun", ts.isoformat(), since, mark)
    appended = append_snapshot(taken, history_path, ts, table, resume=resume)
    _log_run(spark, bookmark_path, n, "done", ts.isoformat(), since, mark)
    return appended


def bookmark_value(spark: SparkSession, bookmark_path: str):
    """The committed bookmark (None before the first committed run)."""
    last = _last_run(spark, bookmark_path)
    value = None if last is None else last["since"] if last["state"] == "begun" else last["bookmark"]
    return to_timestamp(value) if value not in (None, "none") else None


# --- histories for jobs whose input folder is read-only ------------------------

def writable_history(spark: SparkSession, seed: DataFrame | None, path: str,
                     partition_by: tuple[str, ...] = ()) -> str:
    """A history folder at ``path``, seeded once with ``seed`` (the existing history) if it has none.

    Seeding is complete only when Spark's ``_SUCCESS`` marker exists; an
    interrupted seed is redone from scratch.
    """
    if not path_exists(spark, f"{path}/_SUCCESS"):
        if seed is None:
            return path
        w = seed.write.mode("overwrite").option("compression", "snappy")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
    return path
