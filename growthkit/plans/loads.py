"""Load jobs over a folder of tables.

The operational tables in the folder are the sources.  The folder itself is
treated as read-only, so each history these jobs append to lives under the
shared work folder (``spark.checkpoint.dir``), keyed by the source folder and
seeded once with the folder's existing settings history.  With ``history`` they
append to a given history instead, which the download report can read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthkit.functions.days import ts_utc_day
from growthkit.session import fingerprint, work_path
from growthkit.sources import snapshots as S
from growthkit.sources.slices import slice_table
from growthkit.sources import tables as T


def settings_history_path(spark: SparkSession, base_dir: str, partitioned: bool = False,
                          owner: str = "loads") -> str:
    """The writable settings history for a source folder, seeded with its history once.

    Each ``owner`` (a job) gets its own copy, so different jobs running at
    the same time never append into one folder.
    """
    kind = "meta_snapshots_by_day" if partitioned else "meta_snapshots"
    path = work_path(spark, "history", owner, kind, fingerprint(base_dir))
    seed = T.meta_snapshots(spark, base_dir).select("meta_name", "meta_value", "modified_at")
    if partitioned:
        seed = seed.withColumn("snapshot_date", ts_utc_day("modified_at"))
    return S.writable_history(spark, seed, path, ("snapshot_date",) if partitioned else ())


def _table_name(kind: str, base_dir: str) -> str:
    return f"{kind}_{fingerprint(base_dir)}"


def meta_snapshot_load_job(spark: SparkSession, base_dir: str, at=None, history: str | None = None) -> DataFrame:
    """Append one stamped load of ``meta_information`` to the settings history; return its rows."""
    path = history or settings_history_path(spark, base_dir)
    return S.meta_snapshot_load(T.meta_information(spark, base_dir), path, at,
                                table=None if history else _table_name("settings_history", base_dir))


def meta_snapshot_load_partitioned_job(spark: SparkSession, base_dir: str, at=None, history: str | None = None) -> DataFrame:
    """Append one stamped load into the day-partitioned settings history; return its rows."""
    path = history or settings_history_path(spark, base_dir, partitioned=True)
    return S.meta_snapshot_load_partitioned(T.meta_information(spark, base_dir), path, at,
                                            table=None if history else _table_name("settings_history_by_day", base_dir))


def users_snapshot_load_job(spark: SparkSession, base_dir: str, at=None) -> DataFrame:
    """Append one stamped copy of the account table to its day-partitioned history; return its rows."""
    path = work_path(spark, "history", "users", fingerprint(base_dir))
    return S.users_snapshot_load(T.users(spark, base_dir), path, at,
                                 table=_table_name("account_history", base_dir))


def meta_incremental_load_job(spark: SparkSession, base_dir: str, at=None, bookmark=None,
                              history: str | None = None) -> DataFrame:
    """Append the settings rows changed since ``bookmark`` (default: the last committed one); return them."""
    path = history or settings_history_path(spark, base_dir, owner="incremental")
    # Every history has its own log of runs.
    log = work_path(spark, "history", "incremental", "bookmarks", fingerprint(base_dir, *([history] if history else [])))
    return S.meta_incremental_load(T.meta_information(spark, base_dir), path, log, at, bookmark=bookmark)


def account_table_slices_job(spark: SparkSession, base_dir: str, slices: int = 16) -> DataFrame:
    """Read the account table in parallel slices of its key; return their bounds and numbers of rows."""
    return slice_table(lambda: T.users(spark, base_dir), "uuid", slices)
