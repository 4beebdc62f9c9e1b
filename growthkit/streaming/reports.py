"""Report measures kept current while rows arrive as streams.

* :func:`registrations_stream` — distinct new accounts per provider and day.
* :func:`download_max_stream` — each platform's highest daily download count.
* :func:`platform_users_stream` — distinct people per device platform, from a
  stream of device links joined to the fixed account table.

Late rows count whatever their delay, so no watermark drops state: the
de-duplication state holds one entry per distinct key, spread over the
state store's partitions.  Each function returns the streaming result; the
``*_job`` functions run it against a folder of tables until caught up and
return the result table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.functions import counters as C
from growthkit.functions.days import epoch_utc_day, ts_utc_day
from growthkit.functions.identity import COUNTED_DEVICE_TYPES, contact_key, platform_label
from growthkit.operators.measures import explode_counters
from growthkit.plans.reports import DEFAULT_PROVIDERS
from growthkit.session import fingerprint, work_path
from growthkit.sources import tables as T
from growthkit.streaming.runner import STATE_VERSION, run_until_caught_up, start_complete, table_stream


def registrations_stream(users: DataFrame, providers: Sequence[str] = DEFAULT_PROVIDERS) -> DataFrame:
    """Per provider and UTC day of registration: distinct non-NULL accounts (0 if only NULL keys).

    Registration times with no calendar day (beyond the year 9999, such as
    milliseconds stored by mistake) can be no report day; their rows are what
    :func:`rejected_registrations` returns.
    """
    rows = users.where(F.col("reg_platform").isin(list(providers)) & F.col("created_at").isNotNull()) \
        .select(F.col("reg_platform").alias("label"), epoch_utc_day("created_at").alias("day"), "uuid") \
        .where(F.col("day").isNotNull())
    return (rows.dropDuplicates(["label", "day", "uuid"])
                .groupBy("label", "day").agg(F.count("uuid").alias("registrations")))


def rejected_registrations(users: DataFrame, providers: Sequence[str] = DEFAULT_PROVIDERS) -> DataFrame:
    """Provider rows, unchanged, whose registration time has no calendar day."""
    return users.where(F.col("reg_platform").isin(list(providers)) & F.col("created_at").isNotNull()
                       & epoch_utc_day("created_at").isNull())


def _distinct_within_batches(rows: DataFrame) -> DataFrame:
    """Drop repeated rows within each Arrow batch, where they are read.

    A stream's own de-duplication shuffles every row first; this way an account with
    very many links sends only a few.
    """
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()

    return rows.mapInArrow(distinct, rows.schema)


def download_max_stream(snapshots: DataFrame, metric: str = C.DOWNLOADS_METRIC) -> DataFrame:
    """Per platform label and UTC day: the highest count (bad content never fails the stream)."""
    rows = snapshots.where(F.col("meta_name") == F.lit(metric)).select("modified_at", "meta_value")
    entries = explode_counters(rows, "meta_value", strict=False).where(F.col("downloads").isNotNull())
    return entries.groupBy("label", ts_utc_day("modified_at").alias("day")) \
        .agg(F.max("downloads").alias("max_downloads"))


def platform_users_stream(devices: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct people per platform over a stream of device links and the fixed account table.

    The links of each batch are joined to the active accounts; identities
    already seen in earlier batches are dropped by the de-duplication state.
    """
    accounts = users.where(F.col("status") == 0).select("uuid", "mobile", "email")
    links = devices.where(F.col("device_type").isin(list(COUNTED_DEVICE_TYPES)) & F.col("user_id").isNotNull())
    links = _distinct_within_batches(links.select("user_id", "device_type"))
    people = links.join(accounts, links["user_id"] == accounts["uuid"], "inner") \
        .select("device_type", contact_key("mobile", "email").alias("k"))
    return (people.dropDuplicates(["device_type", "k"])
                  .groupBy("device_type").agg(F.count("*").alias("current_value"))
                  .select(platform_label("device_type").alias("label"), "current_value"))


# --- jobs over a folder of tables ---------------------------------------------

def _run(spark: SparkSession, name: str, base_dir: str, result: DataFrame) -> DataFrame:
    key = fingerprint(base_dir, STATE_VERSION)
    table = work_path(spark, "streams", name, key, "result")
    query = start_complete(result, table, work_path(spark, "streams", name, key, "checkpoint"))
    run_until_caught_up(query)
    return spark.read.parquet(table)


def registrations_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the registrations stream over ``users`` until caught up; return its result table.

    Rows without a calendar day are appended to a ``rejected`` table beside it.
    """
    out = work_path(spark, "streams", "registrations", fingerprint(base_dir, STATE_VERSION))
    rejected = rejected_registrations(table_stream(spark, base_dir, T.USERS))
    run_until_caught_up(rejected.writeStream.format("parquet").trigger(availableNow=True)
                        .option("checkpointLocation", f"{out}/rejected-checkpoint").start(f"{out}/rejected"))
    return _run(spark, "registrations", base_dir, registrations_stream(table_stream(spark, base_dir, T.USERS)))


def download_max_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the download-maximum stream over the settings history until caught up; return its result."""
    return _run(spark, "download_max", base_dir,
                download_max_stream(table_stream(spark, base_dir, T.META_SNAPSHOTS)))


def platform_users_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the platform-users stream over device links until caught up; return its result table."""
    return _run(spark, "platform_users", base_dir,
                platform_users_stream(table_stream(spark, base_dir, T.USER_DEVICES), T.users(spark, base_dir)))
