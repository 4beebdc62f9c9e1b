"""Continuous settings load: append each arriving batch to the history, stamped, exactly once.

Every micro-batch gets one load time.  The time is recorded in a small file
under the checkpoint folder before the batch is written, so a batch that is
re-run after a failure reuses it; and since a batch's rows are committed to
the history atomically, a re-run that finds rows with its stamp already in
the history skips the write.  Together with the stream checkpoint this
appends every source row exactly once across restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.functions.days import to_timestamp
from growthkit.session import fingerprint, work_path
from growthkit.sources import snapshots as S
from growthkit.sources import tables as T
from growthkit.streaming.runner import STATE_VERSION, run_until_caught_up, table_stream


def _text(spark: SparkSession, path: str) -> str | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def batch_stamp(spark: SparkSession, stamps_dir: str, batch_id: int) -> dt.datetime:
    """The load time of a batch: recorded on its first run, reused on re-runs."""
    path = f"{stamps_dir}/{batch_id}"
    recorded = _text(spark, path)
    if recorded:
        return to_timestamp(recorded)
    now = dt.datetime.now(dt.timezone.utc)
    _write_text(spark, path, now.isoformat())
    return now


def append_batches(history_path: str, stamps_dir: str, table: str | None = None):
    """A ``foreachBatch`` function appending each batch, stamped, to the settings history once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        at = batch_stamp(spark, stamps_dir, batch_id)
        # A repeated batch appends only what its first attempt did not.
        S.append_snapshot(batch, history_path, at, table, resume=True)
    return write


def start_stream_load(source: DataFrame, history_path: str, checkpoint: str, table: str | None = None,
                      available_now: bool = True):
    """Start appending a stream of settings rows to the history."""
    w = (source.writeStream.foreachBatch(append_batches(history_path, f"{checkpoint}/stamps", table))
               .option("checkpointLocation", f"{checkpoint}/stream"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def meta_snapshot_stream_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ``meta_information`` into a history under the work folder; return the rows it holds.

    The history starts empty, so the result is exactly the rows the stream
    appended over all runs.
    """
    key = fingerprint(base_dir, STATE_VERSION)
    history = work_path(spark, "streams", "settings_load", key, "history")
    query = start_stream_load(table_stream(spark, base_dir, T.META_INFORMATION), history,
                              work_path(spark, "streams", "settings_load", key))
    run_until_caught_up(query)
    return spark.read.parquet(history).select("meta_name", "meta_value", "modified_at")
