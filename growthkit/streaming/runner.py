"""Running the report streams: file sources, result tables and checkpoints.

Each stream keeps its progress and state in a checkpoint folder (under
``spark.checkpoint.dir`` for the folder jobs), so a restarted query resumes
from the last committed batch: rows are neither lost nor counted twice.

Aggregating streams run in *complete* mode and replace their result table
with the full result on every batch.  The write is idempotent: a batch that
is re-run after a failure rewrites the same result from the same state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# Version of the stream plans' state layout.  A checkpoint is only resumed by
# the same plan; changing a stream's logic bumps this so jobs start from a
# new checkpoint folder instead of resuming state the new plan cannot use.
STATE_VERSION = "2"


def file_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Stream the files appearing in ``folder`` (optionally only those matching ``file_glob``)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Stream a table stored as ``<base_dir>/<name>.parquet``, file or folder of files."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return file_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return file_stream(spark, base_dir, schema, f"{name}.parquet", max_files_per_trigger)


def replace_table(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that overwrites ``path`` with the batch (a complete result)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return write


def start_complete(result: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                   processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start an aggregating stream that keeps ``table_path`` equal to its complete result."""
    w = (result.writeStream.outputMode("complete").foreachBatch(replace_table(table_path))
               .option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop; raise its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
