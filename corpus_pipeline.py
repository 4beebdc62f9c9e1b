"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes the documents that the one before it kept and applies one operator
of ``growthkit.llm``.  Its result is written as a table and read again, so a lost
executor never costs more than one stage.

    from corpus_pipeline import run
    sequences = run(spark, "/data/tables")
"""

from __future__ import annotations

from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.llm.decontamination import contaminated
from growthkit.llm.near_copies import near_copies
from growthkit.llm.packing import pack_documents
from growthkit.llm.scratch import Scratch
from growthkit.llm.secret_scan import redact_secrets
from growthkit.llm.toxicity import toxicity_scores


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number of its own in every row, and the name of that column, which no other has.

    Ids may be missing, repeated or shared by different texts.  A row read from Parquet is
    known by its file and its place there, hashed to 64 bits, so the texts needn't be written
    again; other documents are numbered in a table.
    """
    row = next(name for name in (f"row_{i}" for i in count()) if name not in docs.columns)
    try:
        return docs.withColumn(row, F.xxhash64("_metadata.file_path", "_metadata.row_index")), row
    except AnalysisException:
        return Scratch(docs.sparkSession, "numbered").keep(docs.withColumn(row, F.monotonically_increasing_id()), "documents"), row


def _without(docs: DataFrame, rejected: DataFrame, row: str) -> DataFrame:
    """The numbered documents but for the rejected rows, without their numbers."""
    # Written first, so that a short list is sent to the texts instead of shuffling them.
    rejected = Scratch(docs.sparkSession, "rejected").keep(rejected.select(row).distinct(), "rows")
    return docs.join(rejected, row, "left_anti").drop(row)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity models reject."""
    docs, row = _numbered(docs)
    scores = toxicity_scores(docs, spark.read.parquet(f"{folder}/labels.parquet"), row=row)
    return _without(docs, scores.where("predicted = 1"), row)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep one row: the first with the smallest id."""
    docs, row = _numbered(docs)
    groups = near_copies(docs, id=row)
    first = (groups.join(docs.select(row, "doc_id"), row).groupBy("component_id")
                   .agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", row))[row].alias(row)))
    return _without(docs, groups.select(row).join(first, row, "left_anti"), row)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that repeat benchmark items."""
    docs, row = _numbered(docs)
    return _without(docs, contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), id=row), row)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts and correct ``n_chars``, where there is one; all documents stay."""
    masked = redact_secrets(docs)
    return masked.withColumns({c: F.length("text").cast(docs.schema[c].dataType) for c in ("n_chars",) if c in docs.columns})


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_copies),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``; returns the packed pieces."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, folder), name)
    return docs
