"""Toxicity scores from two letter models, one of toxic and one of ordinary texts.

Both are Kneser-Ney models over runs of five symbols, learned from labelled texts.
They count in how many texts a run occurs, and discount so much that a few texts
with a wrong label teach nothing.
A text's evidence is the log-likelihood ratio of the two per symbol: over the
whole text, and over its most toxic stretch, since a long text may hold a single
abusive passage.  A logistic curve, fitted to labelled texts that the models
have not seen, turns both into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.llm.letters import count_grams, kneser_ney, log_ratio, logistic, ratio_scores
from growthkit.llm.words import batches

ORDER = 5
# The next two were chosen by cross-validation over labelled rows that are not held out (least log loss).
#: Symbols of the stretch that is judged by itself.
WINDOW = 8
#: Runs that no more texts of a kind hold say nothing about it by themselves.
DISCOUNT = 2
#: Labelled texts at most to which the logistic curve (three numbers) is fitted.
CURVE_ROWS = 20_000
#: Label tables up to this many rows are sent to every task; larger ones are joined by a shuffle.
SMALL_TABLE = 1_000_000


def _fold(id: str):
    return F.crc32(F.col(id).cast("string").cast("binary")) % 5


def _scored(docs: DataFrame, table, weights: np.ndarray | None) -> DataFrame:
    """``id, mark`` and the two log ratios, or with ``weights`` the score in their place."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, "text"):
            x = np.column_stack(ratio_scores(batch.column("text"), table.value, ORDER, WINDOW))
            if weights is not None:
                z = np.clip(x @ weights[:-1] + weights[-1], -30, 30)
                x = np.column_stack((1 / (1 + np.exp(-z)), x[:, 1]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("mark"), pa.array(x[:, 0]),
                                              pa.array(x[:, 1])], names=["id", "mark", "a", "b"])

    return docs.select("id", "mark", "text").mapInArrow(run, "id bigint, mark int, a double, b double")


def toxicity_scores(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
                    label: str = "toxic", row: str | None = None) -> DataFrame:
    """Score every document: its id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5).

    ``held_out`` rows (the CRC-32 of the id as text is divisible by 5) are never
    learned from, so their labels measure accuracy.  The models learn from all
    other labelled rows but a fifth, to which the curve is fitted.  Labels other
    than 0 and 1 are ignored.  NULL and empty texts have no evidence and get the
    curve's value at none.  Without labelled rows of both kinds every score is the
    share of toxic labels (0 without any).  Rows with a NULL id are scored, not
    learned from; repeated rows are scored as often as they occur.  ``row`` names a
    ``bigint`` column that stands for the id in the result, where ids are not unique.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    known = (labels.select(F.col(id).cast("bigint").alias("id"), F.col(label).cast("int").alias("class"))
                   .where("class IN (0, 1) AND id IS NOT NULL").withColumn("fold", _fold("id")).where("fold <> 0"))
    kinds = {r["class"]: r["count"] for r in known.groupBy("class").count().collect()}
    learned = docs.join(F.broadcast(known) if sum(kinds.values()) <= SMALL_TABLE else known, "id")
    counts = count_grams(learned.where("fold <> 4"), 2, ORDER, once=True).toPandas()
    table = spark.sparkContext.broadcast(log_ratio(
        counts["gram"].to_numpy(np.int64), [counts[c].to_numpy(np.float64) for c in ("n0", "n1")], ORDER,
        partial(kneser_ney, discount=DISCOUNT), distinct=True))
    # A spread-out order by hash makes the sample the same in every run.
    sample = (_scored(learned.where("fold = 4").withColumn("mark", F.col("class")), table, None)
              .orderBy(F.xxhash64("id")).limit(CURVE_ROWS).toPandas())
    if sample["mark"].nunique() == 2:
        weights = logistic(sample[["a", "b"]].to_numpy(), sample["mark"].to_numpy())
    else:
        share = kinds.get(1, 0) / max(1, sum(kinds.values()))
        weights = np.array([0.0, 0.0, np.log(max(share, 1e-9) / max(1 - share, 1e-9))])
    held_out = F.coalesce(_fold("id") == 0, F.lit(False)).cast("int")
    named = documents.select(F.col(id).cast("bigint").alias("id"), F.col(row or id).cast("bigint").alias("name"),
                             F.col(text).alias("text"))
    out = _scored(named.select(F.col("name").alias("id"), held_out.alias("mark"), "text"), table, weights)
    return out.select(F.col("id").alias(row or id), (F.col("mark") == 1).alias("held_out"),
                      F.col("a").alias("score"), (F.col("a") >= 0.5).cast("int").alias("predicted"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels table."""
    return toxicity_scores(spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/labels.parquet"))
