"""Weighted rendezvous hashing of records over shards.

Every shard draws a number for every record from the hash of its key; the lowest
draw, divided by the shard's weight, wins.  A shard's draws do not depend on the
other shards, so a new shard only takes the records that it wins, and no record
moves between old shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthkit.llm.scratch import Scratch

SHARDS = 16
#: Parts of a shard that are numbered independently of each other.
PARTS = 1024


def rendezvous(key: Column, weights: list[float]) -> Column:
    """The shard (0 and up) of a key; each gets a share of the keys in proportion to its weight."""
    def draw(shard: int) -> Column:
        # 53 bits of the hash as a number between 0 and 1, ends excluded.
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(u) / F.lit(float(weights[shard]))).alias("draw"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*(draw(i) for i in range(len(weights)))))["shard"]


def shard_records(documents: DataFrame, shards: int = SHARDS, weights: list[float] | None = None, id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Assign every document to a shard and a slot in it.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``law`` (``key``: the id and the number of shards alone decide), ``shard``,
    ``slot`` (0 and up without gaps in each shard) and ``grown_shard``, the
    shard if there were one more of weight 1.  NULL texts count as empty.  Rows
    with equal ids, or without one, share a shard and have slots of their own.
    """
    weights = weights or [1.0] * shards
    body = F.coalesce(F.encode(F.col(text), "UTF-8"), F.lit(b""))
    rows = (documents.select(F.col(id).alias("id"), (F.octet_length(body) + 1).cast("bigint").alias("size"),
                             F.crc32(body).alias("text_crc32"))
                     .withColumn("shard", rendezvous(F.col("id"), weights))
                     .withColumn("grown_shard", rendezvous(F.col("id"), [*weights, 1.0]))
                     .withColumn("part", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(PARTS)).cast("int")))
    # Written once: numbering needs the sizes of all parts before any of their rows.
    rows = Scratch(documents.sparkSession, "shards").keep(rows, "rows")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
                  .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32")) - 1
    return (rows.withColumn("place", place).join(starts, ["shard", "part"])
                .select(F.col("id").alias(id), "size", "text_crc32", F.lit("key").alias("law"), "shard",
                        (F.col("start") + F.col("place")).cast("bigint").alias("slot"), "grown_shard"))


def shard_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 16 equal shards."""
    return shard_records(spark.read.parquet(f"{folder}/documents.parquet"))
