"""Benchmark decontamination: find documents that hold test items, also edited ones.

Seeds are four words of an item, in a row or with one left out in the middle.
Both kinds are hashed alike, so that some seed survives when every third, fourth
or fifth word is changed, removed or added.  Documents are scanned against a
fixed-size bitmap of the seeds, and stretches around the hits are joined with the
items by each item's rarer seeds: those that would make most pairs, up to a fifth
of an item, are left out, so a common phrase does not join all items that hold it.
A Smith-Waterman alignment over words then scores how much of an item a stretch
repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthkit.llm.bitmap import bitmap, may_hold
from growthkit.llm.scratch import Scratch
from growthkit.llm.words import batches, mix, words

#: Which words make a seed, counted from its first.
SHAPES = (0, 1, 2, 3), (0, 1, 3, 4)
#: One in so many seeds of an item survives regular edits; a few less than that many can be left out.
SURVIVES = 5
#: Longer items are aligned in parts of this many words.
PART = 128


def seeds_of(hashes: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """Hash of the words of ``shape`` from each place on; equal words give equal seeds in every shape."""
    n = max(0, len(hashes) - shape[-1])
    total = np.zeros(n, np.uint64)
    for k in shape:
        total = total * np.uint64(1_000_003) + hashes[k:k + n]
    return mix(total)


def align(item: np.ndarray, passage: np.ndarray, miss: float = 0.5) -> tuple[float, int]:
    """Best local alignment of two word sequences: its score (1 per equal word, ``-miss`` per edit) and its end."""
    steps = miss * np.arange(1, len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        fresh = np.maximum(row[:-1] + np.where(passage == word, 1.0, -miss), row[1:] - miss)
        fresh = np.maximum(np.maximum.accumulate(np.maximum(fresh, 0) + steps) - steps, 0)  # words added to the passage
        row = np.concatenate(([0.0], fresh))
        if row.max() > best:
            best, end = float(row.max()), int(row.argmax())
    return best, end


def least_share(n: int, least: float) -> float:
    """Share of an item of ``n`` words that counts as found: short ones, which share common phrases, need nearly all."""
    return float(np.interp(n, (8, 12, 15), (1.0, max(least, 0.875), least)))


def _item_parts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches(rows, "text"):
        hashes, _, _, ranges = words(batch.column("text"))
        out = []
        for key, a, b in zip(batch.column("item").to_pylist(), ranges[:-1], ranges[1:]):
            n = -(-int(b - a) // PART)
            for k in range(n):
                part = hashes[a + (b - a) * k // n:a + (b - a) * (k + 1) // n]
                if len(part) >= len(SHAPES[0]):
                    out.append((key, k, part.view(np.int64), [seeds_of(part, s).view(np.int64) for s in SHAPES]))
        kinds = batch.schema.field("item").type, pa.int64(), pa.list_(pa.int64()), pa.list_(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 4, kinds)],
                                         names=["item", "part", "item_words", "seeds"])


def _rarer(seeds: DataFrame, asked: DataFrame) -> DataFrame:
    """Each part's seeds that passages hold, but for those that would make most pairs of passages and parts.

    Fewer places are left out than regular edits spare, so one that they spare is always kept.
    """
    made = (asked.groupBy("seed").agg(F.count("*").alias("passages"))
                 .join(seeds.groupBy("seed").agg(F.count("*").alias("parts")), "seed")
                 .select("seed", (F.col("passages") * F.col("parts")).alias("made")))
    commonest = Window.partitionBy("pid", "shape").orderBy(F.desc("made"), "seed")
    return (seeds.join(made, "seed").withColumn("places", F.sum("times").over(commonest))
                 .where(F.col("places") >= F.floor(F.col("n") / SURVIVES)).select("pid", "seed").distinct())


def contaminated(documents: DataFrame, benchmark: DataFrame, least: float = 0.5, id: str = "doc_id",
                 text: str = "text", item: str = "item_id") -> DataFrame:
    """Test items found in documents: the ids, ``score``, and the ``first_word`` and ``last_word`` of the passage.

    ``score`` is the alignment score as a share of the item's words (for long
    items, of its best 128-word part); pairs below ``least`` are left out, and items
    of fewer than 15 words need more, those of up to 8 all their words in a row.
    Returns one row per document and item, none for clean documents.  NULL and
    empty texts match nothing, and neither do items of fewer than four words,
    which ordinary text holds by chance.  Rows without an id are reported with
    NULL; repeated rows count once.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "decontamination")
    kinds = documents.schema[id].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    items = scratch.keep(
        benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).mapInArrow(
            _item_parts, f"item {kinds[1]}, part bigint, item_words array<bigint>, seeds array<array<bigint>>"), "items")
    # Equal parts are aligned once, however many items hold them.
    parts = scratch.keep(items.dropDuplicates(["item_words"]).select("item_words", "seeds")
                              .withColumn("pid", F.monotonically_increasing_id()), "parts")
    holders = scratch.keep(items.select("item", "item_words").join(parts.select("item_words", "pid"), "item_words")
                                .select("item", "pid").distinct(), "holders")
    seeds = scratch.keep(parts.select("pid", F.posexplode("seeds").alias("shape", "own"))
                              .select("pid", "shape", F.size("own").alias("n"), F.explode("own").alias("seed"))
                              .groupBy("pid", "shape", "n", "seed").agg(F.count("*").alias("times")), "seeds")
    bits = spark.sparkContext.broadcast(bitmap(seeds, "seed"))

    def passages(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, "text"):
            hashes, _, _, ranges = words(batch.column("text"))
            hits, seed = [], []
            for shape in SHAPES:
                every = seeds_of(hashes, shape)
                at = np.flatnonzero(may_hold(bits.value, every))
                at = at[at + shape[-1] < ranges[np.searchsorted(ranges, at, side="right")]]  # within one text
                hits, seed = [*hits, at], [*seed, every[at]]
            hits, seed = np.concatenate(hits), np.concatenate(seed)
            order = np.argsort(hits, kind="stable")
            hits, seed = hits[order], seed[order]
            doc = np.searchsorted(ranges, hits, side="right") - 1
            # One passage per run of hits that lie within an item part's reach of each other.
            new = np.flatnonzero(np.concatenate(([True], (np.diff(hits) > PART) | (np.diff(doc) > 0)))) if len(hits) else hits
            keys, out = batch.column("id"), []
            for a, b in zip(new, np.append(new[1:], len(hits))):
                lo, hi = ranges[doc[a]], ranges[doc[a] + 1]
                start, end = max(lo, hits[a] - PART), min(hi, hits[b - 1] + len(SHAPES[0]) + PART)
                out.append((keys[doc[a]].as_py(), int(start - lo), hashes[start:end].view(np.int64),
                            np.unique(seed[a:b]).view(np.int64)))
            fields = keys.type, pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 4, fields)],
                                             names=["id", "start", "words", "found"])

    docs = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    found = docs.mapInArrow(passages, f"id {kinds[0]}, start bigint, words array<bigint>, found array<bigint>")
    # The ids are fixed when the table is written.
    found = scratch.keep(found.withColumn("place", F.monotonically_increasing_id()), "passages")
    asked = found.select("place", F.explode("found").alias("seed"))
    pairs = asked.join(_rarer(seeds, asked), "seed").select("place", "pid").distinct()

    def aligned(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for key, pid, start, passage, own in zip(
                    batch.column("id").to_pylist(), batch.column("pid").to_pylist(), batch.column("start").to_pylist(),
                    batch.column("words"), batch.column("item_words")):
                passage, own = passage.values.to_numpy(), own.values.to_numpy()
                needed = least_share(len(own), least)
                if np.isin(own, passage).mean() < needed:  # no alignment can score more than the shared words
                    continue
                score, end = align(own, passage)
                if score >= needed * len(own):
                    out.append((key, pid, score / len(own), start + max(0, end - len(own)), start + end - 1))
            types = batch.schema.field("id").type, pa.int64(), pa.float64(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 5, types)],
                                             names=["id", "pid", "score", "first_word", "last_word"])

    whole = (pairs.join(parts.select("pid", "item_words"), "pid")
                  .join(found.select("place", "id", "start", "words"), "place")
                  .select("id", "pid", "start", "words", "item_words"))
    best = whole.mapInArrow(aligned, f"id {kinds[0]}, pid bigint, score double, first_word bigint, last_word bigint")
    return (best.join(holders, "pid").groupBy("id", "item").agg(F.max(F.struct("score", "first_word", "last_word")).alias("best"))
                .select(F.col("id").alias(id), F.col("item").alias(item), "best.*"))


def contaminated_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat benchmark items, with the items and scores."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"),
                        spark.read.parquet(f"{folder}/benchmark.parquet"))
