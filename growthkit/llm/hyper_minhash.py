"""Near copies by HyperMinHash: sketches of 256 one-byte registers for sets of word shingles.

A set's shingle hashes fall into 256 buckets.  A bucket's register describes its
smallest hash like a short floating-point number: the count of leading zeros (five
bits) and the bits after the first one (three).  Equal registers mostly mean equal
smallest hashes, so their share estimates the Jaccard similarity once the equal ones
that chance explains are taken out.  An empty bucket borrows the register of another,
in an order of its own, so that small sets fill all registers.

* Banding: 96 keys, each made of seven registers drawn from the 256.  At a similarity
  of 0.8 a pair of sets shares no key in fewer than one of a million cases, while
  unrelated sets hardly ever share one, in a large corpus too.
* Estimate: candidates whose registers put them clearly below the threshold are dropped.
* Verification: the rest are compared on their full sets.

Equal sets are one node.  Every set is first compared with the first set of each of its
keys.  Where a key still spans several groups after that, its members are compared
across the groups, so no link between groups is lost.  Edited copies that agree a little
too little to be linked share keys with all their kind, so these members are paired by
prefix filtering: similar sets share one of the rarest shingles of each.  Copies edited in
different places have rare shingles of their own and don't meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthkit.llm.bitmap import bitmap, may_hold
from growthkit.llm.scratch import Scratch
from growthkit.llm.words import batches, mix, shingle_sets
from growthkit.operators.components import connected_components

REGISTERS, MANTISSA = 256, 3
KEYS, KEY_REGISTERS = 96, 7
PIECE_BYTES = 2 << 20
#: Standard deviations below the threshold at which an estimate rules a pair out.
SLACK = 6

_random = np.random.default_rng(1)
#: The registers of each key, and the order in which each empty bucket asks the others.
_DRAWN = np.stack([_random.permutation(REGISTERS)[:KEY_REGISTERS] for _ in range(KEYS)])
_TURN = np.stack([_random.permutation(REGISTERS) for _ in range(REGISTERS)])
_FACTORS = _random.integers(1, 1 << 63, size=(KEYS, KEY_REGISTERS), dtype=np.uint64) | np.uint64(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set, given as its distinct 64-bit hashes in ascending order."""
    bucket = (shingles >> np.uint64(56)).astype(np.int64)
    filled, first = np.unique(bucket, return_index=True)
    rest = (shingles[first] & np.uint64((1 << 56) - 1)).astype(np.float64)
    fraction, exponent = np.frexp(rest)
    zeros = np.minimum(56 - exponent, (1 << (8 - MANTISSA)) - 1)
    code = (zeros << MANTISSA) + ((2 * fraction - 1) * (1 << MANTISSA)).clip(0).astype(np.int64)
    out = np.zeros(REGISTERS, np.uint8)
    out[filled] = code
    if len(filled) < REGISTERS:
        empty = np.setdiff1d(np.arange(REGISTERS), filled, assume_unique=True)
        out[empty] = code[_TURN[np.ix_(empty, filled)].argmin(axis=1)]
    return out


def by_chance(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """How likely a register is equal for disjoint sets of ``n`` and ``m`` shingles."""
    edges = 2.0 ** -np.arange(33)

    def zeros(size: np.ndarray) -> np.ndarray:
        """Chance of each count of leading zeros in a bucket that isn't empty."""
        load = size[:, None] / REGISTERS
        return (np.exp(-load * edges[1:]) - np.exp(-load * edges[:-1])) / -np.expm1(-load)

    return (zeros(n) * zeros(m)).sum(axis=1) / (1 << MANTISSA)


def _sketches(words: int):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, "text", PIECE_BYTES):
            sizes, names, sketches = [], [], []
            for s in shingle_sets(batch.column("text"), words):
                sizes.append(len(s))
                names.append(_name(s))
                sketches.append(registers(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                                              pa.array(sketches, pa.binary())], names=["id", "n", "set_id", "sketch"])
    return run


def _name(shingles: np.ndarray) -> int | None:
    """A 64-bit name for a set of shingles; None for the empty set."""
    if not len(shingles):
        return None
    return int(mix(np.bitwise_xor.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _registers_of(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, REGISTERS)


def _keys(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        sets, found = batch.column("set_id").to_numpy(zero_copy_only=False), _registers_of(batch.column("sketch"))
        for at in range(0, len(sets), 1024):
            drawn = (found[at:at + 1024, _DRAWN] + np.uint64(1)) * _FACTORS
            key = mix(drawn.sum(axis=2, dtype=np.uint64) + np.arange(KEYS, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64).ravel()), pa.array(np.repeat(sets[at:at + 1024], KEYS))],
                                             names=["key", "set_id"])


def _likely(percent: int):
    """Keep pairs whose sizes and registers allow a similarity of ``percent`` %."""
    least = percent / 100

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            if not batch.num_rows:
                continue
            n, m = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in ("n", "m"))
            equal = (_registers_of(batch.column("x")) == _registers_of(batch.column("y"))).mean(axis=1)
            chance = by_chance(n, m)
            estimate = (equal - chance) / (1 - chance)
            # Registers of small sets repeat each other, so they tell less.
            spread = np.sqrt(least * (1 - least) * (1 / REGISTERS + 1 / np.minimum(np.minimum(n, m), REGISTERS)))
            yield batch.select(["a", "b"]).filter(pa.array(estimate >= least - SLACK * spread))
    return run


def _estimated(scratch: Scratch, sets: DataFrame, pairs: DataFrame, percent: int, name: str) -> DataFrame:
    """Pairs of sets (``a``, ``b``) that may be similar enough by their sizes and sketches."""
    def with_set(df: DataFrame, side: str, n: str, sketch: str) -> DataFrame:
        return df.join(sets.select(F.col("set_id").alias(side), F.col("n").alias(n), F.col("sketch").alias(sketch)), side)

    likely = with_set(with_set(pairs, "a", "n", "x"), "b", "m", "y") \
        .where(F.least("n", "m") * 100 >= F.greatest("n", "m") * percent) \
        .select("a", "b", "n", "m", "x", "y").mapInArrow(_likely(percent), "a bigint, b bigint")
    return scratch.keep(likely, name)


def _parity(shingles: np.ndarray) -> np.ndarray:
    """1024 bits, each telling whether an odd number of shingles falls on it: two sets differ in at least as many as their bits."""
    return np.packbits((np.bincount((shingles >> np.uint64(9)).astype(np.int64) & 1023, minlength=1024) & 1).astype(np.uint8)).view(np.int64)


def _full_sets(scratch: Scratch, docs: DataFrame, asked: DataFrame, words: int, name: str) -> DataFrame:
    """``shingles`` and ``parity`` of the sets asked for (``set_id``, the ``id`` of a text, and columns to keep)."""
    bits = docs.sparkSession.sparkContext.broadcast(bitmap(asked, F.xxhash64("id")))

    def shingles(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            kept = may_hold(bits.value, batch.column("h").to_numpy(zero_copy_only=False).view(np.uint64))
            for part in batches(iter([batch.filter(pa.array(kept))]), "text", PIECE_BYTES):
                found = list(shingle_sets(part.column("text"), words))
                yield pa.RecordBatch.from_arrays([pa.array([_name(s) for s in found], pa.int64()),
                                                  pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64())),
                                                  pa.array([_parity(s) for s in found], pa.list_(pa.int64()))],
                                                 names=["set_id", "shingles", "parity"])

    # The bitmap lets a few texts through that nobody asked for; equal texts count once.
    return scratch.keep(docs.select("text", F.xxhash64("id").alias("h"))
                            .mapInArrow(shingles, "set_id bigint, shingles array<bigint>, parity array<bigint>")
                            .join(asked.drop("id"), "set_id").dropDuplicates(["set_id"]), name)


def _linked(scratch: Scratch, pairs: DataFrame, full: DataFrame, percent: int, name: str) -> DataFrame:
    """Those of the pairs whose full sets are similar enough."""
    both = (pairs.join(full.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
                 .join(full.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
                 .select("a", "b", (F.size("x") + F.size("y")).alias("total"), F.size(F.array_intersect("x", "y")).alias("shared")))
    return scratch.keep(both.where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).select("a", "b"), name)


def _size_class(n: Column) -> Column:
    return F.floor(F.log(n) * 16)


def _across(scratch: Scratch, full: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets (``a`` < ``b``) of different parts; none that is similar enough is left out.

    Every set's shingles are put in one order, those of a single part first and then the
    rarer ones.  Two sets have no more in common than what follows their first common
    shingle (``rest``, itself included), so it must come early in both.  Pairs whose parity
    bits alone show too many differences are left out too.
    """
    held = full.select("set_id", "part", F.size("shingles").cast("bigint").alias("n"), F.explode("shingles").alias("shingle"))
    common = scratch.keep(held.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("held"))
                              .where("low <> high").select("shingle", "held"), "common")
    frequent = Window.partitionBy("set_id").orderBy(F.desc("held"), F.desc("shingle"))
    early = (held.join(common, "shingle").withColumn("rest", F.row_number().over(frequent).cast("bigint"))
                 .where(F.col("rest") * 100 >= F.col("n") * percent))
    early = scratch.keep(early.join(full.select("set_id", "parity"), "set_id")
                              .select("shingle", "set_id", "part", "n", "rest", "parity", _size_class(F.col("n")).alias("class")), "early")

    # One of each pair is outside the part that holds the shingle most often, so a large part isn't joined with itself.
    main = scratch.keep(early.groupBy("shingle", "part").count().groupBy("shingle")
                             .agg(F.max(F.struct("count", "part"))["part"].alias("main")), "main")
    least, most = F.ceil(F.col("n") * percent / 100), F.floor(F.col("rest") * (100 + percent) / percent) - F.col("n")
    outside = scratch.keep(early.join(main, "shingle").where("part <> main")
                                .select("shingle", "set_id", "part", "n", "rest", "parity",
                                        F.explode(F.sequence(_size_class(least), _size_class(most))).alias("class")), "outside")
    x, y = outside.alias("x"), early.alias("y")
    total = F.col("x.n") + F.col("y.n")
    differ = F.aggregate(F.zip_with("x.parity", "y.parity", lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda a, b: a + b)
    pairs = x.join(y, ["shingle", "class"]).where(
        (F.col("x.part") != F.col("y.part")) & (F.least("x.rest", "y.rest") * (100 + percent) >= total * percent)
        & (differ * (100 + percent) <= total * (100 - percent)))
    return pairs.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def _groups(scratch: Scratch, links: DataFrame, name: str) -> DataFrame:
    """``set_id, part`` of every set that has a link."""
    found = connected_components(links.select(F.col("a").alias("id")),
                                 links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return scratch.keep(found.select(F.col("id").alias("set_id"), F.col("component").alias("part")), name)


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 80,
                    words: int = 2) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` % or more.

    Returns a row per document: its id, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id that links lead to, its own included) and
    ``kept``, true for the document that names its group.  A text of fewer words is one
    shingle.  NULL, empty and blank texts have no shingles and are linked with nothing.
    Rows with a NULL id take part but name a group only among themselves, and ``kept`` is
    NULL then.  Repeated rows are returned as often as they occur.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    docs = documents.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    every = scratch.keep(docs.mapInArrow(_sketches(words), "id bigint, n bigint, set_id bigint, sketch binary"), "documents")
    sets = scratch.keep(every.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "sets")

    # Two different sets of fewer than four shingles are never similar enough above 75 %.
    banded = sets.where(F.col("n") * (100 - percent) >= percent) if percent < 100 else sets.limit(0)
    keys = banded.select("set_id", "sketch").mapInArrow(_keys, "key bigint, set_id bigint")
    shared = scratch.keep(keys.groupBy("key").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last"))
                              .where("first <> last").select("key", "first"), "shared")
    members = scratch.keep(keys.join(shared, "key"), "members")
    tried = scratch.keep(members.where("set_id <> first").select(F.col("first").alias("a"), F.col("set_id").alias("b")).distinct(),
                         "tried")
    likely = _estimated(scratch, sets, tried, percent, "first-likely")
    named = likely.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    asked = scratch.keep(sets.select("set_id", "id").join(named, "set_id", "left_semi"), "first-asked")
    links = _linked(scratch, likely, _full_sets(scratch, docs, asked, words, "first-full"), percent, "first-links")
    scratch.drop("first-likely", "first-asked", "first-full")
    parts = _groups(scratch, links, "first-groups")

    placed = scratch.keep(members.select("key", "set_id").join(parts, "set_id", "left")
                                 .select("key", "set_id", F.coalesce("part", F.col("set_id")).alias("part")), "placed")
    split = scratch.keep(placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"))
                               .where("low <> high").select("key"), "split")
    across = scratch.keep(placed.join(split, "key").select("set_id", "part").distinct().join(sets.select("set_id", "id"), "set_id"),
                          "across")
    scratch.drop("shared", "members", "placed", "split")
    full = _full_sets(scratch, docs, across, words, "second-full")
    rest = _across(scratch, full, percent).join(tried, ["a", "b"], "left_anti")
    more = _linked(scratch, _estimated(scratch, sets, rest, percent, "second-likely"), full, percent, "second-links")
    scratch.drop("across", "second-full", "common", "early", "main", "outside", "second-likely")
    if not more.isEmpty():
        parts = _groups(scratch, links.unionByName(more), "second-groups")

    named = sets.select("set_id", "id").join(parts, "set_id")
    smallest = scratch.keep(named.groupBy("part").agg(F.min("id").alias("least")), "smallest")
    groups = scratch.keep(named.join(smallest, "part").select("set_id", "least"), "groups")
    own = F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.coalesce("least", "same"))
    out = (every.select("id", "n", "set_id").join(sets.select("set_id", F.col("id").alias("same")), "set_id", "left")
                .join(groups, "set_id", "left").select("id", "n", own.alias("group")))
    out = scratch.keep(out.select(F.col("id").alias(id), F.col("n").alias("n_shingles"), F.col("group").alias("component_id"),
                                  (F.col("id") == F.col("group")).alias("kept")), "result")
    scratch.drop("documents", "sets", "tried", "smallest", "groups", "first-links", "first-groups", "second-links", "second-groups")
    return out


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy group of every document, from 2-word shingles at a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
