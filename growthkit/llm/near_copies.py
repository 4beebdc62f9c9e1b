"""Near-copy groups: a set similarity join over parity sketches.

Every text is the set of its distinct word shingles.  Two sets are linked when
their Jaccard similarity reaches a threshold (0.8 by default), and linked sets
form groups.

A parity sketch XORs one bit per shingle into a bit field.  What two sets share
cancels out, so the Hamming distance of their sketches is at most the size of
their symmetric difference, which the threshold bounds by a ninth of their
joint size.  Two uses follow:

* Join.  Within a band of set sizes the shingles are dealt to one block more
  than two linked sets may differ in, so at least one block is equal
  (pigeonhole) and its value is the join key.  Small sets are dealt several
  times because an equal block may be empty; large ones join on 48 of their
  blocks, of which over a third are equal on average.  Either way the chance of
  missing a linked pair is below one in a hundred million.
* Filter.  Candidates whose 1024-bit sketches are too far apart are dropped;
  the rest are verified on the shingles themselves.

Equal sets are one node.  In each key's group, a set is compared with the group's
first and with its neighbour, first within each task and then across tasks, so a
huge group costs a few pairs per member.  A second pass compares the members of
different components that still share a key, by sketch, so no link between
components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthkit.llm.bitmap import bitmap, may_hold
from growthkit.llm.scratch import Scratch
from growthkit.llm.words import batches, mix, shingle_sets
from growthkit.operators.components import connected_components

LANES = [f"s{i}" for i in range(16)]
BLOCKS = 48
#: Blocks and independent deals for bands whose linked sets differ in 1 to 4 shingles.
SMALL = {1: (4, 4), 2: (6, 3), 3: (8, 2), 4: (10, 2)}


def _bands(percent: int) -> np.ndarray:
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array(edges)


def block_keys(shingles: np.ndarray, percent: int, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of one set: its own size band, and the band below whose sets it may be linked to.

    The last three bits of a key name its deal.  The second result says, for each
    deal, how many of the set's most frequent keys can be left out: linked sets
    differ in ``apart`` blocks at most, so they share one of the ``apart + 1``
    rarest keys of either.
    """
    own, keys, spare = int(np.searchsorted(edges, len(shingles), side="right")) - 1, [], np.zeros(8, np.int32)
    for band in (own, own - 1):
        top = int(edges[band + 1]) - 1 if band >= 0 else 0
        apart = (100 - percent) * (top + top * 100 // percent) // (100 + percent)
        if apart < 1:
            continue
        blocks, deals = SMALL.get(apart, (apart + 1 if apart >= 16 else 2 * apart + 2, 1))
        for deal in range(deals):
            h = mix(shingles + np.uint64(band * 8 + deal + 1))
            block = (h >> np.uint64(24)) % np.uint64(blocks)
            h, block = h[block < BLOCKS], block[block < BLOCKS]
            if not len(h):
                continue
            order = np.argsort(block, kind="stable")
            h, block = h[order], block[order]
            first = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
            place = block[first] + np.uint64((band * 8 + deal) * BLOCKS)
            name = (band & 1) * 4 + deal
            keys.append(mix(np.bitwise_xor.reduceat(mix(h), first) + mix(place)) & ~np.uint64(7) | np.uint64(name))
            if blocks <= BLOCKS:
                spare[name] = max(0, len(first) - apart - 1)
    return np.concatenate(keys) if keys else shingles[:0], spare


def _sketches(percent: int, words: int):
    edges = _bands(percent)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, "text"):
            sizes, ids, keys, spare, lanes = [], [], [], [], []
            for s in shingle_sets(batch.column("text"), words):
                sizes.append(len(s))
                ids.append(_set_id(s))
                found, most = block_keys(s, percent, edges)
                keys.append(found.view(np.int64))
                spare.append(most)
                bits = np.bincount((s >> np.uint64(9)).astype(np.int64) & 1023, minlength=1024) & 1
                lanes.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
            lanes = np.stack(lanes)
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys))),
                 pa.array(spare, pa.list_(pa.int32())), *(pa.array(lanes[:, i]) for i in range(16))],
                names=["id", "n", "set_id", "keys", "spare", *LANES])
    return run


def _local_pairs(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within a batch, and for each key the one set that stands for the batch in other tasks."""
    for batch in rows:
        lists = batch.column("keys")
        keys = lists.flatten().to_numpy(zero_copy_only=False)
        sets = np.repeat(batch.column("set_id").to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy()))
        order = np.lexsort((sets, keys))
        keys, sets = keys[order], sets[order]
        new = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        leader = sets[np.repeat(first, np.diff(np.append(first, len(keys))))]
        rest = np.flatnonzero(~new)
        pairs = np.unique(np.stack((np.concatenate((leader[rest], sets[rest - 1])), np.tile(sets[rest], 2))), axis=1)
        none = pa.nulls(len(first), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(sets[first]), none], names=["key", "a", "b"])
        yield pa.RecordBatch.from_arrays([pa.nulls(pairs.shape[1], pa.int64()), pa.array(pairs[0]), pa.array(pairs[1])],
                                         names=["key", "a", "b"])


def _near(a: str, b: str, percent: int):
    """Whether two sketched sets can be linked, by their sizes and their sketches' Hamming distance."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = reduce(lambda x, y: x + y, (F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in LANES))
    return ((F.least(n, m) * 100 >= F.greatest(n, m) * percent)
            & (apart * (100 + percent) <= (n + m) * (100 - percent)))


def _set_id(shingles: np.ndarray) -> int | None:
    """A 64-bit name for a set of shingles; None for the empty set."""
    if not len(shingles):
        return None
    return int(mix(np.bitwise_xor.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _verified(scratch: Scratch, docs: DataFrame, sets: DataFrame, pairs: DataFrame, percent: int, words: int,
              name: str) -> DataFrame:
    """Candidate pairs (``a``, ``b``) whose shingle sets really are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = scratch.keep(sets.join(ids, "set_id", "left_semi").select("set_id", "id"), f"{name}-wanted")
    bits = docs.sparkSession.sparkContext.broadcast(bitmap(wanted, F.xxhash64("id")))

    def shingles(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            keep = may_hold(bits.value, batch.column("h").to_numpy(zero_copy_only=False).view(np.uint64))
            for part in batches(iter([batch.filter(pa.array(keep))]), "text"):
                found = list(shingle_sets(part.column("text"), words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(s) for s in found], pa.int64()),
                     pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))], names=["set_id", "shingles"])

    # Only texts that a candidate pair names are hashed again (the bitmap lets a few more through).
    found = (docs.select("text", F.xxhash64("id").alias("h"))
                 .mapInArrow(shingles, "set_id bigint, shingles array<bigint>")
                 .join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]))
    full = scratch.keep(found, f"{name}-full")
    both = (pairs.join(full.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
                 .join(full.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
                 .select("a", "b", (F.size("x") + F.size("y")).alias("total"),
                         F.size(F.array_intersect("x", "y")).alias("shared")))
    links = scratch.keep(both.where("shared * 100 >= (total - shared) * %d" % percent).select("a", "b"), f"{name}-links")
    scratch.drop(f"{name}-wanted", f"{name}-full")
    return links


def _components(scratch: Scratch, links: DataFrame, name: str) -> DataFrame:
    """``set_id, component`` of every set that has a link."""
    found = connected_components(links.select(F.col("a").alias("id")),
                                 links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return scratch.keep(found.select(F.col("id").alias("set_id"), "component"), name)


def near_copies(documents: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 80,
                words: int = 5) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` % or more.

    Returns a row per document: its id under its own name, ``n_shingles`` (size
    of its set) and ``component_id``, the smallest id in its group of directly
    or indirectly linked documents.  A text of fewer words counts as one
    shingle.  NULL, empty and blank texts have no shingles and are alone:
    ``component_id`` is their own id.  Rows with a NULL id take part; they never
    name a group that has another id.  Repeated rows are returned as often as
    they occur.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "near-copies")
    docs = documents.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    columns = "id bigint, n bigint, set_id bigint, keys array<bigint>, spare array<int>, " + ", ".join(f"{s} bigint" for s in LANES)
    every = scratch.keep(docs.mapInArrow(_sketches(percent, words), columns), "documents")
    sets = scratch.keep(every.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n", "keys", "spare", *LANES))), "sets")
    facts = sets.select("set_id", "n", *LANES)

    # Each member of a key's group against the group's first set and its neighbour.
    local = scratch.keep(sets.select("set_id", "keys").mapInArrow(_local_pairs, "key bigint, a bigint, b bigint"),
                         "local")
    w = Window.partitionBy("key").orderBy("a")
    across = (local.where("key IS NOT NULL")
                   .select(F.col("a").alias("b"), F.first("a").over(w).alias("f"), F.lag("a").over(w).alias("p"))
                   .where("p IS NOT NULL").select(F.explode(F.array("f", "p")).alias("a"), "b"))
    pairs = local.where("key IS NULL").select("a", "b").unionByName(across).distinct()
    near = (pairs.join(facts.alias("x"), F.col("a") == F.col("x.set_id"))
                 .join(facts.alias("y"), F.col("b") == F.col("y.set_id"))
                 .where(_near("x", "y", percent)).select("a", "b"))
    tried = scratch.keep(near, "tried")
    scratch.drop("local")
    links = _verified(scratch, docs, sets, tried, percent, words, "first")
    parts = _components(scratch, links, "first-components")

    # Keys whose group spans several components: compare across them, by sketch.  Each set leaves out
    # its most frequent keys as far as it can, so a passage that many texts share brings few together.
    deal = F.col("key").bitwiseAND(F.lit(7)).cast("int")
    placed = (sets.select("set_id", "keys", "spare").join(parts, "set_id", "left")
                  .select("set_id", F.coalesce("component", "set_id").alias("c"), "spare", F.explode("keys").alias("key"))
                  .select("set_id", "c", "key", F.col("spare")[deal].alias("spare")))
    spread = (placed.groupBy("key").agg(F.min("c").alias("c1"), F.max("c").alias("c2"), F.count("*").alias("held"))
                    .where("c1 <> c2").select("key", "held"))
    frequent = Window.partitionBy("set_id", deal).orderBy(F.desc("held"), F.desc("key"))
    open_keys = (placed.join(spread, "key").withColumn("place", F.row_number().over(frequent)).where("place > spare")
                       .select("set_id", "c", "key").join(facts, "set_id"))
    open_keys = scratch.keep(open_keys, "open")
    rest = (open_keys.alias("x").join(open_keys.alias("y"), "key")
                     .where((F.col("x.c") < F.col("y.c")) & _near("x", "y", percent))
                     .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
                     .distinct().join(tried, ["a", "b"], "left_anti"))
    rest = scratch.keep(rest, "rest")
    scratch.drop("open")
    if not rest.isEmpty():
        more = _verified(scratch, docs, sets, rest, percent, words, "second")
        if not more.isEmpty():
            parts = _components(scratch, links.unionByName(more), "second-components")

    named = sets.select("set_id", "id").join(parts, "set_id")
    smallest = scratch.keep(named.groupBy("component").agg(F.min("id").alias("component_id")), "smallest")
    groups = (sets.select("set_id", "id").join(parts, "set_id", "left").join(smallest, "component", "left")
                  .select("set_id", F.coalesce("component_id", "id").alias("component_id")))
    groups = scratch.keep(groups, "groups")
    out = scratch.keep(every.select("id", "n", "set_id").join(groups, "set_id", "left")
                       .select(F.col("id").alias(id), F.col("n").alias("n_shingles"),
                               F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("component_id"))
                                .alias("component_id")), "result")
    scratch.drop("documents", "sets", "tried", "rest", "groups", "smallest", "first-links", "first-components",
                 "second-links", "second-components")
    return out


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy group of every document, from 5-word shingles at a similarity of 0.8."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
