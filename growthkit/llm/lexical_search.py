"""Ranked lexical search the other way round: every document is put to a fixed set of items.

The items' terms form an inverted index that every task holds.  A task streams
its documents' term counts through the index and keeps a heap of the best
documents for each item; the heaps of all tasks are merged at the end.  Document
texts are never shuffled, and a task's memory depends on the items alone.

The index is bounded: items with many terms in all are taken in blocks of whole
items, with a pass over the documents for each block.

A score is a BM25 sum in integers, so it is the same on every machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from growthkit.llm.scratch import Scratch
from growthkit.llm.words import batches, text_bytes, word_spans

#: Terms of the items of one block; a task's index and heaps stay below about 200 MB.
BLOCK_TERMS = 1 << 20
#: Document texts and scores worked on at a time.
PIECE_BYTES, PIECE_SCORES = 1 << 20, 1 << 21
NO_ID = np.iinfo(np.int64).max

#: Terms are runs of ASCII letters and digits and of all bytes beyond ASCII; other bytes count as spaces.
_TERM_BYTES = np.arange(256, dtype=np.uint8)
_TERM_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def _terms(column: pa.Array) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Byte offsets of the texts, and the start and 64-bit hash of every term, piece by piece."""
    raw, offsets = text_bytes(column)
    return offsets, ((starts, hashes) for starts, _, hashes in word_spans(_TERM_BYTES[raw], offsets))


def _item_terms(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches(rows, "text", PIECE_BYTES):
        offsets, pieces = _terms(batch.column("text"))
        for starts, hashes in pieces:
            item = pa.array(np.searchsorted(offsets, starts, side="right") - 1)
            yield pa.RecordBatch.from_arrays([batch.column("item").take(item), pa.array(hashes.view(np.int64))],
                                             names=["item", "term"])


@dataclass
class Index:
    """Terms in ascending order; those of place ``i`` belong to items ``holders[first[i]:first[i + 1]]``."""

    terms: np.ndarray
    first: np.ndarray
    holders: np.ndarray
    items: pa.Array

    def counts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of terms of each text, and text, term and count wherever a text holds an indexed term."""
        offsets, pieces = _terms(column)
        n, keys, tf = np.zeros(len(offsets) - 1, np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for starts, hashes in pieces:
            text = np.searchsorted(offsets, starts, side="right") - 1
            n += np.bincount(text, minlength=len(n))
            place = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
            hit = self.terms[place] == hashes
            k, c = np.unique(text[hit] * len(self.terms) + place[hit], return_counts=True)
            keys.append(k)
            tf.append(c)
        found, at = np.unique(np.concatenate(keys), return_inverse=True)
        count = np.zeros(len(found), np.int64)
        np.add.at(count, at, np.concatenate(tf))
        return n, found // len(self.terms), found % len(self.terms), count


def _blocks(items: DataFrame, most: int) -> Iterator[Index]:
    """Indexes over whole items with at most about ``most`` terms each; ``items`` is sorted by item."""
    def index(ids: list, terms: list) -> Index:
        every = np.array([t for ts in terms for t in ts], np.int64).view(np.uint64)
        holder = np.repeat(np.arange(len(ids)), [len(t) for t in terms])
        order = np.lexsort((holder, every))
        found, first = np.unique(every[order], return_index=True)
        return Index(found, np.append(first, len(order)), holder[order], pa.array(ids))

    ids, terms, size = [], [], 0
    for item, rows in groupby(items.toLocalIterator(), key=lambda row: row["item"]):
        own = [row["term"] for row in rows]
        if ids and size + len(own) > most:
            yield index(ids, terms)
            ids, terms, size = [], [], 0
        ids.append(item)
        terms.append(own)
        size += len(own)
    if ids:
        yield index(ids, terms)


def _statistics(documents: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and in how many documents each indexed term occurs."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ix = index.value
        total = np.zeros(len(ix.terms) + 2, np.int64)
        for batch in batches(rows, "text", PIECE_BYTES):
            n, _, term, _ = ix.counts(batch.column("text"))
            total[:-2] += np.bincount(term, minlength=len(ix.terms))
            total[-2:] += np.count_nonzero(n), n.sum()
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["place", "n"])

    rows = documents.select("text").mapInArrow(run, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    total, found = np.zeros(len(index.value.terms) + 2, np.int64), rows.toPandas()
    total[found["place"].to_numpy(np.int64)] = found["n"]
    return int(total[-2]), int(total[-1]), total[:-2]


def _add(heap: tuple[np.ndarray, np.ndarray], item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
    """Keep each item's best documents among its heap and the new ones."""
    scores, docs = heap
    touched, size = np.unique(item), scores.shape[1]
    item = np.concatenate((np.repeat(touched, size), item))
    score, doc = np.concatenate((scores[touched].ravel(), score)), np.concatenate((docs[touched].ravel(), doc))
    order = np.lexsort((doc, -score, item))
    best = (np.searchsorted(item[order], touched)[:, None] + np.arange(size)).ravel()
    scores[touched], docs[touched] = score[order][best].reshape(-1, size), doc[order][best].reshape(-1, size)


def _heaps(index, weights: np.ndarray, texts: int, terms: int, k: int):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ix = index.value
        items = len(ix.items)
        heap = np.zeros((items, k), np.int64), np.full((items, k), NO_ID)
        for batch in batches(rows, "text", PIECE_BYTES):
            ids = batch.column("id").fill_null(int(NO_ID)).to_numpy(zero_copy_only=False)
            n, text, term, tf = ix.counts(batch.column("text"))
            length = 10 + 90 * n * texts // terms
            gain = weights[term] * (10**9 * tf // (1000 * tf + 8 * length[text]))
            held = ix.first[term + 1] - ix.first[term]
            # Entries and postings before each text, to cut the batch where its scores fit.
            entry = np.searchsorted(text, np.arange(len(n) + 1))
            posting = np.concatenate(([0], np.cumsum(held)))[entry]
            a = 0
            while a < len(n):
                b = min(a + PIECE_SCORES // items, int(np.searchsorted(posting, posting[a] + PIECE_SCORES, side="right")) - 1)
                b = min(max(a + 1, b), len(n))
                part = slice(entry[a], entry[b])
                which = np.repeat(np.arange(entry[a], entry[b]), held[part])
                place = np.arange(len(which)) + (ix.first[term[which]] - np.repeat(np.cumsum(held[part]) - held[part], held[part]))
                score = np.zeros((b - a) * items, np.int64)
                np.add.at(score, (text[which] - a) * items + ix.holders[place], gain[which])
                score = score.reshape(-1, items)
                # Only scores that reach both the heap's worst and the k-th of this part can stay.
                least = np.maximum(heap[0][:, -1], 1)
                if len(score) > k:
                    least = np.maximum(least, np.partition(score, len(score) - k, axis=0)[len(score) - k])
                doc, item = np.nonzero(score >= least)
                if len(doc):
                    _add(heap, item, score[doc, item], ids[a + doc])
                a = b
        item, place = np.nonzero(heap[0])
        doc = heap[1][item, place]
        yield pa.RecordBatch.from_arrays([ix.items.take(pa.array(item)), pa.array(doc, mask=doc == NO_ID),
                                          pa.array(heap[0][item, place])], names=["item", "doc", "score"])
    return run


def search(documents: DataFrame, items: DataFrame, k: int = 10, id: str = "doc_id", item: str = "item_id",
           text: str = "text", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` documents that match each item best: its id, ``rank`` (from 1), the document's id and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z count as
    a-z.  Equal scores rank by document id, missing ids last; scores of 0 are left out.
    Rows of ``items`` that share an id, a missing one too, are one item with the terms
    of all.  Items and documents without terms (NULL, empty) match nothing.  Repeated
    documents rank as often as they occur.  Other columns are ignored.
    """
    scratch, spark = Scratch(documents.sparkSession, "lexical-search"), documents.sparkSession
    kind = items.schema[item].dataType
    pairs = items.select(F.col(item).alias("item"), F.col(text).alias("text")) \
        .mapInArrow(_item_terms, StructType([StructField("item", kind), StructField("term", LongType())]))
    pairs = scratch.keep(pairs.distinct(), "items").orderBy("item")
    docs = documents.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    schema = StructType([StructField("item", kind), StructField("doc", LongType()), StructField("score", LongType())])
    heaps = [spark.createDataFrame([], schema)]
    for block in _blocks(pairs, block_terms):
        index = spark.sparkContext.broadcast(block)
        texts, terms, held = _statistics(docs, index)
        if texts:
            weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * int(df) + 1))) for df in held], np.int64)
            found = docs.mapInArrow(_heaps(index, weights, texts, terms, k), schema)
            heaps.append(scratch.keep(found, f"heaps-{len(heaps)}"))
        index.unpersist()
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = reduce(DataFrame.unionByName, heaps).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item), "rank", F.col("doc").alias(id), "score")


def search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
