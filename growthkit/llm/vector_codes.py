"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Codebooks are fitted by k-means in whole numbers, so every machine gets the same
codes.  Tasks add up the parts of each entry; only these sums, whose number does
not depend on the table, reach the driver.

The nearest entry is found by slicing.  For each dimension the entries'
coordinates are sorted, and the mask at place ``i`` has the bits of the ``i``
smallest.  The distance to one entry is the radius: whatever is nearer lies within
it in every dimension, which two masks tell for a dimension and their AND for all.
Only the entries left in the mask are measured, so the result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.llm.scratch import Scratch

#: Components beyond this, after scaling, could overflow the 64-bit sums.
MOST = 1 << 27


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest of up to 64 entries (the first of equally near ones) and its squared distance."""
    order = np.argsort(entries, axis=0, kind="stable")
    bits = np.concatenate((np.zeros((1, entries.shape[1]), np.uint64), np.uint64(1) << order.astype(np.uint64)))
    coordinates, masks = np.sort(entries, axis=0), np.bitwise_or.accumulate(bits, axis=0)
    # The entry that is next in the dimension in which they differ most gives the radius.
    widest = int(np.argmax(coordinates[-1] - coordinates[0]))
    guess = order[np.minimum(np.searchsorted(coordinates[:, widest], points[:, widest]), len(entries) - 1), widest]
    radius = np.ceil(np.sqrt(((points - entries[guess]) ** 2).sum(axis=1))).astype(np.int64) + 1
    inside = np.full(len(points), ~np.uint64(0))
    for d in range(entries.shape[1]):
        low = np.searchsorted(coordinates[:, d], points[:, d] - radius, side="left")
        high = np.searchsorted(coordinates[:, d], points[:, d] + radius, side="right")
        inside &= masks[high, d] ^ masks[low, d]
    best, nearest = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
    for e, entry in enumerate(entries):
        rows = np.flatnonzero(inside >> np.uint64(e) & np.uint64(1))
        distance = ((points[rows] - entry) ** 2).sum(axis=1)
        closer = distance < best[rows]
        best[rows[closer]], nearest[rows[closer]] = distance[closer], e
    return nearest, best


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """The vectors as an array of rows, parts and components."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), parts, -1)


def _whole(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; a component that is too large fails the job."""
    return F.transform(vector, lambda x: F.when(F.abs(x) < F.lit(MOST / scale), F.floor(x.cast("double") * scale))
                       .otherwise(F.raise_error(F.lit(f"vector component beyond {MOST // scale}")).cast("bigint")))


def whole_vectors(vectors: DataFrame, vector: str, scale: int) -> DataFrame:
    """Rows whose vector holds finite numbers only, with the vector in whole numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return vectors.where(F.coalesce(finite & (F.size(vector) > 0), F.lit(False))) \
        .withColumn(vector, _whole(F.col(vector), scale))


def fit_codebooks(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", parts: int = 8,
                  entries: int = 16, rounds: int = 6) -> np.ndarray | None:
    """Codebooks (part, entry, component) of whole vectors, started from the vectors with the smallest ids.

    Each round assigns every part to its nearest entry and moves each entry to the
    mean of its parts, rounded down; entries without parts stay.  None without vectors.
    """
    first = vectors.where(F.col(id).isNotNull()).orderBy(id, vector).limit(entries).select(vector).toArrow()
    if not first.num_rows:
        return None
    books = _parts(first.column(0).combine_chunks(), parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        def sums(rows: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for batch in rows:
                points = _parts(batch.column(0), parts)
                for p, book in enumerate(books):
                    nearest, _ = nearest_entries(points[:, p], book)
                    np.add.at(total[p, :, :-1], nearest, points[:, p])
                    total[p, :, -1] += np.bincount(nearest, minlength=len(book))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "n"])

        found = vectors.select(vector).mapInArrow(sums, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
        total = found.orderBy("place").toPandas()["n"].to_numpy(np.int64).reshape(*books.shape[:2], -1)
        used = total[..., -1:] > 0
        moved = np.where(used, total[..., :-1] // np.maximum(total[..., -1:], 1), books)
        if (moved == books).all():
            break
        books = moved
    return books


def encode(vectors: DataFrame, books: np.ndarray, id: str = "vec_id", vector: str = "embedding",
           label: str = "label") -> DataFrame:
    """Code of every whole vector (two hex digits a part) and its squared distance from what the code stands for."""
    def codes(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.frombuffer(b"0123456789abcdef", np.uint8)
        for batch in rows:
            points = _parts(batch.column(2), len(books))
            found = [nearest_entries(points[:, p], book) for p, book in enumerate(books)]
            code = np.stack([n for n, _ in found], axis=1)
            text = np.ascontiguousarray(digits[np.stack((code >> 4, code & 15), axis=2)]).tobytes().decode()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([text[i:i + 2 * len(books)] for i in range(0, len(text), 2 * len(books))], pa.string()),
                 pa.array(np.sum([d for _, d in found], axis=0))], names=["id", "label", "code", "error"])

    rows = vectors.select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(vector))
    return rows.mapInArrow(codes, f"id {rows.schema['id'].dataType.simpleString()}, "
                                  f"label {rows.schema['label'].dataType.simpleString()}, code string, error bigint")


def compress(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 8,
             entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """Codes of all vectors: the id, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    Vectors that are NULL, empty or hold NULL or numbers that aren't finite are left out.
    All others must have one length that ``parts`` divides, and components within
    ``MOST / scale``; anything else fails the job.  ``label_error`` adds up ``error`` over
    the rows of a label; rows without a label are one group.  Repeated rows each count.
    Fewer vectors than ``entries`` make smaller codebooks.  Other columns are ignored.
    """
    if not 0 < entries <= 64:
        raise ValueError("a codebook has 1 to 64 entries")
    scratch = Scratch(vectors.sparkSession, "vector-codes")
    whole = scratch.keep(whole_vectors(vectors.select(id, vector, label), vector, scale), "whole")
    books = fit_codebooks(whole, id, vector, parts, entries, rounds)
    if books is None:
        books = np.zeros((parts, 0, 1), np.int64)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    rows = scratch.keep(encode(whole, books, id, vector, label), "codes")
    sums = scratch.keep(rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "labels")
    scratch.drop("whole")
    return rows.join(sums, F.col("label").eqNullSafe(F.col("of"))) \
        .select(F.col("id").alias(id), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def compress_job(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part codes of all embeddings, sixteen entries a part."""
    return compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
