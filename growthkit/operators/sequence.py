"""Ordered scans (previous row, next row, running latest) without one task per key.

A window partitioned only by a key puts every row of that key into one task;
for the settings history, one setting holds one row per load, which grows
with the data.  These operators partition the window by ``(key, bucket)``
instead, where the bucket is a coarse, order-preserving part of the order
column (the UTC day of a load time).  The only thing that crosses buckets is
a per-``(key, bucket)`` summary (its first or last row), which is tiny: one
row per key and day.  A window over that summary per key carries it to the
first row of the next bucket.

All three operators add columns and keep every input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def neighbour_in_order(df: DataFrame, keys: list[str], order: str, bucket: str, cols: list[str],
                       prefix: str, direction: str = "previous") -> DataFrame:
    """Values of ``cols`` in the previous (or next) row of the same ``keys`` in ``order``.

    Adds ``<prefix><col>`` for each column and ``<prefix>exists`` (False on a
    key's first row, or last row for ``direction="next"``).  ``bucket`` must be
    non-decreasing in ``order``.  Rows tied on ``order`` are taken in an
    arbitrary but consistent order.
    """
    forward = direction == "previous"
    o = F.col(order).asc() if forward else F.col(order).desc()
    w = Window.partitionBy(*keys, bucket).orderBy(o)
    x = df.withColumn("_pos", F.row_number().over(w))
    for c in cols:
        x = x.withColumn(f"{prefix}{c}", F.lag(c).over(w))
    # The edge row of each bucket: its last row when looking back, its first
    # when looking ahead.
    edge = F.max if forward else F.min
    summary = df.groupBy(*keys, bucket).agg(edge(F.struct(F.col(order).alias("_order"), *cols)).alias("_edge"))
    wb = Window.partitionBy(*keys).orderBy(F.col(bucket).asc() if forward else F.col(bucket).desc())
    carry = summary.select(*keys, bucket, F.lag("_edge").over(wb).alias("_carry"))
    x = _null_safe_join(x, carry, [*keys, bucket])
    first = F.col("_pos") == 1
    for c in cols:
        x = x.withColumn(f"{prefix}{c}", F.when(first, F.col("_carry")[c]).otherwise(F.col(f"{prefix}{c}")))
    return x.withColumn(f"{prefix}exists", ~first | F.col("_carry").isNotNull()).drop("_pos", "_carry")


def running_max_in_order(df: DataFrame, keys: list[str], order: str, bucket: str, value: Column | str,
                         out: str) -> DataFrame:
    """Running maximum of ``value`` over the rows of each key up to and including ties of ``order``.

    With ``value = when(flag, order)`` this is "the latest flagged time so
    far", i.e. a forward fill of run starts.
    """
    v = F.col(value) if isinstance(value, str) else value
    base = df.withColumn("_v", v)
    w = (Window.partitionBy(*keys, bucket).orderBy(order)
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    x = base.withColumn("_in", F.max("_v").over(w))
    summary = base.groupBy(*keys, bucket).agg(F.max("_v").alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, bucket, F.max("_bmax").over(wb).alias("_carry"))
    x = _null_safe_join(x, carry, [*keys, bucket])
    return x.withColumn(out, F.greatest(F.col("_in"), F.col("_carry"))).drop("_v", "_in", "_carry")
