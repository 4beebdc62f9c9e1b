"""Reading a table in parallel by a text key.

Spark splits a database read by numbers or dates only.  Here the key itself is
sampled, and its quantiles bound slices of about equal size.  Each slice has a
condition of its own; together they cover every key exactly once, missing ones too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sampled keys for each slice: enough that a slice strays from the average by a few percent only.
SAMPLED = 2000


def split_points(keys: DataFrame, key: str, slices: int, rows: int | None = None, seed: int = 1) -> list[str]:
    """At most ``slices - 1`` keys, ascending, that cut the table into slices of about equal size.

    At most about ``SAMPLED`` keys per slice reach the driver.  A key that fills several slices bounds one only.
    """
    rows = keys.count() if rows is None else rows
    share = min(1.0, SAMPLED * slices / max(rows, 1))
    some = keys.select(key) if share == 1 else keys.select(key).sample(share, seed)
    # Texts in the order of their code points, which is that of their UTF-8 bytes.
    found = sorted(r[0] for r in some.where(F.col(key).isNotNull()).collect())
    points = {found[len(found) * i // slices] for i in range(1, slices)} if found else set()
    return sorted(points - {found[0]} if found else points)


def bounds(points: Sequence[str]) -> list[tuple[str | None, str | None]]:
    """Lower (included) and upper (excluded) bound of each slice; None is no bound."""
    return list(zip([None, *points], [*points, None]))


def condition(key: str, low: str | None, high: str | None) -> str:
    """SQL that holds for the keys of one slice.  Missing keys belong to the first.

    The source must compare the key by its bytes; where its order differs, give a
    ``key`` such as ``BINARY uuid``.
    """
    parts = []
    for sign, value in ((">=", low), ("<", high)):
        if value is not None:
            escaped = value.replace("\\", "\\\\").replace("'", "''")  # as MySQL and Spark read texts
            parts.append(f"{key} {sign} '{escaped}'")
    found = " AND ".join(parts) or "1 = 1"
    return found if low is not None else f"({found} OR {key} IS NULL)"


def read_database_slices(spark: SparkSession, url: str, table: str, key: str, points: Sequence[str],
                         properties: dict | None = None) -> DataFrame:
    """A whole database table, each slice by a connection of its own."""
    return spark.read.jdbc(url, table, predicates=[condition(key, *b) for b in bounds(points)], properties=properties or {})


def slice_table(read: Callable[[], DataFrame], key: str, slices: int = 16) -> DataFrame:
    """Read a table slice by slice and return ``slice, from_<key>, until_<key>, rows``.

    ``read`` gives the table anew for every slice, which reads only its own rows.  The
    rows' number and the sum of their hashes must equal those of the whole table; a row
    that was read twice or not at all fails the job.
    """
    if slices < 1:
        raise ValueError("at least one slice is needed")
    name, low_name, high_name = F.col(key), f"from_{key}", f"until_{key}"
    digest = F.sum(F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in read().columns)).cast("decimal(38,0)"))
    rows, whole = read().agg(F.count("*"), digest).first()
    limits = bounds(split_points(read(), key, slices, rows))

    def part(i: int, low: str | None, high: str | None) -> DataFrame:
        inside = (F.lit(True) if low is None else name >= low) & (F.lit(True) if high is None else name < high)
        return read().where(inside | name.isNull() if low is None else inside).agg(F.count("*").alias("rows"), digest.alias("digest")) \
            .select(F.lit(i).alias("slice"), F.lit(low).cast("string").alias(low_name), F.lit(high).cast("string").alias(high_name), "rows", "digest")

    found = reduce(DataFrame.unionByName, (part(i, *b) for i, b in enumerate(limits, 1))).toArrow()
    if sum(found["rows"].to_pylist()) != rows or sum(d or 0 for d in found["digest"].to_pylist()) != (whole or 0):
        raise RuntimeError(f"the slices hold other rows than the table's {rows}")
    return read().sparkSession.createDataFrame(found.drop(["digest"]))
