"""The shape every growth report shares.

Per dimension value there is a *previous* and a *current* measure; the
report derives ``growth`` and ``growth_pct``, appends a ``Total`` row whose
measures are the sums of the rows and whose percentage is recomputed from
those sums, and sorts with Total last.

The Total is a union with a global aggregate, not a ``rollup``: a rollup would
de-duplicate people across groups and would give no row on empty input,
while the report adds per-group counts (a person on two platforms counts
twice) and always shows a Total row, all NULL when there are no rows.  The
per-group input is a handful of rows, so the second aggregate is cheap and
Spark reuses the exchange that produced the groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthkit.functions.growth import growth, growth_pct

TOTAL_LABEL = "Total"
REPORT_COLUMNS = ("label", "previous_value", "current_value", "growth", "growth_pct")
REPORT_SCHEMA = "label string, previous_value bigint, current_value bigint, growth bigint, growth_pct decimal(27,2)"


def with_growth(df: DataFrame, previous: str = "previous_value", current: str = "current_value") -> DataFrame:
    """Add ``growth`` and ``growth_pct`` computed from two measure columns."""
    return (df.withColumn("growth", growth(previous, current).cast("bigint"))
              .withColumn("growth_pct", growth_pct(previous, current)))


def as_report(df: DataFrame, label: str = "label", previous: str = "previous_value",
              current: str = "current_value") -> DataFrame:
    """Project a per-group frame to the five report columns, growth included."""
    base = df.select(F.col(label).cast("string").alias("label"),
                     F.col(previous).cast("bigint").alias("previous_value"),
                     F.col(current).cast("bigint").alias("current_value"))
    return with_growth(base).select(*REPORT_COLUMNS)


def total_row(report: DataFrame, label: str = TOTAL_LABEL) -> DataFrame:
    """One row: sums of the measures, growth and percentage from the sums.

    A global aggregate always returns one row, so empty input gives a Total of
    NULLs.
    """
    sums = report.agg(F.sum("previous_value").alias("previous_value"),
                      F.sum("current_value").alias("current_value"))
    return with_growth(sums.select(F.lit(label).alias("label"), "previous_value", "current_value")) \
        .select(*REPORT_COLUMNS)


def with_total(report: DataFrame, label: str = TOTAL_LABEL) -> DataFrame:
    """Append the Total row to a report."""
    rows = report.select(*REPORT_COLUMNS)
    return rows.unionByName(total_row(rows, label))


def sort_small(report: DataFrame, order: list[Column]) -> DataFrame:
    """Sort a result whose size is bounded by its number of labels.

    A global ``orderBy`` samples its input to plan a range shuffle, an extra
    job that costs more than sorting a dozen rows; one partition is enough.
    """
    return report.coalesce(1).sortWithinPartitions(*order)
