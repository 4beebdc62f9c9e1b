"""Day-by-day series: every group for every day of a range.

History jobs repeat a daily report for each day of a range in one Spark job
rather than one job per day.  They first reduce the input to one row per
group and day (a small table: groups × days, whatever the data size), then
lay that on a complete grid of groups and days and compare each day with the
one before by an equi-join on the day shifted by one.  The grid is built
with ``explode(sequence(...))`` from the distinct groups, so no cross join
and no single-partition window is involved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _lit_date(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def day_grid(groups: DataFrame, start: dt.date, end: dt.date, group: str = "label",
             day: str = "day") -> DataFrame:
    """Every distinct ``group`` value paired with every day from ``start`` to ``end``."""
    return groups.select(group).distinct() \
        .select(group, F.explode(F.sequence(_lit_date(start), _lit_date(end))).alias(day))


def month_grid(groups: DataFrame, start: dt.date, end: dt.date, group: str = "label",
               month: str = "month") -> DataFrame:
    """Every distinct ``group`` paired with the first day of every month from ``start`` to ``end``."""
    first = F.trunc(_lit_date(start), "month")
    last = F.trunc(_lit_date(end), "month")
    return groups.select(group).distinct() \
        .select(group, F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias(month))


def with_previous(grid: DataFrame, values: DataFrame, keys: list[str], step: str, value: str,
                  previous: str = "previous_value", current: str = "current_value",
                  default: Column | None = None) -> DataFrame:
    """Attach ``value`` on each grid step and on the step before.

    ``step`` is a date column; ``values`` holds ``keys``, ``step`` and
    ``value``.  The previous step is one day, or one month when the grid is
    monthly (``step == "month"``).  Missing values become ``default`` (0).
    """
    fill = F.lit(0) if default is None else default
    v = values.select(*keys, step, F.col(value).alias("_v"))
    shifted = v.select(*keys, (F.add_months(F.col(step), 1) if step == "month"
                               else F.date_add(F.col(step), 1)).alias(step), F.col("_v").alias("_pv"))
    return (grid.join(v, [*keys, step], "left").join(shifted, [*keys, step], "left")
                .withColumn(previous, F.coalesce(F.col("_pv"), fill))
                .withColumn(current, F.coalesce(F.col("_v"), fill))
                .drop("_v", "_pv"))
