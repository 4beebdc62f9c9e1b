"""Growth and growth percentage between a previous and a current measure.

The percentage is computed in decimal arithmetic: ``100 * growth`` and the
base are cast to ``decimal(20,0)``, divided with :func:`try_divide` (so a zero
base gives NULL instead of an ANSI error) and rounded half away from zero to
two places.  Dividing in doubles would round ties such as 14.375 the wrong
way.  The result type is ``decimal(27,2)`` for every report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PCT_TYPE = "decimal(27,2)"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def growth(previous: Column | str, current: Column | str) -> Column:
    """Absolute growth ``current - previous``; may be negative."""
    return _c(current) - _c(previous)


def growth_pct(previous: Column | str, current: Column | str, scale: int = 2) -> Column:
    """``100 * (current - previous) / previous`` rounded half away from zero.

    NULL when ``previous`` is 0 or NULL.
    """
    prev = _c(previous).cast("decimal(20,0)")
    grown = (_c(current).cast("decimal(20,0)") - prev) * F.lit(100).cast("decimal(3,0)")
    return F.round(F.try_divide(grown, F.nullif(prev, F.lit(0))), scale).cast(PCT_TYPE)
