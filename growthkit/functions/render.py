"""HTML rendering of report tables, as Spark expressions.

A report table is a bordered ``<table>`` with one header row and one row per
report row, followed by ``<br>``.  Cells show the label, the integers, the
percentage with two decimals, and NULL as empty text; ``&``, ``<`` and ``>``
are escaped because labels come from data.  Rows are folded into one string
per group with a sorted ``collect_list`` — a report has a handful of rows,
so each group is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthkit.functions.days import report_label_date, to_date

# Markup that opens and closes every table of the mailed document.
TABLE_OPEN = "<table border='1' style='border-collapse: collapse;'>"
TABLE_CLOSE = "</table><br>"


def escape_html(text: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` (ampersand first)."""
    t = F.replace(text, F.lit("&"), F.lit("&amp;"))
    t = F.replace(t, F.lit("<"), F.lit("&lt;"))
    return F.replace(t, F.lit(">"), F.lit("&gt;"))


def as_text(value: Column) -> Column:
    """A cell's text: the value as a string, NULL as empty text."""
    return F.coalesce(value.cast("string"), F.lit(""))


def _cells(tag: str, values: list[Column]) -> Column:
    parts = [F.lit("<tr>")]
    for v in values:
        parts += [F.lit(f"<{tag}>"), escape_html(as_text(v)), F.lit(f"</{tag}>")]
    parts.append(F.lit("</tr>"))
    return F.concat(*parts)


def html_tables(df: DataFrame, headers: list[Column], cells: list[Column], sort_key: list[Column],
                group_by: list[str]) -> DataFrame:
    """One HTML table per group: ``group_by`` columns and ``html``.

    ``headers`` are the header cell texts (columns, so they may depend on the
    group, such as a date); ``cells`` the row cells; rows are ordered by the
    ascending values of ``sort_key`` (NULL first).  One aggregation: each
    group's rows are collected with their sort key and sorted in place.
    """
    keyed = df.select(*group_by, F.struct(*[k.alias(f"k{i}") for i, k in enumerate(sort_key)],
                                          _cells("td", cells).alias("tr")).alias("_row"),
                      _cells("th", headers).alias("_th"))
    folded = keyed.groupBy(*group_by).agg(F.first("_th").alias("_th"),
                                          F.array_sort(F.collect_list("_row")).alias("_rows"))
    body = F.array_join(F.transform("_rows", lambda r: r["tr"]), "")
    return folded.select(*group_by, F.concat(F.lit(TABLE_OPEN), F.col("_th"), body, F.lit(TABLE_CLOSE))
                         .alias("html"))


def with_headers(report: DataFrame, first: str, as_of) -> DataFrame:
    """A report with the mail's column headers and every cell as text (NULL as empty).

    The five columns are relabelled by position: ``first`` (such as
    ``Platform`` or ``Provider``), the day before and the report day as
    ``dd MMM yyyy``, ``Growth`` and ``Growth %``.
    """
    day = to_date(as_of)
    names = [first, report_label_date(day - dt.timedelta(days=1)), report_label_date(day), "Growth", "Growth %"]
    return report.select(*[as_text(F.col(c)).alias(n) for c, n in zip(report.columns[:5], names)])
