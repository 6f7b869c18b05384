"""Rendering result rows as report lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def report_line(template: str, *cols: str | Column) -> Column:
    """A ``printf``-style line from columns, e.g. ``report_line('%s max temperature: %.2f F', 'station_id', 'max_temp_f')``."""
    return F.format_string(template, *cols)


def report_lines(df: DataFrame, template: str, *cols: str | Column) -> DataFrame:
    """[line]: one rendered line per row of ``df``, in ``df``'s order."""
    return df.select(report_line(template, *cols).alias("line"))
