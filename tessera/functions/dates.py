"""Calendar columns and date normalization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_from_epoch_ms(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-milliseconds value."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.to_date(F.timestamp_millis(c.cast("long")))


def date_from_iso_prefix(text: str | Column) -> Column:
    """Date written in the first ten characters of ISO text (any offset is ignored)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.substring(c, 1, 10), F.lit("yyyy-MM-dd")).cast("date")


def add_calendar_columns(df: DataFrame, col: str, offset_days: int = 0, text_format: str | None = None) -> DataFrame:
    """Add year, month, the date shifted by ``offset_days`` and, optionally, the value as text."""
    out = df.withColumn("year", F.year(col)).withColumn("month", F.month(col))
    if offset_days:
        out = out.withColumn("shifted_date", F.date_add(F.to_date(col), offset_days))
    if text_format:
        out = out.withColumn(f"{col}_text", F.date_format(col, text_format))
    return out
