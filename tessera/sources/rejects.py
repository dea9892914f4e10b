"""Reject tables: rows a job could not use, kept with a time, a level and a reason.

A reject row records when it was written, the level (``ERROR``), the key of
the offending row, the failed rule and the offending text, the fields an
error log line carries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_SCHEMA = "logged_at timestamp, level string, key string, reason string, message string"


def reject_rows(df: DataFrame, reason: str | Column, offending: Column, key: str,
                at: dt.datetime | None = None, level: str = "ERROR") -> DataFrame:
    """Reject records for the rows of ``df``.

    ``at`` fixes the logged time (for reproducible runs); by default it is
    the time the job runs.
    """
    when = F.lit(at) if at is not None else F.current_timestamp()
    r = F.col(reason) if isinstance(reason, str) else reason
    return df.select(when.cast("timestamp").alias("logged_at"), F.lit(level).alias("level"),
                     F.col(key).cast("string").alias("key"), r.cast("string").alias("reason"),
                     offending.cast("string").alias("message"))


def write_rejects(df: DataFrame, target: str) -> None:
    """Append reject records to the reject table at ``target``."""
    df.select("logged_at", "level", "key", "reason", "message").write.mode("append").parquet(target)
