"""Application log lines: parse the standard layout, quarantine the rest, count levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import join_path, new_work_dir
from tessera.sources.files import read_table

# 'YYYY-MM-DD HH:MM:SS,mmm - LEVEL - message' over the whole line.
LOG_LINE_PATTERN = r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}),([0-9]{3}) - ([A-Z]+) - (.*)$"


def split_log_lines(lines: DataFrame, text: str = "line") -> tuple[DataFrame, DataFrame]:
    """(parsed, rejected) lines.

    Parsed lines carry ``ts`` (the written local time read as UTC, with
    milliseconds), ``level`` and ``message``; a line parses only when the
    whole line follows the layout and the date and time are valid.
    Rejected lines keep every input column. One scan feeds both outputs.
    """
    t = F.col(text)
    stamp = F.concat(F.regexp_extract(t, LOG_LINE_PATTERN, 1), F.lit("."), F.regexp_extract(t, LOG_LINE_PATTERN, 2))
    ts = F.when(t.rlike(LOG_LINE_PATTERN),
                F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss.SSS")))
    tagged = lines.withColumn("ts", ts)
    parsed = tagged.where(F.col("ts").isNotNull()).select(
        *[c for c in lines.columns if c != text], "ts",
        F.regexp_extract(t, LOG_LINE_PATTERN, 3).alias("level"),
        F.regexp_extract(t, LOG_LINE_PATTERN, 4).alias("message"))
    rejected = tagged.where(F.col("ts").isNull()).drop("ts")
    return parsed, rejected


def parse_log_lines(log_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed lines, rejected lines) of the log table."""
    parsed, rejected = split_log_lines(log_lines)
    return (parsed.select("line_id", "host", "ts", "level", "message"),
            rejected.select("line_id", "line"))


def run_parse_log_lines(spark: SparkSession, tables: str, reject_target: str | None = None) -> DataFrame:
    """Parse log lines; lines outside the layout go to a reject table."""
    parsed, rejected = parse_log_lines(read_table(spark, tables, "log_lines"))
    target = reject_target or join_path(new_work_dir(spark, "parse_log_lines"), "rejects")
    rejected.write.mode("append").parquet(target)
    return parsed


_DUCK_PARSED = r"""
SELECT line_id, host,
       try_strptime(substr(line, 1, 19), '%Y-%m-%d %H:%M:%S')
         + to_milliseconds(CAST(substr(line, 21, 3) AS INTEGER)) AS ts,
       regexp_extract(line, '^.{23} - ([A-Z]+) - ', 1) AS level,
       substr(line, 30 + length(regexp_extract(line, '^.{23} - ([A-Z]+) - ', 1))) AS message
FROM log_lines
WHERE regexp_full_match(line, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} - [A-Z]+ - .*', 's')
  AND try_strptime(substr(line, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

PARSE_LOG_LINES_SQL = _DUCK_PARSED


def log_level_counts(log_lines: DataFrame) -> DataFrame:
    """Parsed lines per host, UTC day and level."""
    parsed, _ = split_log_lines(log_lines)
    return (parsed.groupBy("host", F.to_date("ts").alias("day"), "level")
                  .agg(F.count(F.lit(1)).alias("lines")))


def run_log_level_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed log lines per host, day and level over ``tables``."""
    return log_level_counts(read_table(spark, tables, "log_lines"))


LOG_LEVEL_COUNTS_SQL = f"""
SELECT host, CAST(ts AS DATE) AS day, level, COUNT(*) AS lines FROM ({_DUCK_PARSED}) GROUP BY ALL
"""
