"""File and table sources and sinks: Parquet, header CSV, path-managed tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessera.session import ensure_utc, join_path

log = logging.getLogger(__name__)

# Texts a CSV reader of the pandas family treats as missing. A load job passes
# them explicitly, since Spark's CSV reader keeps them as text.
MISSING_TOKENS = ("", "NA", "NaN", "null", "N/A", "None", "nan")
# Text the CSV reader reports for an unquoted empty field, turned into NULL.
_NULL_MARK = "\u0000"


def table_path(folder: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``folder``."""
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` stored in ``folder`` (days are computed in UTC)."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet file or folder."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing whatever the target folder held."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_if_absent(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a dataset only when nothing exists at ``path`` yet."""
    writer = df.write.mode("ignore").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read header CSV. Types are inferred only when no schema is given.

    With a schema, the header's column names must match it (in any case), so
    a file with reordered or missing columns fails instead of loading values
    into the wrong columns.
    """
    # Unquoted empty fields read as NULL and quoted ones ("") as empty text,
    # matching what ``write_csv`` writes.
    reader = (spark.read.option("header", "true").option("mode", "PERMISSIVE")
              .option("nullValue", _NULL_MARK).option("emptyValue", "").option("escape", '"'))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write header CSV, replacing the target folder.

    Text is written exactly (Spark's writer trims surrounding spaces unless
    told not to), and empty strings are quoted so that they read back as
    empty text, not as missing values.
    """
    (df.write.mode("overwrite").option("header", "true")
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .option("emptyValue", '""').option("escape", '"').csv(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, checked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty Parquet table with ``schema`` unless one exists at ``path``."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows by column name. Without a key, a rerun appends the rows again."""
    df.write.mode("append").parquet(path)


def format_rows(df: DataFrame, n: int = 20) -> str:
    """The first ``n`` rows rendered as a text table, for logs."""
    rows = df.take(n)
    cols = df.columns
    cells = [[("NULL" if r[c] is None else str(r[c])) for c in cols] for r in rows]
    widths = [max([len(c)] + [len(row[i]) for row in cells]) for i, c in enumerate(cols)]
    line = "+" + "+".join("-" * (w + 2) for w in widths) + "+"
    out = [line, "| " + " | ".join(c.ljust(w) for c, w in zip(cols, widths)) + " |", line]
    out += ["| " + " | ".join(v.ljust(w) for v, w in zip(row, widths)) + " |" for row in cells]
    out.append(line)
    return "\n".join(out)


def show_rows(df: DataFrame, n: int = 20) -> str:
    """Print (and log) the first ``n`` rows of ``df`` as a table; returns the text."""
    text = format_rows(df, n)
    print(text)
    log.info("first %d rows:\n%s", n, text)
    return text
