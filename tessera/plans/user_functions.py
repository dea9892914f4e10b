"""User functions over sign-up forms, and matrix lookups over embeddings.

``apply_function`` and ``apply_capturing_errors`` show how a team plugs its
own Python function into a job: here, extracting the e-mail domain of each
sign-up, and converting each age text with Python's ``int`` while keeping
the failures as data. ``locate_in_matrix`` reshapes each embedding into a
matrix of quantized values and reports where a value sits in each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tessera.functions.arrays import locate_in_rows, matrix_shape
from tessera.operators.udf import apply_capturing_errors, apply_function
from tessera.sources.files import read_table


def email_domain(email: str | None) -> str | None:
    """Lower-cased domain of an address with exactly one '@', else None."""
    if email is None or email.count("@") != 1:
        return None
    domain = email.split("@", 1)[1].strip().lower()
    return domain or None


def run_apply_function(spark: SparkSession, tables: str) -> DataFrame:
    """The e-mail domain of every sign-up, computed by a user-supplied function."""
    signups = read_table(spark, tables, "signups").select("signup_id", "email")
    return apply_function(signups, email_domain, ["email"], StringType(), name="value")


def run_apply_capturing_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Every sign-up age converted with Python's ``int``; failures keep the name and message."""
    signups = read_table(spark, tables, "signups").select("signup_id", "age")
    applied = apply_capturing_errors(signups, int, ["age"], LongType(), name="result")
    return applied.select("signup_id", "age", F.col("result.value").alias("value"),
                          F.col("result.error_function").alias("error_function"),
                          F.col("result.error_message").alias("error_message"))


def embedding_matrix(embedding: str, width: int = 8, scale: float = 10.0) -> F.Column:
    """Rows of ``width`` values, each value multiplied by ``scale`` and rounded to an integer."""
    values = F.transform(F.col(embedding), lambda x: F.round(x * scale).cast("int"))
    rows = F.ceil(F.size(values) / width).cast("int")
    return F.transform(F.sequence(F.lit(0), rows - 1),
                       lambda r: F.slice(values, r * width + 1, width))


def locate_in_matrix(embeddings: DataFrame, value: int = 0, width: int = 8) -> DataFrame:
    """Matrix shape and, per matrix row, the 1-based column of the first ``value`` (0 if absent)."""
    m = embeddings.select("vec_id", embedding_matrix("embedding", width).alias("matrix"))
    n_rows, n_cols = matrix_shape("matrix")
    hits = locate_in_rows("matrix", value)
    first_row = F.array_position(F.transform(hits, lambda h: h > 0), True)
    return m.select("vec_id", n_rows.alias("n_rows"), n_cols.alias("n_cols"), hits.alias("positions"),
                    F.when(first_row > 0, first_row).alias("first_row"),
                    F.when(first_row > 0, F.get(hits, first_row - 1)).alias("first_col"))


def run_locate_in_matrix(spark: SparkSession, tables: str, value: int = 0) -> DataFrame:
    """Matrix shape and value positions for every embedding of ``tables``."""
    return locate_in_matrix(read_table(spark, tables, "embeddings"), value)


APPLY_FUNCTION_SQL = """
SELECT signup_id, email,
       CASE WHEN length(email) - length(replace(email, '@', '')) = 1
            THEN NULLIF(lower(trim(split_part(email, '@', 2))), '') END AS value
FROM signups
"""

LOCATE_IN_MATRIX_SQL = """
WITH v AS (SELECT vec_id, list_transform(embedding, lambda x: CAST(round(CAST(x AS DOUBLE) * 10) AS INTEGER)) AS vals
           FROM embeddings),
m AS (SELECT vec_id, list_transform(range(0, CAST(ceil(len(vals) / 8) AS BIGINT)),
                                    lambda r: vals[r * 8 + 1: r * 8 + 8]) AS matrix FROM v),
h AS (SELECT vec_id, matrix, list_transform(matrix, lambda row: CAST(COALESCE(list_position(row, 0), 0) AS BIGINT)) AS hits
      FROM m)
SELECT vec_id, CAST(len(matrix) AS INTEGER) AS n_rows,
       CAST(CASE WHEN len(matrix) > 0 THEN len(matrix[1]) ELSE 0 END AS INTEGER) AS n_cols,
       hits AS positions,
       CAST(NULLIF(list_position(list_transform(hits, lambda x: x > 0), true), 0) AS INTEGER) AS first_row,
       hits[NULLIF(list_position(list_transform(hits, lambda x: x > 0), true), 0)] AS first_col
FROM h
"""
