"""User-supplied Python functions applied row by row.

The function runs in Python workers on Arrow batches (a pandas UDF): rows
are transferred in columnar batches, and the function is called once per
row inside each batch. Use these only for logic that built-in expressions
cannot state; everything else in the package stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and v != v) or v is pd.NA


def apply_function(df: DataFrame, fn: Callable, cols: Sequence[str], return_type: DataType,
                   name: str = "value") -> DataFrame:
    """Add ``name`` = ``fn(*row values)`` with the declared ``return_type``.

    Missing inputs are passed as None.
    """
    @F.pandas_udf(return_type)
    def call(*series: pd.Series) -> pd.Series:
        rows = zip(*[s.astype(object) for s in series])
        return pd.Series([fn(*[None if _missing(v) else v for v in row]) for row in rows], dtype=object)

    return df.withColumn(name, call(*[F.col(c) for c in cols]))


def capturing_type(return_type: DataType) -> StructType:
    """Result type of ``apply_capturing_errors``: the value and, on failure, who failed and why."""
    return StructType([StructField("value", return_type), StructField("error_function", StringType()),
                       StructField("error_message", StringType())])


def apply_capturing_errors(df: DataFrame, fn: Callable, cols: Sequence[str], return_type: DataType,
                           name: str = "result") -> DataFrame:
    """Add ``name``, a struct of the value and, where ``fn`` raised, its name and message.

    A failing call yields no value instead of failing the job.
    """
    fn_name = getattr(fn, "__name__", type(fn).__name__)

    @F.pandas_udf(capturing_type(return_type))
    def call(*series: pd.Series) -> pd.DataFrame:
        values, functions, messages = [], [], []
        for row in zip(*[s.astype(object) for s in series]):
            try:
                values.append(fn(*[None if _missing(v) else v for v in row]))
                functions.append(None)
                messages.append(None)
            except Exception as exc:
                values.append(None)
                functions.append(fn_name)
                messages.append(f"{type(exc).__name__}: {exc}")
        return pd.DataFrame({"value": pd.Series(values, dtype=object), "error_function": functions,
                             "error_message": messages})

    return df.withColumn(name, call(*[F.col(c) for c in cols]))
