"""Country codes and country names of the sales feed."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.operators.joins import lookup

# Country names by numeric code, in code order; any other code means "Otro".
COUNTRY_BY_CODE = {0: "Chile", 1: "México", 2: "Argentina", 3: "Perú", 4: "Colombia"}
OTHER_COUNTRY = "Otro"
COUNTRY_BY_CODE = {k: unicodedata.normalize("NFC", v) for k, v in COUNTRY_BY_CODE.items()}
CANONICAL_COUNTRIES = (*COUNTRY_BY_CODE.values(), OTHER_COUNTRY)


def decode_labels(code: str | Column, mapping: dict, default: str | None) -> Column:
    """Map codes to labels with an ordered ``when`` chain and a fallback label.

    The chain stays inside generated code; NULL codes take the fallback.
    """
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for key, label in mapping.items():
        expr = (F.when(c == F.lit(key), F.lit(label)) if expr is None
                else expr.when(c == F.lit(key), F.lit(label)))
    return expr.otherwise(F.lit(default))


def decode_country(code: str | Column) -> Column:
    """Country name of a numeric country code; "Otro" for unknown or missing codes."""
    return decode_labels(code, COUNTRY_BY_CODE, OTHER_COUNTRY)


def canonical_country(value: str | None) -> str | None:
    """Trim, compose to NFC and match a known country ignoring case.

    A known country takes its canonical spelling, any other non-empty text
    stays as the trimmed NFC text, and empty text becomes missing.
    """
    if value is None:
        return None
    text = unicodedata.normalize("NFC", value.strip())
    if not text:
        return None
    lowered = text.lower()
    for name in CANONICAL_COUNTRIES:
        if lowered == name.lower():
            return name
    return text


@F.pandas_udf(StringType())
def _canonical_country_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None or v is pd.NA else canonical_country(v))


def country_mapping(df: DataFrame, col: str, out: str) -> DataFrame:
    """Each distinct non-null spelling of ``col`` with its canonical form in ``out``."""
    spellings = df.select(col).where(F.col(col).isNotNull()).distinct()
    return spellings.select(col, _canonical_country_udf(F.col(col)).alias(out))


def normalize_country(df: DataFrame, col: str, out: str, spellings_from: DataFrame | None = None) -> DataFrame:
    """Add ``out``, the canonical spelling of ``col``.

    Normalization runs once per distinct spelling, not once per row: the
    distinct spellings (a small table, taken from ``spellings_from`` when
    given, e.g. the raw table before an expensive step) are mapped with a
    vectorized UDF and joined back, broadcast when their number is proven
    small. A missing spelling maps to missing.
    """
    mapping = country_mapping(spellings_from if spellings_from is not None else df, col, out)
    return lookup(df, mapping, col, "left")
