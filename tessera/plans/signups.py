"""Sign-up form jobs: parsing raw text fields, validation with a reject table,
defaults, bands, display names, birth-date fields and password rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbers import INTEGER_TEXT, parse_int
from tessera.functions.text import title_case_runs
from tessera.session import join_path, new_work_dir
from tessera.sources.files import append_table, read_table, write_parquet
from tessera.sources.rejects import reject_rows

# Characters that satisfy the password symbol rule.
PASSWORD_SYMBOLS = "!@#$%"
DEFAULT_AGE = "18"


def _signups(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "signups")


# ---------------------------------------------------------------- ages

def parse_signup_ages(signups: DataFrame) -> DataFrame:
    """The integer stated by each age text, NULL where it is not one."""
    return signups.select("signup_id", F.col("age").alias("age_text"), parse_int("age").alias("age_value"))


def run_parse_signup_ages(spark: SparkSession, tables: str) -> DataFrame:
    """Integer ages of every sign-up of ``tables``."""
    return parse_signup_ages(_signups(spark, tables))


# Unicode white space as RE2 writes it, for trimming in the SQL answers.
_DUCK_TRIM = r"^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$"
_DUCK_AGE = rf"""CASE WHEN regexp_full_match(regexp_replace(age, '{_DUCK_TRIM}', '', 'g'), '[+-]?[0-9]+')
     THEN TRY_CAST(regexp_replace(age, '{_DUCK_TRIM}', '', 'g') AS INTEGER) END"""

PARSE_SIGNUP_AGES_SQL = f"""
SELECT signup_id, age AS age_text, {_DUCK_AGE} AS age_value FROM signups
"""


def validate_rows(df: DataFrame, rules: list[tuple[str, Column]], name: str = "failure") -> DataFrame:
    """Tag each row with the first rule it breaks (``name``) and ``valid``.

    ``rules`` are (label, broken-condition) pairs checked in order; a NULL
    condition counts as not broken.
    """
    first = None
    for label, broken in rules:
        first = (F.when(F.coalesce(broken, F.lit(False)), F.lit(label)) if first is None
                 else first.when(F.coalesce(broken, F.lit(False)), F.lit(label)))
    failure = first.otherwise(F.lit(None).cast("string")) if first is not None else F.lit(None).cast("string")
    return df.withColumn(name, failure).withColumn("valid", F.col(name).isNull())


def age_rules() -> list[tuple[str, Column]]:
    """Age rules in order: not an integer, then negative."""
    return [("not_integer", F.col("age_value").isNull()), ("negative", F.col("age_value") < 0)]


def validate_signups(signups: DataFrame) -> DataFrame:
    """First failed age rule per sign-up: not an integer, then negative."""
    ages = signups.select("signup_id", "age", parse_int("age").alias("age_value"))
    return validate_rows(ages, age_rules())


def run_validate_signups(spark: SparkSession, tables: str, clean_target: str | None = None,
                         reject_target: str | None = None,
                         as_of: dt.datetime | None = None) -> DataFrame:
    """Tag sign-ups, write the valid ones to a clean table and append failures to a reject table."""
    work = new_work_dir(spark, "validate_signups")
    tagged = validate_signups(_signups(spark, tables)).cache()
    write_parquet(tagged.where("valid").select("signup_id", "age_value"),
                  clean_target or join_path(work, "clean"))
    rejects = reject_rows(tagged.where(~F.col("valid")), "failure", F.col("age"), key="signup_id",
                          at=as_of)
    append_table(rejects, reject_target or join_path(work, "rejects"))
    return tagged.select("signup_id", "age_value", "failure", "valid")


VALIDATE_SIGNUPS_SQL = f"""
WITH a AS (SELECT signup_id, {_DUCK_AGE} AS age_value FROM signups)
SELECT signup_id, age_value,
       CASE WHEN age_value IS NULL THEN 'not_integer' WHEN age_value < 0 THEN 'negative' END AS failure,
       (age_value IS NOT NULL AND age_value >= 0) AS valid
FROM a
"""


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """A constant for each absent (NULL) field named in ``defaults``; present values stay."""
    return df.fillna(defaults)


def fill_signup_defaults(signups: DataFrame, default_age: str = DEFAULT_AGE) -> DataFrame:
    """Age text, with the default where it is absent (empty text is not absent)."""
    return fill_defaults(signups.select("signup_id", "age"), {"age": default_age})


def run_fill_signup_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Sign-up ages with the default for absent ones over ``tables``."""
    return fill_signup_defaults(_signups(spark, tables))


FILL_SIGNUP_DEFAULTS_SQL = "SELECT signup_id, COALESCE(age, '18') AS age FROM signups"


def band(value: Column, rules: list[tuple[Column, str]], default: str | None) -> Column:
    """Ordered threshold labels; NULL input gives NULL."""
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for cond, label in rules:
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def age_bands(signups: DataFrame) -> DataFrame:
    """Age band (minor, adult, senior) and grade status (pass from 4.0) per sign-up."""
    age = parse_int("age")
    score = F.col("score")
    return signups.select(
        "signup_id", age.alias("age_value"),
        band(age, [(age < 18, "minor"), (age >= 65, "senior")], "adult").alias("age_band"),
        band(score, [(score >= 4.0, "pass")], "fail").alias("grade_status"))


def run_age_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Age bands and grade status of every sign-up of ``tables``."""
    return age_bands(_signups(spark, tables))


AGE_BANDS_SQL = f"""
WITH a AS (SELECT signup_id, {_DUCK_AGE} AS age_value, score FROM signups)
SELECT signup_id, age_value,
       CASE WHEN age_value IS NULL THEN NULL WHEN age_value < 18 THEN 'minor'
            WHEN age_value >= 65 THEN 'senior' ELSE 'adult' END AS age_band,
       CASE WHEN score IS NULL THEN NULL WHEN score >= 4.0 THEN 'pass' ELSE 'fail' END AS grade_status
FROM a
"""


# ---------------------------------------------------------------- names

def normalize_labels(text: str | Column, case: str = "title") -> Column:
    """Underscores become spaces; then title, lower or upper case."""
    spaced = F.translate(F.col(text) if isinstance(text, str) else text, "_", " ")
    if case == "title":
        return title_case_runs(spaced)
    if case == "lower":
        return F.lower(spaced)
    if case == "upper":
        return F.upper(spaced)
    raise ValueError(f"unknown case {case!r}")


def normalize_user_names(signups: DataFrame) -> DataFrame:
    """Display names: underscores to spaces, each run of letters title-cased."""
    return signups.select("signup_id", "user_name", normalize_labels("user_name").alias("display_name"))


def run_normalize_user_names(spark: SparkSession, tables: str) -> DataFrame:
    """Display names of every sign-up of ``tables``."""
    return normalize_user_names(_signups(spark, tables))


NORMALIZE_USER_NAMES_SQL = r"""
WITH c AS (SELECT signup_id, user_name, string_split(replace(user_name, '_', ' '), '') AS ch FROM signups)
SELECT signup_id, user_name,
       array_to_string(list_transform(ch, lambda x, i:
           CASE WHEN regexp_matches(x, '^\pL$') AND (i = 1 OR NOT regexp_matches(ch[i - 1], '^\pL$'))
                THEN upper(x) ELSE lower(x) END), '') AS display_name
FROM c
"""


# ---------------------------------------------------------------- birth fields

def split_numeric_fields(text: str | Column, names: list[str]) -> tuple[list[Column], Column]:
    """Split on white-space runs into exactly ``len(names)`` integers.

    Returns the integer columns (NULL unless all fields are integers) and an
    error column: ``wrong_count``, ``bad_token`` or NULL.
    """
    t = F.col(text) if isinstance(text, str) else text
    fields = F.coalesce(F.regexp_extract_all(t, F.lit(r"(?U)[^\s]+"), 0), F.array().cast("array<string>"))
    n = len(names)
    ints = [F.when(F.get(fields, i).rlike(INTEGER_TEXT), F.get(fields, i).try_cast("int")) for i in range(n)]
    all_ok = F.lit(True)
    for v in ints:
        all_ok = all_ok & v.isNotNull()
    error = (F.when(F.size(fields) != n, F.lit("wrong_count"))
              .when(~all_ok, F.lit("bad_token")))
    ok = error.isNull()
    return [F.when(ok, v).alias(name) for v, name in zip(ints, names)], error.alias("error")


def split_birth_fields(signups: DataFrame) -> DataFrame:
    """Day, month and year integers of each birth text, or an error label."""
    cols, error = split_numeric_fields("birth_text", ["day", "month", "year"])
    return signups.select("signup_id", *cols, error)


def run_split_birth_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Birth-date fields of every sign-up of ``tables``."""
    return split_birth_fields(_signups(spark, tables))


_DUCK_FIELDS = r"COALESCE(regexp_extract_all(birth_text, '[^\t\n\x0B\f\r \x{85}\pZ]+'), CAST([] AS VARCHAR[]))"

SPLIT_BIRTH_FIELDS_SQL = f"""
WITH f AS (SELECT signup_id, {_DUCK_FIELDS} AS f FROM signups),
g AS (SELECT signup_id, len(f) AS n,
             CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS d,
             CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS m,
             CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS y
      FROM f)
SELECT signup_id,
       CASE WHEN n = 3 AND d IS NOT NULL AND m IS NOT NULL AND y IS NOT NULL THEN d END AS day,
       CASE WHEN n = 3 AND d IS NOT NULL AND m IS NOT NULL AND y IS NOT NULL THEN m END AS month,
       CASE WHEN n = 3 AND d IS NOT NULL AND m IS NOT NULL AND y IS NOT NULL THEN y END AS year,
       CASE WHEN n <> 3 THEN 'wrong_count'
            WHEN d IS NULL OR m IS NULL OR y IS NULL THEN 'bad_token' END AS error
FROM g
"""


# ---------------------------------------------------------------- passwords

def audit_string_policy(text: str | Column, min_length: int = 8,
                        symbols: str = PASSWORD_SYMBOLS) -> Column:
    """Array of the broken rules, in order: length, upper, lower, digit, symbol."""
    t = F.col(text) if isinstance(text, str) else text
    symbol_class = "[" + "".join("\\" + ch for ch in symbols) + "]"
    checks = [
        ("length", F.length(t) < min_length),
        ("upper", ~t.rlike(r"\p{Lu}")),
        ("lower", ~t.rlike(r"\p{Ll}")),
        ("digit", ~t.rlike(r"\p{Nd}")),
        ("symbol", ~t.rlike(symbol_class)),
    ]
    return F.array_compact(F.array(*[F.when(broken, F.lit(label)) for label, broken in checks]))


def audit_password_policy(signups: DataFrame) -> DataFrame:
    """Every password rule each proposed password fails; the password is not returned."""
    failures = audit_string_policy("password")
    return signups.select("signup_id", failures.alias("failures"), (F.size(failures) == 0).alias("valid"))


def run_audit_password_policy(spark: SparkSession, tables: str) -> DataFrame:
    """Broken password rules of every sign-up of ``tables``."""
    return audit_password_policy(_signups(spark, tables))


AUDIT_PASSWORD_POLICY_SQL = r"""
WITH f AS (SELECT signup_id, list_filter([
    CASE WHEN length(password) < 8 THEN 'length' END,
    CASE WHEN NOT regexp_matches(password, '\p{Lu}') THEN 'upper' END,
    CASE WHEN NOT regexp_matches(password, '\p{Ll}') THEN 'lower' END,
    CASE WHEN NOT regexp_matches(password, '\p{Nd}') THEN 'digit' END,
    CASE WHEN NOT regexp_matches(password, '[!@#$%]') THEN 'symbol' END], lambda x: x IS NOT NULL) AS failures
  FROM signups)
SELECT signup_id, failures, len(failures) = 0 AS valid FROM f
"""
