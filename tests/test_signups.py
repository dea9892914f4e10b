"""Sign-up jobs against DuckDB answers and against plain-Python rules."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from tessera.plans import signups
from tests.compare import assert_same_rows

ORACLE_CASES = [
    (signups.run_parse_signup_ages, signups.PARSE_SIGNUP_AGES_SQL),
    (signups.run_validate_signups, signups.VALIDATE_SIGNUPS_SQL),
    (signups.run_fill_signup_defaults, signups.FILL_SIGNUP_DEFAULTS_SQL),
    (signups.run_age_bands, signups.AGE_BANDS_SQL),
    (signups.run_split_birth_fields, signups.SPLIT_BIRTH_FIELDS_SQL),
    (signups.run_audit_password_policy, signups.AUDIT_PASSWORD_POLICY_SQL),
    (signups.run_normalize_user_names, signups.NORMALIZE_USER_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_oracle(spark, tables, odd_tables, job, sql):
    for folder in (tables, odd_tables):
        assert_same_rows(job(spark, folder), folder, sql)


def _python_display_name(name: str) -> str:
    spaced = name.replace("_", " ")
    return "".join(p[:1].upper() + p[1:].lower() if p[:1].isalpha() else p
                   for p in re.findall(r"[^\W\d_]+|[\W\d_]+", spaced))


def test_display_names_follow_python_rule(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        rows = signups.run_normalize_user_names(spark, folder).collect()
        assert rows
        for r in rows:
            assert r["display_name"] == _python_display_name(r["user_name"]), r
        twice = [signups.normalize_labels(F.lit(r["display_name"])) for r in rows[:5]]
        assert [v for v in spark.range(1).select(*twice).collect()[0]] == [r["display_name"] for r in rows[:5]]


def test_rejects_written(spark, tables):
    from tessera.session import join_path, new_work_dir
    work = new_work_dir(spark, "test_rejects")
    tagged = signups.run_validate_signups(spark, tables, join_path(work, "clean"), join_path(work, "rej"))
    bad = tagged.where(~F.col("valid")).count()
    rej = spark.read.parquet(join_path(work, "rej"))
    assert rej.count() == bad and rej.where("level = 'ERROR'").count() == bad
    assert spark.read.parquet(join_path(work, "clean")).count() == tagged.count() - bad
