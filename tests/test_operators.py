"""Small hand-checked cases for the generic operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from tessera.plans.signups import band, validate_rows


def test_bands_and_rule_order(spark):
    ages = spark.createDataFrame([(a,) for a in [10, 22, 35, 16, 70, None]], "age int")
    age = F.col("age")
    labels = [r[0] for r in ages.select(band(age, [(age < 18, "minor"), (age >= 65, "senior")], "adult")).collect()]
    assert labels == ["minor", "adult", "adult", "minor", "senior", None]
    tagged = validate_rows(ages, [("missing", age.isNull()), ("young", age < 18)]).collect()
    assert [(r["failure"], r["valid"]) for r in tagged] == [
        ("young", False), (None, True), (None, True), ("young", False), (None, True), ("missing", False)]


def test_command_line_runs_a_job(spark, tables, capsys):
    from tessera.__main__ import find_job, main
    assert find_job("top_words").__name__ == "run_top_words"
    assert main(["top_words", tables, "--show", "3"]) == 0
    printed = capsys.readouterr().out
    assert "| rank | word" in printed and printed.count("\n") == 7
