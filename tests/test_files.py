"""File sources and sinks: exact round trips and write modes."""

from __future__ import annotations

import os

from tessera.session import join_path, new_work_dir
from tessera.sources.files import (append_table, ensure_table, read_csv, write_csv, write_if_absent,
                                   write_parquet)


def test_csv_round_trip_keeps_empty_text_and_nulls(spark):
    # Made-up rows with empty text, a missing value, commas, quotes and accents.
    rows = [(1, "", 1.5), (2, None, None), (3, 'a, "b"', -2.25), (4, "Peña", 0.0), (5, " padded  ", 1e-3)]
    df = spark.createDataFrame(rows, "id long, name string, amount double")
    path = join_path(new_work_dir(spark, "test_csv"), "csv")
    write_csv(df, path)
    back = read_csv(spark, path, "id long, name string, amount double")
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_with_reordered_header_is_rejected(spark):
    path = join_path(new_work_dir(spark, "test_csv_header"), "csv")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as fh:
        fh.write("name,id,amount\nx,1,2.0\n")
    failed = False
    try:
        read_csv(spark, path, "id long, name string, amount double").collect()
    except Exception:
        failed = True
    assert failed


def test_write_modes(spark):
    work = new_work_dir(spark, "test_modes")
    df = spark.createDataFrame([(1,), (2,)], "x long")
    write_if_absent(df, join_path(work, "once"))
    write_if_absent(spark.createDataFrame([(9,)], "x long"), join_path(work, "once"))
    assert sorted(r.x for r in spark.read.parquet(join_path(work, "once")).collect()) == [1, 2]
    ensure_table(spark, join_path(work, "t"), df.schema)
    ensure_table(spark, join_path(work, "t"), df.schema)
    append_table(df, join_path(work, "t"))
    append_table(df, join_path(work, "t"))
    assert spark.read.parquet(join_path(work, "t")).count() == 4
    write_parquet(df, join_path(work, "t"))
    assert spark.read.parquet(join_path(work, "t")).count() == 2
