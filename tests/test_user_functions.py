"""User functions, matrices, text files, generators and calendar columns."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tessera.functions.dates import add_calendar_columns, date_from_epoch_ms
from tessera.plans import user_functions
from tessera.session import join_path, new_work_dir
from tessera.sources.generate import generate_sales, generate_transactions
from tessera.sources.text_files import read_documents
from tests.compare import assert_same_rows


def test_matches_oracle(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        assert_same_rows(user_functions.run_apply_function(spark, folder), folder, user_functions.APPLY_FUNCTION_SQL)
        assert_same_rows(user_functions.run_locate_in_matrix(spark, folder), folder,
                         user_functions.LOCATE_IN_MATRIX_SQL)


def test_apply_function_equals_plain_python(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        rows = user_functions.run_apply_function(spark, folder).collect()
        assert rows
        for r in rows:
            assert r["value"] == user_functions.email_domain(r["email"])


def _python_int(text):
    try:
        return int(text), None, None
    except Exception as exc:
        return None, "int", f"{type(exc).__name__}: {exc}"


def test_capturing_errors_equals_plain_python(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        rows = user_functions.run_apply_capturing_errors(spark, folder).collect()
        assert any(r["error_function"] for r in rows) and any(r["value"] is not None for r in rows)
        for r in rows:
            expected = _python_int(r["age"]) if r["age"] is not None else _python_int(None)
            assert (r["value"], r["error_function"], r["error_message"]) == expected


def test_locate_in_matrix_equals_plain_python(spark, tables):
    rows = user_functions.run_locate_in_matrix(spark, tables, value=0).collect()
    emb = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()}
    for r in rows:
        # Spark rounds half away from zero.
        vals = [int(abs(x) * 10 + 0.5) * (1 if x >= 0 else -1) for x in emb[r["vec_id"]]]
        matrix = [vals[i:i + 8] for i in range(0, len(vals), 8)]
        hits = [row.index(0) + 1 if 0 in row else 0 for row in matrix]
        assert (r["n_rows"], r["n_cols"], list(r["positions"])) == (len(matrix), 8, hits)
        first = next((i for i, h in enumerate(hits) if h), None)
        assert r["first_row"] == (None if first is None else first + 1)


def test_read_documents_reports_missing_files(spark):
    # Made-up files under a fresh folder.
    root = join_path(new_work_dir(spark, "test_docs"), "docs")
    os.makedirs(os.path.join(root, "a"))
    with open(os.path.join(root, "a", "one.txt"), "w") as fh:
        fh.write("hola\nmundo\n")
    with open(os.path.join(root, "two.txt"), "w") as fh:
        fh.write("")
    requested = spark.createDataFrame([("a/one.txt",), ("two.txt",), ("a",), ("nope.txt",)], "path string")
    got = {(r["path"], r["found"], r["text"], r["error"]) for r in read_documents(spark, root, requested).collect()}
    assert got == {("a/one.txt", True, "hola\nmundo\n", None), ("two.txt", True, "", None),
                   ("a", True, "hola\nmundo\n", None), ("nope.txt", False, None, "file not found")}
    by_uri = read_documents(spark, f"file://{root}", requested)
    assert {(r["path"], r["found"], r["text"], r["error"]) for r in by_uri.collect()} == got
    missing_root = read_documents(spark, join_path(root, "absent"), requested)
    assert missing_root.where("found").count() == 0 and missing_root.count() == 4


def test_generators_shapes(spark):
    sales = generate_sales(spark, 20_000, seed=7)
    stats = sales.agg(F.count(F.lit(1)), F.min("customer_id"), F.max("customer_id"), F.min("amount"),
                      F.max("amount"), F.min("sale_date"), F.max("sale_date"),
                      F.count_distinct("country")).collect()[0]
    assert stats[0] == 20_000 and stats[1] >= 0 and stats[2] <= 999_999
    assert 0 <= stats[3] and stats[4] < 1000
    assert stats[5] >= dt.date(2023, 1, 1) and stats[6] <= dt.date(2023, 12, 31) and stats[7] == 5
    assert generate_sales(spark, 1000, seed=7).exceptAll(generate_sales(spark, 1000, seed=7)).count() == 0
    txns = generate_transactions(spark, 10_000, seed=42, n_missing=500)
    t = txns.agg(F.count(F.lit(1)), F.count_if(F.col("amount").isNull()), F.avg("amount"),
                 F.stddev("amount"), F.count_distinct("category"), F.count_distinct("txn_id")).collect()[0]
    assert t[0] == 10_000 and t[1] == 500 and abs(t[2] - 500) < 15 and abs(t[3] - 200) < 15
    assert t[4] == 5 and t[5] == 10_000


def test_calendar_columns(spark):
    df = spark.createDataFrame([(1700000000123,)], "ms long").withColumn("d", date_from_epoch_ms("ms"))
    out = add_calendar_columns(df, "d", offset_days=3, text_format="yyyy-MM-dd").collect()[0]
    assert (out["d"], out["year"], out["month"], out["shifted_date"], out["d_text"]) == (
        dt.date(2023, 11, 14), 2023, 11, dt.date(2023, 11, 17), "2023-11-14")
