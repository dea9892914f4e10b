"""Article jobs against DuckDB answers, plus small hand-checked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import title_case_runs
from tessera.plans import articles
from tests.compare import assert_same_rows

ORACLE_CASES = [
    (articles.run_search_articles, articles.SEARCH_ARTICLES_SQL),
    (articles.run_filter_articles_by_period, articles.FILTER_ARTICLES_BY_PERIOD_SQL),
    (articles.run_stamp_new_articles, articles.STAMP_NEW_ARTICLES_SQL),
    (articles.run_article_list_page, articles.ARTICLE_LIST_PAGE_SQL),
    (articles.run_extract_first_phone, articles.EXTRACT_FIRST_PHONE_SQL),
    (articles.run_extract_emails, articles.EXTRACT_EMAILS_SQL),
    (articles.run_profile_articles, articles.PROFILE_ARTICLES_SQL),
    (articles.run_letter_profile, articles.LETTER_PROFILE_SQL),
    (articles.run_word_frequencies, articles.WORD_FREQUENCIES_SQL),
    (articles.run_top_words, articles.TOP_WORDS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_oracle(spark, tables, odd_tables, job, sql):
    for folder in (tables, odd_tables):
        assert_same_rows(job(spark, folder), folder, sql)


def test_text_small_cases(spark):
    # Made-up sentences with contacts in them.
    rows = [(1, "Llama al 555-123-4567 o al 987-654-3210 hoy.", "a@b.cl y nuñez1@x.test, a@b.cl"),
            (2, "sin numero 1234-567-89012", ""),
            (3, "(555) 123-4567", "")]
    df = spark.createDataFrame(rows, "article_id long, content string, title string")
    phones = {r[0]: r[2] for r in articles.extract_first_phone(df).collect()}
    assert phones == {1: "555-123-4567", 2: "234-567-8901", 3: None}
    emails = articles.extract_emails(df.withColumn("content", F.col("title"))).collect()
    assert [(r["position"], r["email"]) for r in emails] == [(0, "a@b.cl"), (1, "ez1@x.test"), (2, "a@b.cl")]


def test_profile_small_case(spark):
    text = "Llueve otra vez en el puerto! Nadie abre los paraguas, y nadie corre. Raro?"
    df = spark.createDataFrame([(1, "t", text)], "article_id long, title string, content string")
    r = articles.profile_articles(df).collect()[0]
    assert (r["words"], r["sentences"], r["term_count"]) == (14, 3, 0)
    assert r["longest_word"] == "paraguas,"


def test_title_case_runs(spark):
    df = spark.createDataFrame([("ab-cd o'x a1b",), ("mAríA_josé  x",), ("",)], "s string")
    out = [r[0] for r in df.select(title_case_runs(F.translate("s", "_", " "))).collect()]
    assert out == ["Ab-Cd O'X A1B", "María José  X", ""]


def test_list_page_past_end_is_empty(spark, tables):
    arts = spark.read.parquet(f"{tables}/articles.parquet")
    assert articles.article_list_page(arts, page=10_000).count() == 0
    second = articles.article_list_page(arts, page=2).collect()
    assert [r["position"] for r in second][:1] == [101]


def test_search_laws(spark, tables):
    arts = spark.read.parquet(f"{tables}/articles.parquet")
    base = articles.search_articles(arts, "de")
    assert base.count() == articles.search_articles(arts, "DE").count()
    assert articles.search_articles(arts, "de ra").exceptAll(base).count() == 0
    assert articles.search_articles(arts, "").count() == arts.count()
