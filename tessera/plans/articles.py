"""Jobs over blog articles: admin search, date filters, id stamping, list pages,
contact extraction and text profiles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import (EMAIL_PATTERN, PHONE_PATTERN, SENTENCE_MARKS, VOWELS,
                                    all_matches, count_substring, first_longest, first_match, words)
from tessera.operators.aggregates import top_k_frequent
from tessera.operators.windows import global_row_number
from tessera.session import join_path, new_work_dir
from tessera.sources.files import append_table, path_exists, read_table

UTC = dt.timezone.utc


def _as_utc(moment: str | dt.datetime) -> dt.datetime:
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    return moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)


# ---------------------------------------------------------------- search

def search_rows(df: DataFrame, fields: list[str], query: str) -> DataFrame:
    """Rows where every white-space separated term of ``query`` occurs in some field.

    Both sides are lower-cased; an empty query matches every row.
    """
    cond = F.lit(True)
    for term in query.lower().split():
        in_any = F.lit(False)
        for f in fields:
            in_any = in_any | F.coalesce(F.lower(F.col(f)).contains(F.lit(term)), F.lit(False))
        cond = cond & in_any
    return df.where(cond)


def search_articles(articles: DataFrame, query: str = "De Ra") -> DataFrame:
    """Articles whose title contains every search term, ignoring case."""
    return search_rows(articles, ["title"], query).select("article_id", "title", "created_at")


def run_search_articles(spark: SparkSession, tables: str, query: str = "De Ra") -> DataFrame:
    """Title search over the articles table of ``tables``."""
    return search_articles(read_table(spark, tables, "articles"), query)


SEARCH_ARTICLES_SQL = """
SELECT article_id, title, created_at FROM articles
WHERE contains(lower(title), 'de') AND contains(lower(title), 'ra')
"""


# ---------------------------------------------------------------- periods

def period_bounds(as_of: str | dt.datetime) -> list[tuple[str, dt.datetime, dt.datetime]]:
    """Half-open [start, end) ranges of the four list filters around ``as_of`` (UTC days)."""
    moment = _as_utc(as_of)
    day = moment.replace(hour=0, minute=0, second=0, microsecond=0)
    month = day.replace(day=1)
    next_month = (month + dt.timedelta(days=32)).replace(day=1)
    year = day.replace(month=1, day=1)
    return [
        ("today", day, day + dt.timedelta(days=1)),
        ("past_7_days", day - dt.timedelta(days=7), day + dt.timedelta(days=1)),
        ("this_month", month, next_month),
        ("this_year", year, year.replace(year=year.year + 1)),
    ]


def filter_period(df: DataFrame, col: str, as_of: str | dt.datetime) -> DataFrame:
    """One row per (period, row) whose ``col`` lies in that period's range.

    One scan: rows outside the union of all ranges are filtered with literal
    bounds (pushed to the Parquet reader), then each row is exploded into the
    periods that contain it.
    """
    bounds = period_bounds(as_of)
    lo = min(b[1] for b in bounds)
    hi = max(b[2] for b in bounds)
    c = F.col(col)
    candidates = df.where((c >= F.lit(lo)) & (c < F.lit(hi)))
    names = F.array(*[F.when((c >= F.lit(s)) & (c < F.lit(e)), F.lit(name)) for name, s, e in bounds])
    return (candidates.select("*", F.explode(F.array_compact(names)).alias("period")))


def filter_articles_by_period(articles: DataFrame, as_of: str = "2023-12-31T12:00:00") -> DataFrame:
    """Articles per list filter period around ``as_of``."""
    return filter_period(articles, "created_at", as_of).select("period", "article_id", "title", "created_at")


def run_filter_articles_by_period(spark: SparkSession, tables: str,
                                  as_of: str = "2023-12-31T12:00:00") -> DataFrame:
    """Period filters over the articles table of ``tables``."""
    return filter_articles_by_period(read_table(spark, tables, "articles"), as_of)


FILTER_ARTICLES_BY_PERIOD_SQL = """
WITH p(period, lo, hi) AS (VALUES
  ('today', TIMESTAMPTZ '2023-12-31 00:00:00+00', TIMESTAMPTZ '2024-01-01 00:00:00+00'),
  ('past_7_days', TIMESTAMPTZ '2023-12-24 00:00:00+00', TIMESTAMPTZ '2024-01-01 00:00:00+00'),
  ('this_month', TIMESTAMPTZ '2023-12-01 00:00:00+00', TIMESTAMPTZ '2024-01-01 00:00:00+00'),
  ('this_year', TIMESTAMPTZ '2023-01-01 00:00:00+00', TIMESTAMPTZ '2024-01-01 00:00:00+00'))
SELECT p.period, a.article_id, a.title, a.created_at
FROM articles a JOIN p ON a.created_at >= p.lo AND a.created_at < p.hi
"""


# ---------------------------------------------------------------- stamping

def stamp_new_rows(df: DataFrame, id_col: str, order_by: list[str], as_of: str | dt.datetime,
                   time_col: str, after: int = 0) -> DataFrame:
    """Give rows with a NULL ``id_col`` ids after ``after`` and the largest existing id, and a time.

    Drafts are numbered in ``order_by`` order without gathering them in one
    task; the largest id is a single scalar.
    """
    max_id = max(df.agg(F.max(id_col)).collect()[0][0] or 0, after)
    drafts = df.where(F.col(id_col).isNull())
    numbered = global_row_number(drafts.drop(id_col), order_by, name=id_col, start=max_id + 1)
    return numbered.withColumn(time_col, F.lit(_as_utc(as_of)))


def stamp_new_articles(articles: DataFrame, as_of: str = "2024-01-01T00:00:00", after: int = 0) -> DataFrame:
    """Drafts with new ids after ``after`` and the largest existing id, created at ``as_of``."""
    stamped = stamp_new_rows(articles, "article_id", ["title", "content"], as_of, "created_at", after)
    return stamped.select(F.col("article_id").cast("long"), "title", "content", "created_at")


def run_stamp_new_articles(spark: SparkSession, tables: str, as_of: str = "2024-01-01T00:00:00",
                           target: str | None = None) -> DataFrame:
    """Stamp the drafts, append them to the article table at ``target`` and return them.

    Ids go on after the largest one of either table, so that repeated runs
    into one target never give an id twice.
    """
    target = target or join_path(new_work_dir(spark, "stamp_new_articles"), "articles")
    articles = read_table(spark, tables, "articles")
    saved = [t.agg(F.max("article_id")).first()[0] or 0
             for t in (articles, *([spark.read.parquet(target)] if path_exists(spark, target) else []))]
    append_table(stamp_new_articles(articles, as_of, max(saved)), target)
    return spark.read.parquet(target).where(F.col("article_id") > max(saved))


STAMP_NEW_ARTICLES_SQL = """
SELECT CAST((SELECT COALESCE(max(article_id), 0) FROM articles)
            + ROW_NUMBER() OVER (ORDER BY title, content) AS BIGINT) AS article_id,
       title, content, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS created_at
FROM articles WHERE article_id IS NULL
"""


# ---------------------------------------------------------------- list page

def list_page(df: DataFrame, cols: list[str], order_by, page: int = 1, size: int = 100) -> DataFrame:
    """One page of rows in ``order_by`` order, numbered from 1 across pages.

    Only the first ``page * size`` rows are ever ordered (Spark's top-k), so a
    page costs a scan, not a full sort.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    head = df.orderBy(*order_by).limit(page * size)
    w = Window.orderBy(*order_by)
    # ``head`` holds at most page * size rows, so this window is bounded.
    numbered = head.select(F.row_number().over(w).cast("long").alias("position"), *cols)
    return numbered.where(F.col("position") > (page - 1) * size)


def article_list_page(articles: DataFrame, page: int = 1, size: int = 100) -> DataFrame:
    """One page of saved articles, newest id first."""
    saved = articles.where(F.col("article_id").isNotNull())
    return list_page(saved, ["article_id", "title", "created_at"], [F.desc("article_id")], page, size)


def run_article_list_page(spark: SparkSession, tables: str, page: int = 1, size: int = 100) -> DataFrame:
    """One page of the articles table of ``tables``."""
    return article_list_page(read_table(spark, tables, "articles"), page, size)


ARTICLE_LIST_PAGE_SQL = """
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY article_id DESC) AS position, article_id, title, created_at
  FROM articles WHERE article_id IS NOT NULL) WHERE position <= 100
"""


# ---------------------------------------------------------------- contacts

def extract_first_phone(articles: DataFrame) -> DataFrame:
    """First hyphenated ddd-ddd-dddd phone number of each article; NULL if none."""
    return articles.select("article_id", "title", first_match("content", PHONE_PATTERN).alias("phone"))


def run_extract_first_phone(spark: SparkSession, tables: str) -> DataFrame:
    """First phone number of every article of ``tables``."""
    return extract_first_phone(read_table(spark, tables, "articles"))


EXTRACT_FIRST_PHONE_SQL = r"""
SELECT article_id, title,
       NULLIF(regexp_extract(content, '\p{Nd}{3}-\p{Nd}{3}-\p{Nd}{4}'), '') AS phone
FROM articles
"""


def extract_emails(articles: DataFrame) -> DataFrame:
    """Every e-mail address of each article, in order, numbered from 0."""
    return articles.select("article_id", "title",
                           F.posexplode(all_matches("content", EMAIL_PATTERN)).alias("position", "email"))


def run_extract_emails(spark: SparkSession, tables: str) -> DataFrame:
    """Every e-mail address of every article of ``tables``."""
    return extract_emails(read_table(spark, tables, "articles"))


EXTRACT_EMAILS_SQL = r"""
WITH m AS (SELECT article_id, title,
                  regexp_extract_all(content, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') AS e
           FROM articles)
SELECT article_id, title, CAST(generate_subscripts(e, 1) - 1 AS INTEGER) AS position, unnest(e) AS email
FROM m
"""


# ---------------------------------------------------------------- profiles

def profile_documents(df: DataFrame, text: str, term: str = "hay") -> DataFrame:
    """Word count, sentence-mark count, first longest word and term count per row."""
    toks = words(text)
    return df.select(
        "*",
        F.size(toks).cast("int").alias("words"),
        F.regexp_count(F.col(text), F.lit(SENTENCE_MARKS)).cast("int").alias("sentences"),
        first_longest(toks).alias("longest_word"),
        count_substring(F.lower(F.col(text)), term.lower() if term else term).alias("term_count"))


def profile_articles(articles: DataFrame, term: str = "hay") -> DataFrame:
    """Word, sentence-mark, longest-word and term counts per article."""
    prof = profile_documents(articles.select("article_id", "title", "content"), "content", term)
    return prof.select("article_id", "title", "words", "sentences", "longest_word", "term_count")


def run_profile_articles(spark: SparkSession, tables: str, term: str = "hay") -> DataFrame:
    """Text profile of every article of ``tables``."""
    return profile_articles(read_table(spark, tables, "articles"), term)


# Unicode white space in RE2 terms: ASCII spaces, \x85 and the separator categories.
_DUCK_WORD = r"[^\t\n\x0B\f\r \x{85}\pZ]+"

PROFILE_ARTICLES_SQL = rf"""
WITH w AS (SELECT article_id, title, content, regexp_extract_all(content, '{_DUCK_WORD}') AS ws FROM articles)
SELECT article_id, title, CAST(len(ws) AS INTEGER) AS words,
       CAST(length(content) - length(regexp_replace(content, '[.!?]', '', 'g')) AS INTEGER) AS sentences,
       list_reduce(list_prepend(NULL, ws), lambda acc, x: CASE WHEN acc IS NULL OR length(x) > length(acc) THEN x ELSE acc END) AS longest_word,
       CAST((length(lower(content)) - length(replace(lower(content), 'hay', ''))) / 3 AS INTEGER) AS term_count
FROM w
"""


def profile_letters(df: DataFrame, text: str) -> DataFrame:
    """Per-vowel counts, vowel total, letter count and distinct letters of the lower-cased text."""
    low = F.lower(F.col(text))
    counts = {v: (F.length(low) - F.length(F.replace(low, F.lit(v), F.lit("")))).cast("int") for v in VOWELS}
    vowels = counts["a"] + counts["e"] + counts["i"] + counts["o"] + counts["u"]
    letters = F.regexp_extract_all(low, F.lit(r"\p{L}"), 0)
    return df.select("*", vowels.alias("vowels"), *[counts[v].alias(v) for v in VOWELS],
                     F.size(letters).cast("int").alias("letters"),
                     F.size(F.array_distinct(letters)).cast("int").alias("distinct_letters"))


def letter_profile(articles: DataFrame) -> DataFrame:
    """Vowel, letter and distinct-letter counts per article."""
    prof = profile_letters(articles.select("article_id", "title", "content"), "content")
    return prof.select("article_id", "title", "vowels", *VOWELS, "letters", "distinct_letters")


def run_letter_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Letter profile of every article of ``tables``."""
    return letter_profile(read_table(spark, tables, "articles"))


LETTER_PROFILE_SQL = r"""
WITH l AS (SELECT article_id, title, lower(content) AS t FROM articles)
SELECT article_id, title,
       CAST(length(t) - length(regexp_replace(t, '[aeiou]', '', 'g')) AS INTEGER) AS vowels,
       CAST(length(t) - length(replace(t, 'a', '')) AS INTEGER) AS a,
       CAST(length(t) - length(replace(t, 'e', '')) AS INTEGER) AS e,
       CAST(length(t) - length(replace(t, 'i', '')) AS INTEGER) AS i,
       CAST(length(t) - length(replace(t, 'o', '')) AS INTEGER) AS o,
       CAST(length(t) - length(replace(t, 'u', '')) AS INTEGER) AS u,
       CAST(len(regexp_extract_all(t, '\pL')) AS INTEGER) AS letters,
       CAST(len(list_distinct(regexp_extract_all(t, '\pL'))) AS INTEGER) AS distinct_letters
FROM l
"""


# ---------------------------------------------------------------- word counts

def word_frequencies(df: DataFrame, text: str) -> DataFrame:
    """Occurrences of each distinct word over all rows (case and punctuation kept).

    Counting is a hash aggregation with map-side combining, so frequent words
    collapse to one row per task before the shuffle.
    """
    return (df.select(F.explode(words(text)).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


def run_word_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts over all article texts of ``tables``."""
    return word_frequencies(read_table(spark, tables, "articles"), "content")


WORD_FREQUENCIES_SQL = rf"""
SELECT word, COUNT(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(content, '{_DUCK_WORD}')) AS word FROM articles)
GROUP BY word
"""


def top_words(df: DataFrame, text: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ranked from 1; ties by word ascending."""
    return top_k_frequent(df.select(F.explode(words(text)).alias("word")), "word", k)


def run_top_words(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of the article texts of ``tables``."""
    return top_words(read_table(spark, tables, "articles"), "content", k)


TOP_WORDS_SQL = rf"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM ({WORD_FREQUENCIES_SQL}) ORDER BY occurrences DESC, word LIMIT 10
"""
