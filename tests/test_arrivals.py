"""Files that arrive out of order or in parts lose and repeat nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from tessera.plans import articles
from tessera.session import new_work_dir
from tessera.sources.payloads import parse_price_feed


def _overlapping_files(table, key, target, files=4):
    """Every file spans the whole year, and two files share some rows."""
    for k in range(files):
        part = table.where((F.col(key) % files == k) | (F.col(key) % 50 == k))
        part.coalesce(1).write.mode("append").parquet(target)


def test_bodies_must_be_one_whole_json_value(spark):
    bodies = ['{"prices":[[1,2.0]]}', '{"prices":[[1,2.0]]} tail', '{"a":1,"a":2,"prices":[[3,4.0]]}', '{"prices":[[1,']
    rows = spark.createDataFrame(list(enumerate(bodies)), "payload_id long, body string")
    points, rejects = parse_price_feed(rows, ["payload_id"])
    assert {r.payload_id for r in points.collect()} == {0, 2}
    assert {r.payload_id for r in rejects.collect()} == {1, 3}


def test_stamping_twice_gives_new_ids(spark, tables):
    target = os.path.join(new_work_dir(spark, "test_stamping"), "articles")
    runs = [{r[0] for r in articles.run_stamp_new_articles(spark, tables, target=target).select("article_id").collect()}
            for _ in range(2)]
    assert runs[0] and len(runs[0]) == len(runs[1]) and not runs[0] & runs[1]
