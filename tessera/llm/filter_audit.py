"""How text filters interact: what each removes at every step of every order in which they can run.

A document is told by the set of filters that it fails (its mask). For every
mask there is one big integer with a 64-bit field per step of every order,
which holds 1 where such a document is removed. Adding these integers up
counts all steps at once; no table has 2^63 rows, so no field runs over into
the next one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.rows import annotate

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ORDERS = ["".join(order) for order in permutations(FILTERS)]
FIELD_BITS = 64
FIELDS = len(ORDERS) * len(FILTERS) + 1  # the last one counts the documents
SLOTS = 32  # tasks that share the adding up of one part before its last sum

CAPITALS = bytes(range(65, 91))
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of a code point after its first
SYMBOLS = re.compile(rb"[#$%&*|]")

SUMS = "part string, counted binary, good binary, toxic binary"
AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def failed_filters(text: bytes | None) -> int:
    """The mask of the filters A to D that a text fails.

    A: fewer than 100 words. B: fewer than 80 distinct words in 100. C: over 10
    capitals A-Z in 100 characters. D: one of ``#$%&*|``.
    """
    text = text or b""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words),
             100 * capitals > 10 * len(text.translate(None, CONTINUATION)), SYMBOLS.search(text) is not None)
    return sum(1 << i for i, failed in enumerate(fails) if failed)


def packed_outcomes() -> list[int]:
    """For every mask, the integer whose fields tell at which step of each order a document is removed."""
    packed = []
    for mask in range(1 << len(FILTERS)):
        fields = np.zeros(FIELDS, "<i8")
        fields[-1] = 1
        for i, order in enumerate(ORDERS):
            steps = [j for j, name in enumerate(order) if mask >> FILTERS.index(name) & 1]
            if steps:
                fields[i * len(FILTERS) + steps[0]] = 1
        packed.append(int.from_bytes(fields.tobytes(), "little"))
    return packed


def unpack(total: int) -> tuple[np.ndarray, int]:
    """The counts of removed documents by order and step, and the number of documents."""
    fields = np.frombuffer(total.to_bytes(FIELDS * FIELD_BITS // 8, "little"), "<i8")
    return fields[:-1].reshape(len(ORDERS), len(FILTERS)), int(fields[-1])


def add_by_part(batches: Iterator[pa.RecordBatch], values: Callable[[dict], list[int]]) -> Iterator[tuple[str, list[int]]]:
    """Sum the integers of rows that come sorted by part."""
    part, sums = None, [0, 0, 0]
    for batch in batches:
        for row in batch.to_pylist():
            if part is not None and row["part"] != part:
                yield part, sums
                sums = [0, 0, 0]
            part = row["part"]
            sums = [a + b for a, b in zip(sums, values(row))]
    if part is not None:
        yield part, sums


def packed_row(part: str, sums: list[int]) -> pa.RecordBatch:
    packed = [s.to_bytes(FIELDS * FIELD_BITS // 8, "little") for s in sums]
    return pa.RecordBatch.from_arrays([pa.array([part]), *[pa.array([p], pa.binary()) for p in packed]],
                                      names=["part", "counted", "good", "toxic"])


def stored_sums(row: dict) -> list[int]:
    return [int.from_bytes(row[c], "little") for c in ("counted", "good", "toxic")]


def audit_rows(part: str, sums: list[int]) -> pa.RecordBatch:
    """One row per order and step of a part."""
    (removed, documents), (good, _), (toxic, _) = map(unpack, sums)
    number = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
    fails, alone = np.zeros(len(FILTERS), int), np.zeros(len(FILTERS), int)
    fails[number[:, 0]] = removed[:, 0]  # the first filter removes all that fail it
    alone[number[:, -1]] = removed[:, -1]  # the last one only what passes all others
    shares = np.array([removed[number == f].sum() for f in range(len(FILTERS))])
    columns = [documents - removed.cumsum(1), removed, fails[number] - removed, alone[number], good, toxic, shares[number]]
    steps = len(FILTERS)
    return pa.RecordBatch.from_arrays(
        [pa.array([part] * removed.size), pa.array(np.repeat(ORDERS, steps).tolist()),
         pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), len(ORDERS))), *[pa.array(c.ravel()) for c in columns]],
        names=[field.split()[0] for field in AUDIT.split(", ")])


def judge_documents(documents: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Rows ``part, mask, n, good, toxic``: how many documents with a label fail exactly the filters of the mask.

    A text of which copies exist is told by its digest. Its copies are counted
    before they are brought together, so that a text of any number of copies
    is a few rows.
    """
    judged = annotate(documents, lambda: lambda texts: [[failed_filters(t) for t in texts],
                                                        [hashlib.sha256(t or b"").digest() for t in texts]],
                      "mask int, digest binary",
                      [F.col("doc_id").alias("_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part")])
    told = labels.groupBy(F.col("doc_id").alias("_id")).agg(F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
                                                            F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    kind = ["digest", "part", "mask", "good", "toxic"]
    rows = judged.join(told, "_id", "left").fillna(False, ["good", "toxic"])
    rows = rows.groupBy("_id", *kind).agg(F.count(F.lit(1)).alias("n"))  # repeated rows of one document
    same = rows.groupBy(*kind).agg(F.sum("n").alias("n"), F.min("_id").alias("first"), F.min_by("n", "_id").alias("at_first"),
                                   F.coalesce(F.sum(F.when(F.col("_id").isNull(), F.col("n"))), F.lit(0)).alias("unnamed"))
    first = F.min("first").over(Window.partitionBy("digest"))
    kept = F.col("unnamed") + F.when(F.col("first") == F.col("least"), F.col("at_first")).otherwise(0)
    split = F.array(F.struct(F.col("mask").alias("mask"), kept.alias("n")),
                    F.struct((F.col("mask") + COPY).alias("mask"), (F.col("n") - kept).alias("n")))
    return same.withColumn("least", first).select("part", "good", "toxic", F.explode(split).alias("s")) \
        .filter("s.n > 0").select("part", "s.mask", "s.n", "good", "toxic")


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What every filter removes at each step of all 120 orders, per value of ``part``.

    Filters A to D are those of :func:`failed_filters`; E fails a text that a
    document with a smaller id holds as well. Null and empty texts are the
    same empty text. ``labels`` marks good (``quality`` 1) and toxic documents;
    null or absent labels mark none, and of repeated ones any counts. Repeated
    rows of one document count each but are no copies of each other; rows
    without an id are nobody's copies. An empty table has no parts, so no
    rows. A very long text costs memory for its words in one task.
    """
    judged = judge_documents(documents, labels, part)

    def count(batches):
        packed = packed_outcomes()

        def values(row):
            outcome = packed[row["mask"]] * row["n"]
            return [outcome, outcome if row["good"] else 0, outcome if row["toxic"] else 0]

        return (packed_row(*total) for total in add_by_part(batches, values))

    def add(batches):
        return (packed_row(*total) for total in add_by_part(batches, stored_sums))

    def report(batches):
        return (audit_rows(*total) for total in add_by_part(batches, stored_sums))

    sums = judged.sortWithinPartitions("part").mapInArrow(count, SUMS)
    slots = sums.withColumn("_slot", F.spark_partition_id() % SLOTS).repartition("part", "_slot").drop("_slot")
    shared = slots.sortWithinPartitions("part").mapInArrow(add, SUMS)
    return shared.repartition("part").sortWithinPartitions("part").mapInArrow(report, AUDIT)


def filter_report(spark: SparkSession, tables: str) -> DataFrame:
    """The audit of the five filters over all documents, by language."""
    documents, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(documents, labels)
