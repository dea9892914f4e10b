"""Lines that repeat an earlier line, exactly or but for one word.

Two lines differ by at most one word (inserted, dropped or replaced) exactly
when leaving out one word from either, or from both at the same place, makes
them equal. So each line is keyed by the hashes of itself and of all its
one-word deletions, and lines with an equal key are neighbours. A key names
the place and length of its deletion, which settles the edit distance.

One changed word can't touch both the first and the last words of a line.
Lines that share neither with another line have no neighbour, and only the
others are spelled out into deletions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import FACTOR, WordHashes, mix
from tessera.session import join_path, new_work_dir

LEAST_WORDS = 10  # shorter lines count as repeated only if they are equal
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))


class RunSums:
    """Hashes of any run of words in a list, each from two running sums."""

    def __init__(self, words: np.ndarray):
        steps = np.full(len(words) + 1, FACTOR)
        steps[0] = 1
        self.powers = np.cumprod(steps)
        steps[1:] = INVERSE
        self.inverses = np.cumprod(steps)
        self.sums = np.r_[np.uint64(0), np.cumsum(words * self.powers[:-1])]

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.inverses[start]


def end_length(words: np.ndarray) -> np.ndarray:
    """Words at either end that are compared first: under half of a line, and alike for most lengths around it."""
    half = np.maximum(words // 2, 1)
    step = 2 ** np.maximum(np.floor(np.log2(half)).astype(np.int64) - 2, 0)
    return half // step * step


def line_keys(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``line``, ``key`` and ``ends`` (keys of the first and last words) of every line with words."""

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids, numbers, counts, words = [], [], [], []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    for number, line in enumerate(text.split(b"\n")):
                        if found := line.split():
                            ids.append(doc)
                            numbers.append(number)
                            counts.append(len(found))
                            words += found
                n = np.array(counts, dtype=np.int64)
                stop = np.cumsum(n)
                start = stop - n
                sums = RunSums(hashes.of(words))
                key = mix(sums.of(start, stop) + n.astype(np.uint64))
                ends = []
                for shorter in (0, 1):  # a neighbour may have one word less
                    size = end_length(n - shorter)
                    salt = size.astype(np.uint64) << np.uint64(1)
                    ends += [mix(sums.of(start, start + size) + salt), mix(sums.of(stop - size, stop) + salt + np.uint64(1))]
                again = (end_length(n) == end_length(n - 1))
                used = np.where(n < LEAST_WORDS, 0, np.where(again, 2, 4))
                flat = np.stack(ends, 1)[np.arange(4) < used[:, None]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(key.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(used)].astype(np.int32)), pa.array(flat.view(np.int64)))],
                    names=["doc_id", "line", "key", "ends"])

    texts = documents.filter("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, line int, key long, ends array<long>")


def deletion_keys(lines: DataFrame) -> DataFrame:
    """``key`` and ``role`` of each listed line and of its one-word deletions.

    Roles: 0, a line without the word at the key's place; 1, a whole line; 2, a
    line without some word. Neighbours share a key of role 0, or one has it in
    role 1 and the other in role 2.
    """

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            for doc, text, numbers in zip(*[batch.column(k).to_pylist() for k in range(3)]):
                lines = text.split(b"\n")
                for number in numbers:
                    words = hashes.of(lines[number].split())
                    n = len(words)
                    sums, place = RunSums(words), np.arange(n)
                    left = sums.of(np.zeros(n, dtype=np.int64), place)
                    rest = sums.of(place + 1, np.full(n, n)) * sums.powers[place]
                    without = left + rest
                    whole = sums.of(np.array([0]), np.array([n])) + np.uint64(n)
                    keys = mix(np.r_[mix(without + np.uint64(n)) + place.astype(np.uint64) + np.uint64(1),
                                     whole, np.unique(without + np.uint64(n - 1))])
                    roles = np.r_[np.zeros(n), 1, np.full(len(keys) - n - 1, 2)].astype(np.int8)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), doc)), pa.array(np.full(len(keys), number, dtype=np.int32)),
                         pa.array(keys.view(np.int64)), pa.array(roles)], names=["doc_id", "line", "key", "role"])

    return lines.mapInArrow(run, "doc_id long, line int, key long, role byte")


def find_repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``lines``: numbers (from 0) of the lines that repeat an earlier one.

    Earlier means a smaller ``doc_id``, or the same and a smaller number. Every
    line is held against all lines of the input, also against removed ones.
    Words are compared exactly; white space between them doesn't count.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "near_lines")
    line_keys(documents).write.parquet(join_path(work, "lines"))
    lines = spark.read.parquet(join_path(work, "lines"))
    place = F.struct("doc_id", "line")
    firsts = lines.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last"))

    ends = lines.select("key", F.explode("ends").alias("end"))
    shared = ends.groupBy("end").agg(F.min("key").alias("a"), F.max("key").alias("b")).filter("a != b").select("end")
    near = ends.join(shared, "end", "left_semi").select("key").distinct()
    near = firsts.join(near, "key", "left_semi").groupBy(F.col("first.doc_id").alias("_id")).agg(
        F.collect_list("first.line").alias("numbers"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    listed = texts.join(near, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "numbers")
    deletion_keys(listed).write.parquet(join_path(work, "deletions"))
    keys = spark.read.parquet(join_path(work, "deletions"))
    least = lambda role: F.min(F.when(F.col("role") == role, place)).alias(f"least{role}")
    groups = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), *map(least, range(3))).filter("n > 1").drop("n")
    partner = F.when(F.col("role") == 0, F.col("least0")).when(F.col("role") == 1, F.col("least2")).otherwise(F.col("least1"))
    neighbours = keys.join(groups, "key").filter(partner < place).select("doc_id", "line").distinct()

    near = lines.join(neighbours, ["doc_id", "line"], "left_semi").select("key")
    repeated = firsts.filter("first != last").join(near.withColumn("near", F.lit(True)), "key", "full")
    removed = lines.join(repeated, "key").filter(F.coalesce("near", F.lit(False)) | (place > F.col("first")))
    return removed.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def remove_repeated_lines(documents: DataFrame, carry=None) -> DataFrame:
    """``row`` (a struct of the carried columns, all by default), ``n_lines``, ``n_removed`` and ``kept``, the text left.

    A line goes if an earlier line equals it, or, from ten words on, differs
    from it by one word. Lines without words always stay, as do texts without a
    ``doc_id``; a null text stays null. Rows that repeat a ``doc_id`` count as
    one document and are cut alike.
    """
    repeated = find_repeated_lines(documents).withColumnRenamed("doc_id", "_id")
    cut = documents.select(F.struct(*(carry or ["*"])).alias("row"), F.col("doc_id").cast("long").alias("_doc"), "text")
    cut = cut.join(repeated, F.col("_doc") == F.col("_id"), "left")
    lines = F.split("text", "\n", -1)
    kept = F.when(F.col("lines").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("lines", i)), "\n"))
    return cut.select("row", F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                      F.coalesce(F.size("lines"), F.lit(0)).alias("n_removed"), kept.alias("kept"))


def line_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its numbers of lines and of removed lines, and the text that is left."""
    cut = remove_repeated_lines(spark.read.parquet(f"{tables}/documents.parquet"), carry=["doc_id"])
    return cut.select("row.doc_id", "n_lines", "n_removed", F.col("kept").alias("text"))
