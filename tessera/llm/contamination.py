"""Benchmark passages in training documents, found by binary search in suffix arrays.

Each slice of documents is a shard with its own suffix array over words. Every
suffix of every benchmark item is searched in it; matches that continue each
other are joined into the longest verbatim match with its places in document
and item.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.rows import annotate
from tessera.llm.words import split_words
from tessera.session import reliable_checkpoint

WINDOW = 13  # words that must agree; a shorter item must agree as a whole
LEAD = 4  # leading words by which suffixes are picked for the array
BLOCK_BYTES = 32 << 20  # benchmark text searched (and broadcast) at a time
MATCHES = "array<struct<item_id:string,start:int,item_start:int,words:int>>"


class BenchmarkSuffixes:
    """The suffixes of benchmark items, ready to be searched in shards of documents."""

    def __init__(self, items: Sequence[tuple[str, bytes | None]]):
        self.vocabulary: dict[bytes, int] = {}
        tokens, starts, widths, self.names, owners = [0], [], [], [], []
        for name, text in items:
            words = split_words(text)
            width = min(WINDOW, len(words))
            for i in range(len(words) - width + 1 if words else 0):
                starts.append(len(tokens) + i)
                widths.append(width)
                owners.append(len(self.names))
            tokens += [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            tokens.append(0)
            self.names.append((name, len(tokens) - 1 - len(words)))
        self.starts, self.widths = np.array(starts, dtype=np.int64), np.array(widths, dtype=np.int64)
        self.owners = np.array(owners, dtype=np.int64)
        padded = np.array(tokens + [0] * WINDOW, dtype=np.int64)
        self.leads = {}
        for lead in np.unique(np.minimum(self.widths, LEAD)).tolist():
            self.leads[lead] = np.zeros(1 << 22, dtype=bool)
            rows = self.starts[np.minimum(self.widths, LEAD) == lead]
            self.leads[lead][lead_keys(padded, lead)[rows]] = True
        words = padded[self.starts[:, None] + np.arange(WINDOW)] if starts else np.zeros((0, WINDOW), dtype=np.int64)
        inside = np.arange(WINDOW) < self.widths[:, None]
        self.low = suffix_keys(np.where(inside, words, 0))
        self.high = suffix_keys(np.where(inside, words, 0xFFFFFFFF))

    def search(self, texts: list[bytes | None]) -> tuple[list[int], list[list[dict]]]:
        """Number of words and longest matches of each text of one shard."""
        get = self.vocabulary.get
        parts = [np.array([get(w, 0) for w in split_words(t)] + [0], dtype=np.int64) for t in texts]
        lengths = [len(p) - 1 for p in parts]
        matches: list[list[dict]] = [[] for _ in texts]
        if not len(self.starts):
            return lengths, matches
        tokens = np.concatenate([*parts, np.zeros(WINDOW, dtype=np.int64)])
        likely = np.zeros(len(tokens), dtype=bool)
        for lead, known in self.leads.items():
            likely |= known[lead_keys(tokens, lead)]
        suffixes = np.flatnonzero(likely[:len(tokens) - WINDOW])
        keys = suffix_keys(tokens[suffixes[:, None] + np.arange(WINDOW)])
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]
        first, stop = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        times = stop - first
        which = np.repeat(np.arange(len(times)), times)
        place = suffixes[np.arange(len(which)) - np.repeat(np.cumsum(times) - times - first, times)]
        item_place = self.starts[which]
        order = np.lexsort((place, place - item_place))
        place, item_place, which = place[order], item_place[order], which[order]
        begins = np.flatnonzero(np.r_[True, (np.diff(place) != 1) | (np.diff(item_place) != 1)][:len(place)])
        ends = np.r_[begins[1:], len(place)] - 1 if len(begins) else begins
        text_starts = np.cumsum([0, *[len(p) for p in parts]])
        text_of = np.searchsorted(text_starts, place[begins], "right") - 1
        for text, b, e in zip(text_of.tolist(), begins.tolist(), ends.tolist()):
            name, item_start = self.names[self.owners[which[b]]]
            matches[text].append({"item_id": name, "start": int(place[b] - text_starts[text]),
                                  "item_start": int(item_place[b]) - item_start,
                                  "words": int(place[e] - place[b] + self.widths[which[e]])})
        return lengths, matches


def lead_keys(tokens: np.ndarray, lead: int) -> np.ndarray:
    """A 22-bit key of the ``lead`` words from each place on."""
    mixed = np.zeros(len(tokens), dtype=np.uint64)
    for i in range(lead):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + np.roll(tokens, -i).astype(np.uint64) + np.uint64(1)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(42)).astype(np.int64)


def suffix_keys(words: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort alike."""
    return np.ascontiguousarray(words.astype(">u4")).view(f"S{4 * WINDOW}").ravel()


def benchmark_blocks(benchmark: DataFrame):
    """The items as (id, text) lists of about BLOCK_BYTES each."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string").cast("binary"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for k in range(blocks):
        yield [tuple(r) for r in items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()], k == blocks - 1


def find_matches(documents: DataFrame, benchmark: DataFrame, carry: Sequence[Column | str] | None = None) -> DataFrame:
    """``row`` (a struct of the carried columns, all by default), ``n_words`` and ``matches`` of each document.

    A match is a longest run of words that stands in the document (from word
    ``start``) and in benchmark item ``item_id`` (from word ``item_start``), of
    at least 13 words or the whole of a shorter item. Null and empty texts and
    items have no words and match nothing; items that repeat are all reported.
    A large benchmark is searched block by block.
    """
    spark = documents.sparkSession
    rows = documents.select(F.struct(*(carry or ["*"])).alias("row"), "text",
                            F.array().cast(MATCHES).alias("matches"))
    for block, last in benchmark_blocks(benchmark):
        items = spark.sparkContext.broadcast(block)  # BLOCK_BYTES at most, but for one longer item

        def start(items=items):
            return BenchmarkSuffixes(items.value).search

        rows = annotate(rows, start, f"n_words int, found {MATCHES}",
                        carry=["row", "matches"] if last else ["row", "matches", "text"])
        rows = rows.withColumn("matches", F.concat("matches", "found")).drop("found")
        if not last:
            rows = reliable_checkpoint(rows.drop("n_words"))
    return rows


def covered_words(matches: str) -> Column:
    """Number of document words inside any match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.start.alias("a"), (m.start + m.words).alias("b"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(spans, start, lambda done, s: F.struct(
        F.greatest(done.end, s.b).alias("end"),
        (done.total + F.greatest(s.b - F.greatest(done.end, s.a), F.lit(0))).alias("total")), lambda done: done.total)


def judge_contamination(documents: DataFrame, benchmark: DataFrame, carry=None) -> DataFrame:
    """:func:`find_matches` with ``n_hit`` (words inside matches) and ``contaminated`` (at least 5% of all words)."""
    hit = find_matches(documents, benchmark, carry).withColumn("n_hit", covered_words("matches"))
    return hit.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which less than 5% of the words stand in benchmark passages."""
    return judge_contamination(documents, benchmark).filter(~F.col("contaminated")).select("row.*")


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """Words, words in benchmark passages, items found and verdict for every document."""
    judged = judge_contamination(spark.read.parquet(f"{tables}/documents.parquet"),
                                 spark.read.parquet(f"{tables}/benchmark.parquet"), carry=["doc_id"])
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id)))
    return judged.select("row.doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"),
                         F.size(items).cast("long").alias("n_items"),
                         F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")
