"""Passages that stand in an earlier document, found by relative Lempel-Ziv parsing.

The reference is every document before the one at hand. It is indexed in
blocks: a phrase of 13 words belongs to the block that the least hash among
its shorter runs names, so that phrases which follow each other mostly share a
block. Each block factors the documents against its phrases into the longest
runs of words that are covered by phrases of earlier documents. A factor ends
where the next phrase belongs to another block; that block judges it, so that
joining the factors of all blocks loses no phrase at their boundaries.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.rows import annotate
from tessera.llm.words import WordHashes, mix, run_hashes

PHRASE = 13  # words of the shortest repeated passage
GUIDE = 5  # words of the runs that choose a phrase's block
SHARD_WORDS = 2_000_000  # words whose phrases are compared and packed together
BLOCKS_PER_PARTITION = 4


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    least = values[:len(values) - width + 1]
    for i in range(1, width):
        least = np.minimum(least, values[i:i + len(least)])
    return least


def planes(values: np.ndarray) -> bytes:
    """The values' bytes, first all lowest ones and so on: equal high bytes then compress to nothing."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: str) -> np.ndarray:
    """The inverse of :func:`planes`."""
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def earlier_elsewhere(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by key, and for each place in it whether a smaller id has the same key."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    begins = np.r_[True, keys[1:] != keys[:-1]] if len(keys) else np.zeros(0, dtype=bool)
    first = ids[np.flatnonzero(begins)][np.cumsum(begins) - 1] if len(keys) else ids
    return order, ids > first


def factors(ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of phrases that touch or overlap, as ids, starts and stops in words."""
    order = np.lexsort((places, ids))
    ids, places = ids[order], places[order]
    begins = np.flatnonzero(np.r_[True, (np.diff(ids) != 0) | (np.diff(places) > PHRASE)][:len(ids)])
    ends = np.r_[begins[1:], len(ids)][:len(begins)] - 1
    return ids[begins], places[begins], places[ends] + PHRASE


def pack_phrases(documents: DataFrame, blocks: int) -> DataFrame:
    """Per shard of documents and block one row of packed phrases.

    A phrase that an earlier document of the shard holds is settled at once, so
    that a phrase of very many documents leaves each shard only once. Settled
    factors travel as packed spans in a row of their own: ``places`` are their
    starts and ``keys`` their stops.
    """

    schema = pa.schema([("block", pa.int32()), ("settled", pa.bool_()),
                        ("keys", pa.binary()), ("ids", pa.binary()), ("places", pa.binary())])

    def run(batches):
        hashes = WordHashes()

        def packed(shard):
            guides = [run_hashes(w, GUIDE) for _, w in shard]
            keys = np.concatenate([run_hashes(w, PHRASE) for _, w in shard])
            block = (mix(np.concatenate([least_of(g, PHRASE - GUIDE + 1) for g in guides])) % np.uint64(blocks)).astype(np.int32)
            counts = [len(w) - PHRASE + 1 for _, w in shard]
            ids = np.repeat(np.array([i for i, _ in shard], dtype=np.int64), counts)
            places = np.concatenate([np.arange(n, dtype=np.uint32) for n in counts])
            order, known = earlier_elsewhere(keys, ids)
            settled = np.zeros(len(keys), dtype=bool)
            settled[order] = known
            known_ids, starts, stops = factors(ids[settled], places[settled].astype(np.int64))
            yield int(shard[0][0] % blocks), True, (stops.astype(np.uint64), known_ids, starts.astype(np.uint32))
            open_ = np.flatnonzero(~settled)
            open_ = open_[np.argsort(block[open_], kind="stable")]
            cuts = np.flatnonzero(np.diff(block[open_])) + 1
            for part in np.split(open_, cuts):
                if len(part):
                    yield int(block[part[0]]), False, (keys[part], ids[part], places[part])

        def rows(shard):
            packs = [(block, settled, *map(planes, content)) for block, settled, content in packed(shard)]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, p)) for p in packs], schema)

        shard, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for i, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    words = text.split()
                    if len(words) >= PHRASE:
                        shard.append((i, hashes.of(words)))
                        size += len(words)
                    if size >= SHARD_WORDS:
                        yield rows(shard)
                        shard, size = [], 0
        if shard:
            yield rows(shard)

    source = documents.filter("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return source.mapInArrow(run, "block int, settled boolean, keys binary, ids binary, places binary")


def find_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``stop``: spans of words covered by 13-word phrases of documents with smaller ids.

    Words are separated by ASCII white space and compared exactly. The spans
    of a document may touch or overlap; together they are complete.
    """
    spark = documents.sparkSession
    blocks = BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def judge(table: pa.Table) -> pa.Table:
        parts = {False: [], True: []}
        for row in table.to_pylist():
            parts[row["settled"]].append((from_planes(row["keys"], "<u8"), from_planes(row["ids"], "<i8"),
                                          from_planes(row["places"], "<u4").astype(np.int64)))
        spans = [(ids, starts, stops) for stops, ids, starts in parts[True]]
        if parts[False]:
            keys, ids, places = map(np.concatenate, zip(*parts[False]))
            order, known = earlier_elsewhere(keys, ids)
            spans.append(factors(ids[order[known]], places[order[known]]))
        ids, starts, stops = map(np.concatenate, zip(*spans))
        return pa.table({"doc_id": ids, "start": starts.astype(np.int32), "stop": stops.astype(np.int32)})

    return pack_phrases(documents, blocks).groupBy("block").applyInArrow(judge, "doc_id long, start int, stop int")


def cut_repeats(documents: DataFrame, carry=None) -> DataFrame:
    """``row`` (a struct of the carried columns, all by default), ``n_words``, ``n_removed`` and ``kept``, its text without repeated passages.

    The first document (smallest ``doc_id``) keeps a passage; a repeat within
    one document stays. Kept words are joined by one blank. Null texts count
    as empty; texts under 13 words and rows without a ``doc_id`` stay whole.
    A ``doc_id`` stands for one text: rows that repeat it are cut alike.
    """
    spans = find_repeats(documents).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list("start").alias("_starts"), F.collect_list("stop").alias("_stops"))
    cut = documents.select(F.struct(*(carry or ["*"])).alias("row"), F.col("doc_id").cast("long").alias("_doc"), "text")
    cut = cut.join(spans, F.col("_doc") == F.col("_id"), "left")

    def start():
        def one(text, starts, stops):
            words = (text or b"").split()
            kept = np.ones(len(words), dtype=bool)
            for a, b in zip(starts or (), stops or ()):
                kept[a:b] = False
            return len(words), int(len(words) - kept.sum()), b" ".join(compress(words, kept.tolist())).decode()

        def compute(texts, starts, stops):
            return list(zip(*map(one, texts, starts, stops)))

        return compute

    return annotate(cut, start, "n_words int, n_removed int, kept string", ["row"], ["text", "_starts", "_stops"])


def repeated_passage_report(spark: SparkSession, tables: str) -> DataFrame:
    """Words, removed words and a checksum of the kept text of every document."""
    cut = cut_repeats(spark.read.parquet(f"{tables}/documents.parquet"), carry=["doc_id"])
    return cut.select("row.doc_id", F.col("n_words").cast("long"), F.col("n_removed").cast("long"),
                      F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
