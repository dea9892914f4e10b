"""Groups of documents that share at least four fifths of their five-word runs, counted with repeats.

Signatures come from BagMinHash. Every five-word run drives a Poisson process
over its weight; a register keeps the earliest point that falls to it, and two
texts agree in a register with just the probability of their weighted Jaccard
similarity. Weights are counts, cut into intervals of doubling width, so that a
run which occurs a thousand times costs ten processes instead of a thousand,
and points beyond the time when all registers are full are never drawn.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.rows import annotate
from tessera.llm.words import WordHashes, mix, run_hashes
from tessera.operators.graph import connected_components
from tessera.session import join_path, new_work_dir

RUN = 5  # words
SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 25, 5  # at the least similarity, all bands miss once in 20,000 pairs
REGISTERS = BANDS * BAND_REGISTERS
LEAST_AGREEMENT = 0.66  # of registers, for a pair to be compared exactly: 4 deviations below SIMILARITY
GROUP_BLOCK = 1_000  # members of a bucket compared in one task with as many others
BLOCK_BYTES = 16 << 20  # of their texts
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def bag(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct five-word runs of a text and their counts; a shorter text is one run."""
    return np.unique(run_hashes(words, min(RUN, len(words)) or 1), return_counts=True)


def bag_minhash(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One row of REGISTERS register values per bag; rows of empty bags stay at infinity."""
    values = np.full((len(bags), REGISTERS), np.inf)
    weight = np.array([counts.sum() for _, counts in bags], dtype=float)
    open_ = np.flatnonzero(weight)
    horizon = (np.log(REGISTERS) + 3) / np.maximum(weight, 1)
    while len(open_):
        sizes = [len(bags[i][0]) for i in open_]
        owner = np.repeat(open_, sizes)
        runs = np.concatenate([bags[i][0] for i in open_])
        counts = np.concatenate([bags[i][1] for i in open_])
        low, width = 0, 1
        while len(owner):
            draw_points(values, owner, runs, counts, low, width, horizon)
            low, width = low + width, max(low + width, 1)
            more = counts > low
            owner, runs, counts = owner[more], runs[more], counts[more]
        open_ = open_[np.isinf(values[open_]).any(1)]
        values[open_] = np.inf
        horizon[open_] *= 2
    return values


def draw_points(values, owner, runs, counts, low: int, width: int, horizon) -> None:
    """The points of each run's process over weights from ``low`` to ``low + width``, up to the horizon."""
    state = mix(runs + np.uint64(low * int(GOLDEN) % (1 << 64)))
    time = np.zeros(len(runs))
    while len(runs):
        state = mix(state + GOLDEN)
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 1) * 2.0 ** -53) / (REGISTERS * width)
        alive = time < horizon[owner]
        owner, counts, state, time, runs = (x[alive] for x in (owner, counts, state, time, runs))
        place = mix(state ^ GOLDEN)
        level = low + 1 + ((place >> np.uint64(32)) % np.uint64(width)).astype(np.int64)
        held = level <= counts
        register = ((place & np.uint64(0xFFFFFFFF)) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(values, (owner[held], register[held]), time[held])


def sign_texts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (128 bits of the text), ``size`` (its bytes), ``sketch`` (a byte a register) and ``bands``."""

    def start():
        hashes = WordHashes()

        def compute(texts):
            values = bag_minhash([bag(hashes.of((t or b"").split())) for t in texts])
            bits = mix(values.view(np.uint64))
            bands = bits.reshape(len(texts), BANDS, BAND_REGISTERS)
            keys = np.zeros((len(texts), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(BAND_REGISTERS):
                keys = mix(keys * GOLDEN + bands[:, :, i])
            empty = np.isinf(values[:, 0])
            return ([xxhash.xxh3_128_digest(t or b"") for t in texts], [len(t or b"") for t in texts],
                    [row.tobytes() for row in (bits & np.uint64(255)).astype(np.uint8)],
                    [None if e else k for e, k in zip(empty, keys.view(np.int64).tolist())])

        return compute

    return annotate(documents.filter("doc_id is not null"), start, "text_key binary, size long, sketch binary, bands array<long>",
                    [F.col("doc_id").cast("long").alias("doc_id")])


def agreement(a: bytes, b: bytes) -> float:
    """Share of equal registers in two sketches."""
    return float((np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)).mean())


def likely_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose sketches agree enough."""
    side = lambda name: sketches.select(F.col("text_id").alias(f"_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    both = pairs.join(side("a"), F.col("a") == F.col("_a")).join(side("b"), F.col("b") == F.col("_b"))

    def run(batches):
        for batch in batches:
            a, b = (batch.column(k).to_pylist() for k in (2, 3))
            good = pa.array([agreement(x, y) >= LEAST_AGREEMENT for x, y in zip(a, b)], pa.bool_())
            yield batch.select([0, 1]).filter(good)

    return both.select("a", "b", "sketch_a", "sketch_b").mapInArrow(run, "a long, b long")


def with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """``members`` with the ``component`` of each text; a text without links is its own."""
    found = components.select(F.col("id").alias("_id"), "component")
    return members.join(found, F.col("text_id") == F.col("_id"), "left").drop("_id").withColumn(
        "component", F.coalesce("component", "text_id"))


def deal_members(led: DataFrame, components: DataFrame) -> DataFrame:
    """The members of buckets that hold texts outside their leader's component, dealt into cells of two blocks.

    Two texts of different components can't both be in the leader's, so it is
    enough that each text outside it meets all members. A cell (``bucket``,
    ``i``, ``j``) joins one block of such texts, which are ``offered`` there,
    with one of all members, which are ``listed``. A large group of copies thus
    isn't repeated for a few texts beside it, and no task holds a whole large
    bucket.
    """
    both = with_components(led, components).withColumnRenamed("component", "_own")
    of_leader = components.select(F.col("id").alias("_id"), "component")
    both = both.join(of_leader, F.col("leader") == F.col("_id"), "left").select(
        "bucket", "text_id", "size", F.col("_own").alias("component"),
        (F.col("_own") != F.coalesce("component", "leader")).alias("outside"))
    blocks = lambda which: F.ceil(F.greatest(F.sum(which.cast("int")) / GROUP_BLOCK, F.sum(F.when(which, F.col("size"))) / BLOCK_BYTES)).cast("int")
    sizes = both.groupBy(F.col("bucket").alias("_bucket")).agg(
        blocks(F.col("outside")).alias("rows"), blocks(F.lit(True)).alias("columns")).filter("rows > 0")
    dealt = both.join(sizes, F.col("bucket") == F.col("_bucket")).withColumns(
        {"row": F.pmod(F.xxhash64("text_id"), "rows").cast("int"), "column": F.pmod(F.xxhash64("text_id"), "columns").cast("int")})
    cell = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    listed = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda i: cell(i, F.col("column")))
    offered = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda j: cell(F.col("row"), j))
    cells = F.explode(F.when(F.col("outside"), F.array_union(listed, offered)).otherwise(listed)).alias("cell")
    return dealt.select("bucket", "text_id", "component", "outside", "row", "column", cells).select(
        "bucket", "cell.i", "cell.j", "text_id", "component", "outside",
        (F.col("outside") & (F.col("row") == F.col("cell.i"))).alias("offered"), (F.col("column") == F.col("cell.j")).alias("listed"))


def link_members(members: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join the components of similar texts in each cell.

    ``members`` as dealt, with ``sketch``, ``bands`` and ``text``. Pairs that
    agree in LEAST_AGREEMENT of the registers are compared by the multisets
    themselves, in the first bucket that they share. Texts that a link has
    joined already aren't compared again, so a cell gives fewer links than it
    has members, however many pairs are alike.
    """

    def link(table: pa.Table) -> pa.Table:
        ids, component, outside, offered, listed = (
            table.column(n).to_numpy().copy() for n in ("text_id", "component", "outside", "offered", "listed"))
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
        bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        earlier = bands[:, :int(np.flatnonzero(bands[0] == table.column("bucket")[0].as_py())[0])]
        texts, hashes, bags, links = table.column("text"), WordHashes(), {}, []

        def bag_of(row: int) -> tuple[np.ndarray, np.ndarray]:
            if row not in bags:
                bags[row] = bag(hashes.of((texts[row].as_py() or b"").split()))
            return bags[row]

        for row in np.flatnonzero(offered):
            others = np.flatnonzero(listed & (component != component[row]) & (~outside | (ids < ids[row])))
            others = others[(sketches[others] == sketches[row]).sum(1) >= LEAST_AGREEMENT * REGISTERS]
            others = others[~(earlier[others] == earlier[row]).any(1)]
            if not len(others):
                continue
            similar = others[similarities(bag_of(row), [bag_of(i) for i in others]) >= SIMILARITY]
            for other in similar:
                if component[other] != component[row]:
                    links.append((ids[row], ids[other]))
                    component[component == component[other]] = component[row]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return members.groupBy("bucket", "i", "j").applyInArrow(link, "a long, b long")


def similarities(one: tuple[np.ndarray, np.ndarray], others: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The weighted Jaccard similarity of one bag to each of the others."""
    runs, counts = (np.concatenate(x) for x in zip(*others))
    starts = np.cumsum([0] + [len(r) for r, _ in others[:-1]])
    at = np.minimum(np.searchsorted(one[0], runs), len(one[0]) - 1)
    shared = np.add.reduceat(np.where(one[0][at] == runs, np.minimum(one[1][at], counts), 0), starts)
    return shared / (one[1].sum() + np.add.reduceat(counts, starts) - shared)


def overlapping(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs whose texts are at least SIMILARITY alike, by the multisets themselves."""
    texts = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("_id"), "text")
    first = pairs.join(texts, F.col("a") == F.col("_id")).select("a", "b", F.col("text").alias("text_a"))
    both = first.join(texts, F.col("b") == F.col("_id")).select("a", "b", "text_a", F.col("text").alias("text_b"))

    def start():
        hashes = WordHashes()

        def similar(a, b):
            (runs_a, n_a), (runs_b, n_b) = (bag(hashes.of((t or b"").split())) for t in (a, b))
            _, in_a, in_b = np.intersect1d(runs_a, runs_b, assume_unique=True, return_indices=True)
            shared = int(np.minimum(n_a[in_a], n_b[in_b]).sum())
            return shared >= SIMILARITY * (int(n_a.sum() + n_b.sum()) - shared)

        return lambda a, b: [list(map(similar, a, [t.encode() if t is not None else None for t in b]))]

    return annotate(both, start, "similar boolean", ["a", "b"], ["text_a", "text_b"]).filter("similar").select("a", "b").distinct()


def group_near_documents(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``group_id`` (the smallest id in its group) of every document with an id.

    Texts of similarity 0.8 or more are linked, and linked texts form a group.
    Exact copies count as one text. In each bucket of equal bands all texts are
    first held against the one that shares most buckets with others, which
    links a family of copies without comparing all its pairs. Then the texts
    outside that one's group are held against all others of the bucket, until
    every likely pair is in one group or has been compared. Texts without words,
    null ones included, group only with themselves.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "near_documents")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(join_path(work, name))
        return spark.read.parquet(join_path(work, name))

    signed = written(sign_texts(documents), "signatures")
    worded = signed.filter("bands is not null")
    copies = worded.groupBy("text_key").agg(F.min("doc_id").alias("text_id"))
    texts = worded.join(copies.select(F.col("text_id").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    entries = texts.select(F.col("doc_id").alias("text_id"), "size", F.explode("bands").alias("bucket"))
    sizes = entries.groupBy(F.col("bucket").alias("_bucket")).agg(F.count("*").alias("n")).filter("n > 1")
    entries = written(entries.join(sizes, F.col("bucket") == F.col("_bucket")).drop("_bucket"), "entries")
    central = entries.groupBy(F.col("text_id").alias("_id")).agg(F.sum("n").alias("shares"))
    leaders = entries.join(central, F.col("text_id") == F.col("_id")).groupBy(F.col("bucket").alias("_bucket")).agg(
        F.max(F.struct("shares", (-F.col("text_id")).alias("text"))).alias("top"))
    led = written(entries.join(leaders, F.col("bucket") == F.col("_bucket")).select(
        "bucket", "text_id", "size", (-F.col("top.text")).alias("leader")), "led")
    sketches = texts.select(F.col("doc_id").alias("text_id"), "sketch")
    pairs = led.filter("text_id != leader").select(F.col("text_id").alias("a"), F.col("leader").alias("b")).distinct()
    links = written(overlapping(likely_pairs(pairs, sketches), documents), "links")

    groups = written(connected_components(links), "groups")
    dealt = written(deal_members(led, groups), "dealt")
    whole = documents.filter("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("_id"), F.col("text").cast("string").cast("binary").alias("text"))
    met = texts.join(dealt.select(F.col("text_id").alias("_met")).distinct(), F.col("doc_id") == F.col("_met"), "left_semi")
    met = met.join(whole, F.col("doc_id") == F.col("_id")).select("_id", "sketch", "bands", "text")
    more = written(link_members(dealt.join(met, F.col("text_id") == F.col("_id")).drop("_id")), "more_links")
    if not more.isEmpty():
        groups = written(connected_components(links.unionByName(more)), "joined_groups")

    of_text = copies.join(groups, F.col("text_id") == F.col("id"), "left").select(
        F.col("text_key").alias("_key"), F.coalesce("component", "text_id").alias("group_id"))
    grouped = worded.select("doc_id", "text_key").join(of_text, F.col("text_key") == F.col("_key")).select("doc_id", "group_id")
    return grouped.unionByName(signed.filter("bands is null").select("doc_id", F.col("doc_id").alias("group_id")))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents with the smallest id of their group; rows without an id stay."""
    others = group_near_documents(documents).filter("doc_id != group_id").select(F.col("doc_id").alias("_other")).distinct()
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("_id"))
    return rows.join(others, F.col("_id") == F.col("_other"), "left_anti").select("row.*")


def near_document_report(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return group_near_documents(spark.read.parquet(f"{tables}/documents.parquet"))
