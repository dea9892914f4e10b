"""Document likelihood over all subword segmentations.

A word's probability sums over every way to cut it into pieces of an existing
subword vocabulary, whose weights follow how often the pieces occur in the
training words (forward recursion in log space). Words seen in training also
have an arc of their own through the lattice, weighted by their count; what
the counts leave over, by absolute discounting, goes to the pieces.

A text is written in one language, so its probability is summed over the
languages of the training texts, each with word weights of its own that fall
back on those of all texts. The language of a scored text is never read.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.rows import annotate
from tessera.session import join_path, new_work_dir

GROUPS = 8  # languages with word weights of their own; rarer ones share the last
SHARED = 0.15  # part of a language's word weights that comes from the texts of all languages
DISCOUNT = 0.6  # taken from each known word's count and given to the pieces
FREQUENT_WORDS = 200_000  # whose scores every worker holds; all others are joined
LONGEST_PIECE = 16
END = ""  # the token after the last word of a text
BATCH_ROWS = 2_000

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def split_tokens(text: bytes | None) -> list[bytes]:
    """The words of a text, ASCII letters in lower case, separated by ASCII white space."""
    return (text or b"").translate(LOWER).split()


def group_texts(documents: DataFrame, training: str, language: str | None) -> tuple[Column, list[float]]:
    """The group (from 0) of a training text, by its language, and each group's share of the training texts."""
    if language is None:
        return F.lit(0), [1.0]
    sizes = documents.filter(training).groupBy(F.col(language).alias("language")).count()
    largest = sizes.orderBy(F.desc("count"), "language").limit(GROUPS).collect()  # GROUPS rows at most
    if not largest:
        return F.lit(0), [1.0]
    group = F.lit(len(largest) - 1)
    for i, row in enumerate(largest):
        group = F.when(F.col(language).eqNullSafe(F.lit(row["language"])), i).otherwise(group)
    total = sum(row["count"] for row in largest)
    return group, [row["count"] / total for row in largest]


def count_words(documents: DataFrame, training: str, group: Column, groups: int) -> DataFrame:
    """``word``, ``n`` (its tokens in training texts) and ``by_group`` (the same for each group) for every word.

    Every text ends with the token ``END``. Words of other texts count 0. Each
    worker counts its texts before the shuffle.
    """

    def run(batches):
        counts: list[Counter] = [Counter() for _ in range(groups + 1)]  # the last for texts outside training

        def packed():
            for place, found in enumerate(counts):
                if found:
                    n = list(found.values()) if place < groups else [0] * len(found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(list(found), pa.binary()).cast(pa.string()), pa.array([place] * len(found), pa.int32()),
                         pa.array(n, pa.int64())], names=["word", "place", "n"])
                    found.clear()

        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                for text, place in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    words = split_tokens(text)
                    words.append(END.encode())
                    counts[place].update(words)
                if sum(map(len, counts)) > 500_000:
                    yield from packed()
        yield from packed()

    texts = documents.select(F.col("text").cast("string").cast("binary"),
                             F.when(F.expr(training), group).otherwise(groups).cast("int"))
    each = F.array(*[F.coalesce(F.sum(F.when(F.col("place") == k, F.col("n"))), F.lit(0)) for k in range(groups)])
    return texts.mapInArrow(run, "word string, place int, n long").groupBy("word").agg(
        F.sum("n").alias("n"), each.alias("by_group"))


class PieceLattice:
    """Sums a word's probability over all its segmentations into weighted pieces."""

    def __init__(self, counts: dict[str, int]):
        # One more than counted, and single bytes for characters outside the vocabulary.
        total = sum(counts.values()) + len(counts) + 256
        self.weights = {piece: (n + 1) / total for piece, n in counts.items()}
        self.byte = 1 / total

    def log_probability(self, word: str) -> float:
        """Natural logarithm of the sum over all segmentations.

        ``reached`` holds the sums up to each character, relative to
        exp(``level``), which is lowered before they underflow.
        """
        word, weight_of = "▁" + word, self.weights.get
        reached, level = [1.0], 0.0
        for stop in range(1, len(word) + 1):
            total = 0.0
            for start in range(max(0, stop - LONGEST_PIECE), stop):
                weight = weight_of(word[start:stop])
                if weight is not None:
                    total += reached[start] * weight
            total = total or reached[-1] * self.byte ** len(word[stop - 1].encode())
            reached.append(total)
            if total < 1e-150:
                reached[-LONGEST_PIECE:] = [r * 1e150 for r in reached[-LONGEST_PIECE:]]
                level -= 150 * math.log(10)
        return math.log(reached[-1]) + level


def count_pieces(words: DataFrame, vocabulary_file: str) -> dict[str, int]:
    """How often each piece of the vocabulary occurs in the distinct training words."""
    import sentencepiece

    with open(vocabulary_file, "rb") as file:
        model = file.read()
    shipped = words.sparkSession.sparkContext.broadcast(model)  # a fixed file under 1 MB

    def run(batches):
        encoder = sentencepiece.SentencePieceProcessor(model_proto=shipped.value)
        counts: Counter = Counter()
        for batch in batches:
            for ids in encoder.encode(batch.column(0).to_pylist(), num_threads=1):
                counts.update(ids)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), pa.array(list(counts.values()), pa.int64())],
                                         names=["piece", "n"])

    found = words.filter("n > 0").select("word").mapInArrow(run, "piece int, n long").groupBy("piece").agg(F.sum("n"))
    counts = dict(map(tuple, found.collect()))  # at most as many rows as the vocabulary has pieces
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    return {encoder.id_to_piece(i): counts.get(i, 0) for i in range(encoder.get_piece_size())
            if not (encoder.is_control(i) or encoder.is_unknown(i) or encoder.is_byte(i))}


def score_words(words: DataFrame, pieces: dict[str, int], tokens: int, known: int, by_group: list[int]) -> DataFrame:
    """``word``, ``n`` and ``lp``, the word's log10 probability in each group of texts."""
    lattice = words.sparkSession.sparkContext.broadcast(pieces)  # one entry a piece
    tokens, left = max(tokens, 1), (DISCOUNT * known if tokens else 1.0)
    sizes = np.maximum(np.array(by_group, dtype=float), 1)
    shared = SHARED if len(by_group) > 1 else 1.0

    def run(batches):
        sums = PieceLattice(lattice.value)
        for batch in batches:
            n = batch.column(1).to_numpy().astype(float)
            through = np.array([sums.log_probability(w) for w in batch.column(0).to_pylist()]) + math.log(left / tokens)
            with np.errstate(divide="ignore"):  # the logarithm of no occurrence is minus infinity
                overall = np.logaddexp(np.log(np.maximum(n - DISCOUNT, 0) / tokens), through) + math.log(shared)
                own = np.log((1 - shared) * batch.column(2).flatten().to_numpy().reshape(len(n), -1) / sizes)
            scores = np.logaddexp(overall[:, None], own) / math.log(10)
            offsets = pa.array(np.arange(len(n) + 1, dtype=np.int32) * len(sizes))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.ListArray.from_arrays(offsets, pa.array(scores.ravel()))],
                                             names=["word", "n", "lp"])

    return words.select("word", "n", "by_group").mapInArrow(run, "word string, n long, lp array<double>")


def score_documents(documents: DataFrame, vocabulary_file: str, training: str = "true",
                    language: str | None = None) -> DataFrame:
    """Log10 probability of every document under a model learned from those for which ``training`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (a word unigram model with one added to
    each count) and ``score``. ``vocabulary_file`` is a sentencepiece model;
    ``language`` names the column with the language of training texts, if
    there is one. A null or empty text is its end token alone. Rows with the
    same ``doc_id`` are summed as parts of one document.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "language_model")
    group, shares = group_texts(documents, training, language)
    groups = range(len(shares))
    count_words(documents, training, group, len(shares)).write.parquet(join_path(work, "counts"))
    words = spark.read.parquet(join_path(work, "counts"))
    tokens, known, *by_group = words.filter("n > 0").agg(
        F.sum("n"), F.count("*"), *[F.sum(F.col("by_group")[k]) for k in groups]).first()
    tokens = tokens or 0
    scored = score_words(words, count_pieces(words, vocabulary_file), tokens, known, [n or 0 for n in by_group])
    scored.write.parquet(join_path(work, "scores"))
    scored = spark.read.parquet(join_path(work, "scores"))
    frequent = scored.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()  # FREQUENT_WORDS at most
    n = frequent.column("n").to_numpy()
    lp = np.array(frequent.column("lp").to_pylist(), dtype=float).reshape(len(n), len(shares))
    table = spark.sparkContext.broadcast((
        {w.encode(): row for row, w in enumerate(frequent.column("word").to_pylist())},
        np.column_stack([n > 0, np.log10((n + 1) / (tokens + known + 1)), lp])))

    def start():
        rows, values = table.value

        def one(text):
            counts = Counter(split_tokens(text))
            counts[END.encode()] += 1
            times = np.fromiter(counts.values(), np.int64, len(counts))
            row = np.fromiter(map(rows.get, counts, repeat(-1)), np.int64, len(counts))
            held = row >= 0
            found = times[held] @ values[row[held]]
            rare = [w.decode() for w, h in zip(counts, held.tolist()) if not h] if not held.all() else []
            return int(times.sum()), int(found[0]), found[1], found[2:], rare, times[~held]

        return lambda texts: list(zip(*map(one, texts)))

    parts = annotate(documents, start, "n_tokens long, n_known long, base_score double, scores array<double>, "
                                       "rare array<string>, times array<int>", ["doc_id"])
    rare = F.arrays_zip(F.concat(F.array(F.lit(None).cast("string")), "rare").alias("word"),
                        F.concat(F.array(F.lit(0)), "times").alias("times"))
    # The first entry of each document, without a word, carries what the frequent words gave.
    rows = parts.select("doc_id", "n_tokens", "n_known", "base_score", "scores", F.posexplode(rare).alias("k", "r"))
    first = lambda c: F.when(F.col("k") == 0, F.col(c)).otherwise(F.lit(0)).alias(c)
    # No word holds a tab, so entries without a word match nothing, and they spread over all tasks.
    word = F.coalesce("r.word", F.concat(F.lit("\t"), F.col("doc_id").cast("string"))).alias("word")
    rows = rows.select("doc_id", *map(first, ("n_tokens", "n_known", "base_score")), word, "r.times",
                       F.when(F.col("k") == 0, F.col("scores")).alias("scores"))
    joined = rows.join(scored.withColumnRenamed("word", "_word"), F.col("word") == F.col("_word"), "left")
    times, seen = F.col("times"), F.coalesce("n", F.lit(0))
    rare_base = F.when(times > 0, times * F.log10((seen + 1) / F.lit(float(tokens + known + 1)))).otherwise(0.0)
    in_group = [F.sum(F.coalesce(F.col("scores")[k], times * F.col("lp")[k], F.lit(0.0))) + math.log10(shares[k]) for k in groups]
    summed = joined.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(seen > 0, times).otherwise(0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        F.sum(F.col("base_score") + rare_base).alias("base_score"),
        F.array(*in_group).alias("in_group"))
    best = F.array_max("in_group")
    rest = F.aggregate("in_group", F.lit(0.0), lambda total, x: total + F.pow(F.lit(10.0), x - best))
    return summed.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", (best + F.log10(rest)).alias("score"))


def likelihood_report(spark: SparkSession, tables: str) -> DataFrame:
    """Likelihood of every document; a seventh is held out of training to measure the model."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2"
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = score_documents(documents, vocabulary, f"not coalesce({held_out}, false)", "lang")
    return scored.select("doc_id", F.expr(held_out).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
