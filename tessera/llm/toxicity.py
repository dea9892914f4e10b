"""Toxicity scores by a factorization machine over hashed terms.

A document is the set of its terms: words and their beginnings, hashed. Beside
a weight for each term, the machine learns a short vector for it; the product
of two vectors weighs the pair, such as an insult beside the name of a group,
which neither term's own weight can express.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.rows import annotate
from tessera.llm.words import split_words

TRAINING_DOCUMENTS = 20_000  # labelled documents that the machine is fitted on, at most
TERM_BITS = 20
BEGINNINGS = (4, 5)  # a word stands for itself and for its first letters
LEAST_DEVIATIONS = 5.0  # from chance, for a term that tells the label alone
PAIR_DEVIATIONS = 16.0  # from chance, for two terms that tell it together; there are far more pairs
PAIRED_TERMS = 3_000  # the most frequent terms, all pairs of which are tried; rarer ones are met too seldom together
PAIR_ROWS = 250  # terms whose pairs are counted at a time


def word_terms(word: bytes) -> list[int]:
    """The hashed terms of a word."""
    letters = word.decode()
    parts = {letters, *(f"{letters[:n]}*" for n in BEGINNINGS if len(letters) >= n)}
    return [xxhash.xxh3_64_intdigest(p.encode()) >> (64 - TERM_BITS) for p in parts]


class Terms(dict):
    """Word to the numbers of its terms; without ``chosen``, the hashes themselves."""

    def __init__(self, chosen: dict[int, int] | None = None):
        super().__init__()
        self.chosen = chosen

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) > 500_000:
            self.clear()
        terms = word_terms(word)
        value = self[word] = tuple(terms if self.chosen is None else
                                   [self.chosen[t] for t in terms if t in self.chosen])
        return value

    def of(self, text: bytes | None) -> list[int]:
        """The distinct terms of a text."""
        return sorted(set(chain.from_iterable(map(self.__getitem__, set(split_words(text))))))


class FactorizationMachine:
    """Logistic factorization machine over sets of numbered terms."""

    def __init__(self, terms: int, factors: int = 4, seed: int = 7):
        self.bias = np.zeros(1)
        self.weights = np.zeros(terms)
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (terms, factors))

    def fit(self, rows: Sequence[Iterable[int]], labels: np.ndarray, epochs: int = 12, steps: int = 200,
            batch: int = 256, step: float = 0.02, decay: float = 1e-4, seed: int = 7) -> FactorizationMachine:
        """Minimise the logistic loss by Adam over shuffled batches, in at least ``epochs`` passes and ``steps`` batches."""
        parameters = [self.bias, self.weights, self.vectors]
        mean, square = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
        order, done = np.random.default_rng(seed), 0
        sizes = np.array([len(r) for r in rows])
        terms = np.concatenate([np.asarray(r, dtype=np.int64) for r in rows]) if len(rows) else np.zeros(0, np.int64)
        starts = np.cumsum(sizes) - sizes
        for _ in range(max(epochs, -(-steps * batch // max(len(rows), 1)) if len(rows) else 0)):
            shuffled = order.permutation(len(rows))
            for at in range(0, len(rows), batch):
                part = shuffled[at:at + batch]
                row = np.repeat(np.arange(len(part)), sizes[part])
                inner = np.arange(len(row)) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
                term = terms[np.repeat(starts[part], sizes[part]) + inner]
                chosen = self.vectors[term]
                sums = np.stack([np.bincount(row, chosen[:, k], len(part)) for k in range(chosen.shape[1])], 1)
                pairs = 0.5 * ((sums ** 2).sum(1) - np.bincount(row, (chosen ** 2).sum(1), len(part)))
                margin = self.bias[0] + np.bincount(row, self.weights[term], len(part)) + pairs
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[part]) / len(part)
                slope = (sums[row] - chosen) * error[row, None]
                gradients = [np.array([error.sum()]),
                             np.bincount(term, error[row], len(self.weights)) + decay * self.weights / len(part),
                             np.stack([np.bincount(term, slope[:, k], len(self.weights))
                                       for k in range(chosen.shape[1])], 1) + decay * self.vectors]
                done += 1
                for p, g, m, s in zip(parameters, gradients, mean, square):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= step * (m / (1 - 0.9 ** done)) / (np.sqrt(s / (1 - 0.999 ** done)) + 1e-8)
        return self

    def score(self, terms: Sequence[int]) -> float:
        """Probability of label 1 for one set of terms."""
        chosen = self.vectors[terms]
        margin = self.bias[0] + self.weights[terms].sum() + 0.5 * ((chosen.sum(0) ** 2).sum() - (chosen ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def telling_terms(rows: Sequence[np.ndarray], labels: np.ndarray) -> dict[int, int]:
    """Terms that tell the label, alone or beside another term, numbered."""
    counts = np.zeros((2, 1 << TERM_BITS), np.int32)
    for row, label in zip(rows, labels):
        counts[int(label), row] += 1
    met = np.flatnonzero(counts.any(0))
    counts = counts[:, met]
    sizes = np.maximum(np.bincount(labels.astype(int), minlength=2), 1)
    share = counts.sum(0) / sizes.sum()
    spread = np.sqrt(share * (1 - share) * (1 / sizes).sum())
    telling = np.abs(counts[1] / sizes[1] - counts[0] / sizes[0]) >= LEAST_DEVIATIONS * np.maximum(spread, 1e-12)
    varied = np.argsort(-share * (1 - share), kind="stable")[:PAIRED_TERMS]
    varied = varied[spread[varied] > 0]
    telling[varied[paired_terms(rows, labels, met[varied], share[varied])]] = True
    return {int(t): i for i, t in enumerate(met[telling])}


def paired_terms(rows: Sequence[np.ndarray], labels: np.ndarray, terms: np.ndarray, share: np.ndarray) -> np.ndarray:
    """For each of ``terms``, whether it tells the label together with another one beyond what both tell alone.

    Presence is taken as the difference from a term's share of documents, so
    that the product for two terms follows the label only if they interact.
    """
    if not len(terms):
        return np.zeros(0, bool)
    place = np.full(1 << TERM_BITS, -1, np.int32)
    place[terms] = np.arange(len(terms))
    variance = np.float32(labels.var())
    deviations = np.empty((len(terms), len(terms)), np.float32)
    for first in range(0, len(terms), PAIR_ROWS):  # the driver holds one whole table, and these rows of two more
        block = slice(first, first + PAIR_ROWS)
        together, chance = np.zeros((2, len(terms[block]), len(terms)), np.float32)
        for at in range(0, len(rows), 1000):
            part = rows[at:at + 1000]
            present = np.tile(-share.astype(np.float32), (len(part), 1))
            for i, row in enumerate(part):
                found = place[row]
                present[i, found[found >= 0]] += 1
            off = (labels[at:at + 1000] - labels.mean()).astype(np.float32)
            together += (present[:, block] * off[:, None]).T @ present
            present *= present
            chance += present[:, block].T @ present
        each = np.arange(len(together))
        together[each, first + each] = 0
        chance *= variance
        np.sqrt(np.maximum(chance, np.float32(1e-12), out=chance), out=chance)
        np.divide(np.abs(together, out=together), chance, out=deviations[block])
    highest = deviations.max(1)
    usual = max(1.0, float(np.median(deviations, overwrite_input=True)) / 0.6745)  # of pairs that merely share a topic
    return highest > PAIR_DEVIATIONS * usual


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> tuple[dict[int, int], FactorizationMachine]:
    """The terms and the machine learned from the labelled documents.

    At most TRAINING_DOCUMENTS of them are used, chosen by a hash of the id.
    Labels that are null, and documents without a label, teach nothing; with
    no labelled document every text scores one half.
    """
    sample = labels.filter("toxic in (0, 1) and doc_id is not null").select(
        F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic"))
    sample = sample.orderBy(F.xxhash64("_id"), "_toxic").limit(TRAINING_DOCUMENTS)
    taught = documents.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))

    def start():
        terms = Terms()
        return lambda texts: [[terms.of(t) for t in texts]]

    rows = annotate(taught, start, "terms array<int>", ["_id", "_toxic"]).toArrow()
    order = pc.sort_indices(rows, [("_id", "ascending")]).to_numpy()
    target = rows.column("_toxic").to_numpy()[order].astype(float)
    sets = [r.values.to_numpy() if r.values is not None else np.zeros(0, np.int64) for r in rows.column("terms")]
    sets = [sets[i] for i in order]
    chosen = telling_terms(sets, target)
    numbers = np.full(1 << TERM_BITS, -1)
    numbers[list(chosen)] = list(chosen.values())
    sets = [found[found >= 0] for found in (numbers[s] for s in sets)]
    del rows, numbers
    pa.default_memory_pool().release_unused()  # else the driver keeps the room of all terms
    return chosen, FactorizationMachine(len(chosen)).fit(sets, target)


def score_toxicity(documents: DataFrame, labels: DataFrame, carry=None) -> DataFrame:
    """``row`` columns as carried, with ``toxicity`` from 0 to 1.

    Null and empty texts have no terms and get the score of such a text;
    repeated rows score alike. ``carry`` as for :func:`rows.annotate`.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit_toxicity(documents, labels))  # 2^TERM_BITS terms at most

    def start():
        chosen, machine = model.value
        terms = Terms(chosen)
        return lambda texts: [[machine.score(terms.of(t)) for t in texts]]

    return annotate(documents, start, "toxicity double", carry)


def remove_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents with a toxicity below ``threshold``."""
    return score_toxicity(documents, labels).filter(F.col("toxicity") < threshold).select("row.*")


def toxicity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned without the fifth that is held out to measure it."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter(~held_out)
    scored = score_toxicity(documents, labels, carry=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
