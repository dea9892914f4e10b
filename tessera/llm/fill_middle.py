"""Turning documents into fill-in-the-middle examples: prefix and suffix first, the middle last.

Cuts are counted in code points, while texts are stored as bytes. Each text is
chunked by a rolling hash, so that a passage falls into the same chunks
wherever it stands; a chunk seen before, compared by its whole content, brings
its count of code points with it. The sums of these counts tell the chunk that
a cut lies in, and only that chunk is searched.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.rows import annotate

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 10, 20  # of 100 documents; of 100 others

WINDOW = 16  # bytes that decide whether a chunk ends
CHUNK_BITS = 9  # one place in 2^9 ends a chunk
LONGEST_CHUNK = 1 << 13
BLOCK = 1 << 22  # bytes hashed at a time
CACHED_CHUNKS = 10_000  # at most 80 MB a task
BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 32, 256, dtype=np.uint32)
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of a code point after its first


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end; the last one ends with the text."""
    ends, last = [], 0
    for at in range(0, len(text), BLOCK):
        before = min(at, WINDOW - 1)
        rolling = BYTE_VALUES[np.frombuffer(text[at - before:at + BLOCK], np.uint8)]
        width = 1
        while width < WINDOW:  # each pass doubles the bytes that a value covers
            rolling[width:] += rolling[:-width] << np.uint32(width)
            width *= 2
        found = np.flatnonzero(rolling[before:] >> np.uint32(32 - CHUNK_BITS) == 0) + at + 1
        for end in [*found.tolist(), min(at + BLOCK, len(text))]:
            ends.extend(range(last + LONGEST_CHUNK, end, LONGEST_CHUNK))
            if end > last:
                ends.append(end)
            last = end
    return ends


class CodePoints:
    """Counts and finds code points, remembering the count of each chunk."""

    def __init__(self):
        self.counts: dict[bytes, int] = {}

    def count(self, chunk: bytes) -> int:
        """Code points that begin in the chunk."""
        known = self.counts.get(chunk)
        if known is None:
            if len(self.counts) >= CACHED_CHUNKS:
                self.counts.clear()
            known = self.counts[chunk] = len(chunk.translate(None, CONTINUATION))
        return known

    def measure(self, text: bytes) -> tuple[list[int], np.ndarray]:
        """The chunks' ends, and the code points up to each."""
        ends = chunk_ends(text)
        return ends, np.cumsum([self.count(text[a:b]) for a, b in zip([0, *ends], ends)], dtype=np.int64)

    @staticmethod
    def locate(text: bytes, ends: list[int], totals: np.ndarray, point: int) -> int:
        """The byte at which code point ``point`` begins; the text's end if it has no more."""
        chunk = int(np.searchsorted(totals, point, "right"))
        if chunk == len(ends):
            return len(text)
        start = ends[chunk - 1] if chunk else 0
        inside = np.frombuffer(text[start:ends[chunk]], np.uint8)
        skipped = point - (int(totals[chunk - 1]) if chunk else 0)
        return start + int(np.flatnonzero(inside & 0xC0 != 0x80)[skipped])


def rearrange(text: bytes | None, doc_id, seed: int, points: CodePoints) -> tuple:
    """(code points, form, those of the prefix, those of the middle, new text) of one document."""
    text = text or b""
    ends, totals = points.measure(text)
    n = int(totals[-1]) if len(totals) else 0
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, plain, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or plain % 100 >= 100 - PLAIN_SHARE:
        return n, "plain", None, None, text.decode()
    low, high = sorted((first % (n + 1), second % (n + 1)))
    a, b = (points.locate(text, ends, totals, p) for p in (low, high))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < SUFFIX_FIRST_SHARE:
        form, parts = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, parts = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return n, form, low, high - low, b"".join(parts).decode()


def fill_in_middle(documents: DataFrame, seed: int = 1, carry=None) -> DataFrame:
    """Each document with ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Forms: ``psm`` (prefix, suffix, middle, each after its mark), ``spm``
    (suffix first) and ``plain`` (the text as it is: a tenth of all texts,
    empty and null ones, and those that hold a mark themselves). Seed and id
    alone decide form and cuts, so repeated rows are cut alike; a null id
    counts as an empty one. Work and memory grow in proportion to a text's
    length. ``carry`` as for :func:`rows.annotate`.
    """
    def start():
        points = CodePoints()
        return lambda texts, ids: list(zip(*[rearrange(t, i, seed, points) for t, i in zip(texts, ids)])) or [[]] * 5

    return annotate(documents, start, "n long, form string, prefix_chars long, middle_chars long, output string", carry,
                    ["text", "doc_id"])


def restore_text(output="output", form="form"):
    """The original text of an output, as a column."""
    parts = F.split(output, "<[PSM]>")
    joined = lambda *order: F.concat(*[F.get(parts, F.lit(i)) for i in order])
    return F.when(F.col(form) == "psm", joined(1, 3, 2)).when(F.col(form) == "spm", joined(2, 3, 1)).otherwise(F.col(output))


def fill_in_middle_report(spark: SparkSession, tables: str) -> DataFrame:
    """Form, cuts and checksums of the fill-in-the-middle example made of every document."""
    made = fill_in_middle(spark.read.parquet(f"{tables}/documents.parquet"), carry=["doc_id"])
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore_text(), 256).alias("restored_sha256"))
