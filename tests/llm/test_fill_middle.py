"""Fill-in-the-middle examples against slicing strings, and back to the original texts."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tessera.llm import fill_middle

TEXTS = [None, "", "a", "é", "plain text with ünïcode — 漢字 👍🏽 end", "holds <P> itself", "<S", "<" * 40, ">M>" * 30, "a" * 100_000,
         "long é text 漢 " * 40_000, "\n\t \x00"]


def expected(doc_id, text: str) -> tuple:
    n = len(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_examples_and_their_originals(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(120)] + [(None, "no id at all", "x"), (3, TEXTS[3], "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = fill_middle.fill_in_middle(documents)
    found = made.select("row.doc_id", "row.text", *"n form prefix_chars middle_chars output".split(),
                        fill_middle.restore_text().alias("restored")).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r)[2:7] == expected(r.doc_id, r.text or "")
        assert r.restored == (r.text or "")
    assert fill_middle.fill_in_middle(documents.filter(F.lit(False))).count() == 0


def test_chunks_depend_on_content_alone():
    """A passage falls into the same chunks wherever it stands, and every code point is found."""
    rng = random.Random(4)
    passage = "".join(rng.choice("abc é漢👍 .") for _ in range(20_000)).encode()
    cut = lambda text: {text[a:b] for a, b in zip([0, *fill_middle.chunk_ends(text)], fill_middle.chunk_ends(text))}
    alone, moved = cut(passage), cut(b"some other beginning " + passage)
    assert len(alone & moved) >= len(alone) - 2
    text, points = passage.decode(), fill_middle.CodePoints()
    ends, totals = points.measure(passage)
    assert ends[-1] == len(passage) and totals[-1] == len(text)
    for point in [0, 1, 777, len(text) - 1, len(text)]:
        assert points.locate(passage, ends, totals, point) == len(text[:point].encode())
