"""The filter audit against running every order of the filters one after the other."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

from tessera.llm import filter_audit

WORDS = [f"w{i}" for i in range(150)]
ROWS = [(1, " ".join(WORDS), "en"), (2, " ".join(WORDS), "fr"), (2, " ".join(WORDS), "fr"), (3, "word " * 120, None),
        (4, None, "en"), (5, "", None), (6, "A#B", "en"), (7, " ".join(WORDS) + " 100%", "en"), (8, "A#B", ""),
        (None, "A#B", "en"), (None, " ".join(WORDS), "fr"), (9, " ".join(WORDS).upper(), "fr"), (10, "é" * 50_000, "fr"),
        *((i, " ".join(WORDS), "en") for i in range(20, 60))]
LABELS = [(1, 1, 0), (2, 1, None), (2, None, 1), (6, 0, 1), (8, 1, 1), (None, 1, 1), (25, 1, 0), (99, 1, 1)]


def failed(doc_id, text: str, first: dict) -> str:
    words = re.findall("[^\x20\x09-\x0D]+", text)
    return "".join(name for name, fails in {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search("[#$%&*|]", text),
        "E": doc_id is not None and first[text] < doc_id}.items() if fails)


def test_every_step_of_every_order(spark):
    documents = spark.createDataFrame([(*row, "x") for row in ROWS], "doc_id long, text string, lang string, part string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    good, toxic = {1, 2, 8, 25}, {2, 6, 8}
    first = {}
    for doc_id, text, _ in ROWS:
        if doc_id is not None:
            first.setdefault(text or "", doc_id)
    parts = defaultdict(list)
    for doc_id, text, lang in ROWS:
        parts[lang or ""].append((doc_id, failed(doc_id, text or "", first)))
    expected = {}
    for part, rows in parts.items():
        removed_in_all = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                removed_in_all[name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in r[1] for r in rows) - len(gone), sum(name == r[1] for r in rows),
                    sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone)]
        for (p, order, step), counts in expected.items():
            if p == part:
                counts.append(removed_in_all[order[step - 1]])
    found = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit_filters(documents, labels).collect()}
    assert found == expected
    assert filter_audit.audit_filters(documents.limit(0), labels).count() == 0
    assert filter_audit.audit_filters(documents, labels.limit(0)).agg({"good_lost": "sum"}).first()[0] == 0


def test_fields_hold_any_count():
    """Counts far beyond 32 bits stay in their fields."""
    packed, many = filter_audit.packed_outcomes(), 1 << 60
    removed, documents = filter_audit.unpack(packed[0b00001] * many + packed[0b11111] * 3 + packed[0] * 5)
    assert documents == many + 8
    for order, counts in zip(filter_audit.ORDERS, removed.tolist()):
        at = order.index("A")
        expected = [0] * 5
        expected[0] += 3
        expected[at] += many
        assert counts == expected
