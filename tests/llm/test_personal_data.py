"""Personal data: the patterns against plain regular expressions, the random field on notations it never saw.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import personal_data
from tessera.llm.tagging import ConditionalRandomField


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    find = lambda kind, pattern, valid: [(kind, *m.span()) for m in re.finditer(pattern, text) if valid(m[0])]
    return [*find("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
            *find("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
            *find("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
            *find("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15)]


def test_patterns_equal_plain_expressions():
    rng = random.Random(2)
    pieces = ["1", "23", "456", ".", "@", "a", "_", " ", "-", "+", "(", ")", "%", "4539578763621486", "x.y", "é"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 25)))
        assert personal_data.pattern_spans(text) == plain_spans(text)


@pytest.mark.parametrize("text", ["a" * 1_000_000 + " b@", "1" * 1_000_000, "a." * 300_000 + "@", "+1" + " " * 1_000_000, "@" * 300_000])
def test_long_words_take_no_longer_than_others(text):
    assert personal_data.pattern_spans(text) == []


def make_up(rng: random.Random) -> dict[str, str]:
    number = "".join(rng.choices("0123456789", k=15))
    card = next(number + d for d in "0123456789" if luhn(number + d))
    return {"email": f"{rng.choice(['ann', 'bo.lee', 'x'])}{rng.randint(1, 99)}@mail{rng.randint(1, 9)}.example.com",
            "ip": ".".join(str(rng.randint(1, 255)) for _ in range(4)), "card": card,
            "phone": f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"}


def test_other_notations_are_learned(spark):
    rng, rows = random.Random(6), []
    for i in range(300):
        value = make_up(rng)[personal_data.KINDS[i % 4]]
        rows.append((i, f"we met {rng.randint(1, 9)} times (see {rng.randint(10, 99)}) in {rng.randint(1990, 2030)}, {value} or so. It cost "
                        f"${rng.randint(1, 900)}.{rng.randint(10, 99)} on {rng.randint(1, 28)}/{rng.randint(1, 12)}/2020", "s"))
    new = {400: ("write to kim.po[at]post[.]org now", ["email:9:29"]), 401: ("call (415) 555-0134, please", ["phone:5:19"]),
           402: ("from 10[.]1[.]20[.]255!", ["ip:5:22"]), 403: ("card 4539.5787.6362.1486", ["card:5:24"]),
           404: ("card 4539.5787.6362.1487", []), 405: (None, []), 406: ("", []), 407: ("in 2019 (or 2020) 12 of 345 left 1.5", [])}
    rows += [(i, text, "s") for i, (text, _) in new.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = personal_data.find_personal_data(documents).select("row.doc_id", "row.text", "spans").collect()
    for doc_id, text, spans in found:
        shown = [f"{s.kind}:{s.start}:{s.stop}" for s in spans]
        if doc_id in new:
            assert shown == new[doc_id][1], text
        else:
            assert shown == [f"{k}:{a}:{b}" for k, a, b in plain_spans(text)]
    nothing = documents.filter(F.lit(False))
    assert personal_data.find_personal_data(nothing).count() == 0
    assert personal_data.find_personal_data(documents, []).filter(F.expr("exists(spans, s -> s.learned)")).count() == 0


def test_report_counts_what_the_patterns_find(spark, tmp_path):
    value = make_up(random.Random(8))
    texts = [f"{value['email']} {value['ip']} {value['email']}", f"{value['card']}, {value['phone']}", None, "é " + value["ip"]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in personal_data.personal_data_report(spark, str(tmp_path)).collect():
        expected = plain_spans(texts[row.doc_id] or "")
        assert [row[f"n_{k}"] for k in personal_data.KINDS] == [sum(s[0] == k for s in expected) for k in personal_data.KINDS]
        listed = ",".join(":".join(map(str, s)) for s in expected)
        assert (row.base_sha256, row.spans) == (hashlib.sha256(listed.encode()).hexdigest(), listed)


def test_decoding_finds_the_likeliest_tags():
    """Viterbi against scoring every sequence, and the gradient against differences."""
    rng = np.random.default_rng(3)
    runs = [[(f"a{rng.integers(4)}", f"b{rng.integers(3)}") for _ in range(n)] for n in (1, 2, 3, 4, 4, 2)]
    tags = [rng.integers(0, 3, len(r)).tolist() for r in runs]
    field = ConditionalRandomField(np.ones((3, 3), bool), 0.5).fit(runs, tags, rounds=5)

    def scores(run):
        own = field.weights[field.number([run])[0]].sum(1) + [0.5, 0, 0]
        return {path: own[range(len(run)), path].sum() + sum(field.steps[a, b] for a, b in zip((0, *path), (*path, 0)))
                for path in itertools.product(range(3), repeat=len(run))}

    for run, found in zip(runs, field.decode(runs)):
        of = scores(run)
        assert of[tuple(found)] == pytest.approx(max(of.values()))

    def loss():
        return sum(np.log(np.exp(list(scores(r).values())).sum()) - scores(r)[tuple(t)] for r, t in zip(runs, tags))

    slopes = np.zeros_like(field.weights), np.zeros_like(field.steps)
    for i, run in enumerate(runs):
        field._add_slopes(field.number([run]), np.array([tags[i]]), *slopes)
    for parameter, slope in zip((field.weights, field.steps), slopes):
        for place in [(1, 0), (2, 2), (0, 1) if parameter is field.steps else (3, 1)]:
            before = loss()
            parameter[place] += 1e-6
            assert (loss() - before) / 1e-6 == pytest.approx(slope[place], abs=1e-3)
            parameter[place] -= 1e-6


def test_marked_runs_are_whole_words_with_only_white_space_between():
    rng = random.Random(4)
    pieces = ["1", "23", "@", "[", "(", "a", "bc", ".", "\xe9", " ", " ", "\n", "\xa0", " ", "\x1c"]
    for text in ["", " ", "ab", "1", *("".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(20_000))]:
        words = [(bool(re.search(r"[0-9@\[(]", m[0])), m.span()) for m in re.finditer(r"\S+", text)]
        expected = [[span for _, span in run] for marked, run in itertools.groupby(words, lambda w: w[0]) if marked]
        assert list(personal_data.marked_runs(text)) == expected


def test_numbers_are_searched_only_in_runs_of_marked_words(monkeypatch):
    read = []

    class Noted:
        def __init__(self, pattern):
            self.pattern = pattern

        def finditer(self, text, start=0, stop=None):
            read.append(text[start:stop])
            return self.pattern.finditer(text, start, len(text) if stop is None else stop)

    text = "words " * 1000 + "from 10.1.20.255, card 4539 5787 6362 1486 " + "words " * 1000 + "in 2019"
    expected = plain_spans(text)
    for name in ("IP", "CARD"):
        monkeypatch.setattr(personal_data, name, Noted(getattr(personal_data, name)))
    assert personal_data.pattern_spans(text) == expected
    assert read == ["10.1.20.255,", "4539 5787 6362 1486"] * 2


def test_null_empty_and_repeated_rows_are_searched_each_on_its_own(spark):
    address = make_up(random.Random(9))["email"]
    rows = [(1, f"to {address}"), (1, f"to {address}"), (None, f"to {address}"), (2, None), (2, ""), (3, " \n"), (3, "(")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = [(r.row.doc_id, r.row.text, [(s.kind, s.start, s.stop, s.learned) for s in r.spans]) for r in found.collect()]
    expected = [(i, text, [("email", 3, 3 + len(address), False)] if text and address in text else []) for i, text in rows]
    assert sorted(spans, key=str) == sorted(expected, key=str)
