"""Property tests: Spark expressions against plain-Python statements of the same rules.

Inputs are generated by hypothesis; each example batch runs as one DataFrame.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.arrays import clean_sequence, pick_element, rotate_right
from tessera.functions.text import title_case_runs, words

SETTINGS = settings(max_examples=25, deadline=None)
texts = st.text(alphabet=st.sampled_from(list("ab AZ_-'1\u0663 \t.,!?\u00e9\u00c9\u0301")), max_size=24)
numbers = st.one_of(st.integers(-10**12, 10**12).map(str), st.floats(allow_nan=False, allow_infinity=False).map(repr),
                    st.sampled_from(["", " 7 ", "+3", "1_000", "NaN", "inf", ".5", "5.", "1e3", "--1", "٣"]))


def _py_int(t):
    if t is None:
        return None
    s = t.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def _py_double(t):
    if t is None:
        return 0.0
    s = t.strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return 0.0
    return float(s)


def _py_title(t):
    return "".join(p[:1].upper() + p[1:].lower() if p[:1].isalpha() else p
                   for p in re.findall(r"[^\W\d_]+|[\W\d_]+", t))


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=20))
def test_words_and_title_case(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(words("t"), title_case_runs("t")).collect()
    assert [list(r[0]) for r in got] == [v.split() for v in values]
    assert [r[1] for r in got] == [_py_title(v) for v in values]


@SETTINGS
@given(st.lists(st.lists(st.one_of(st.none(), st.sampled_from(["A", "a", "b", "B ", "c"])), max_size=7),
                min_size=1, max_size=10),
       st.integers(-9, 9))
def test_list_operations(spark, lists, n):
    df = spark.createDataFrame([(v,) for v in lists], "a array<string>")
    in_range, item = pick_element("a", n)
    got = df.select(rotate_right("a", n), clean_sequence("a"), in_range, item).collect()
    for row, a in zip(got, lists):
        rotated = [a[(j - n) % len(a)] for j in range(len(a))] if a else []
        seen, cleaned = set(), []
        for x in a:
            if x is not None and x.lower() not in seen:
                seen.add(x.lower())
                cleaned.append(x.lower())
        idx = n + len(a) if n < 0 else n
        ok = 0 <= idx < len(a)
        assert (list(row[0]), list(row[1]), row[2], row[3]) == (rotated, cleaned, ok, a[idx] if ok else None)


def _py_ledger(ops):
    out, balance = [], {}
    for acct, kind, cents in ops:
        b = balance.get(acct, 0)
        ok = False
        if cents is not None:
            k = kind.strip().lower()
            if k in ("open", "deposit"):
                b, ok = b + cents, True
            elif k == "withdraw" and cents <= b:
                b, ok = b - cents, True
        balance[acct] = b
        out.append((ok, b))
    return out


kinds = st.sampled_from(["open", "deposit", "withdraw", " Withdraw", "DEPOSIT", "transfer"])
ops_lists = st.lists(st.tuples(st.integers(1, 3), kinds, st.one_of(st.none(), st.integers(-500, 5000))),
                     min_size=1, max_size=40)
