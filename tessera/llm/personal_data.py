"""Finding personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the usual notations. People also write ``ann[at]mail[.]org`` or
``(555) 010-9999``. A conditional random field learns these from a small
labelled table: what the patterns find in the documents, with its surroundings
and written in other notations too. Its features are the shapes of words, so
it knows the notation and not the person.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.rows import annotate
from tessera.llm.tagging import ConditionalRandomField

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,stop:int,learned:boolean>>"
RUNS = "array<struct<words:array<string>,tags:array<int>>>"

# The part before the @ is matched once for each run of its characters, so that long words cost no more than others.
NAME_CHARS = "[A-Za-z0-9._%+-]"
ADDRESS = NAME_CHARS + r"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
EMAIL, EMAIL_AFTER_BREAK = re.compile(ADDRESS), re.compile(f"(?<!{NAME_CHARS}){ADDRESS}")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
PHONE_CHARS = re.compile(r"[+0-9\x20()./-]+")
SEPARATED = re.compile(r"[^0-9]+")
AT = re.compile(r"@|[\[(]at[\])]", re.IGNORECASE)

# Words that may belong to personal data have a digit, @ or bracket: the first of these, and the rest of the word.
MARKED = re.compile(r"[0-9@\[(]\S*+")
EDGES = ".,;:!?\"'#$%&*|<>="  # around a word, no part of it
LONGEST_WORD = 100  # characters; a longer word is no personal data in any notation
LONGEST_RUN = 12  # words of a run in the labelled table
EXAMPLES = 5_000  # runs in the labelled table, at most: the most frequent

DOUBT = 2.0  # log odds against personal data that a word's shape must outweigh

# Dates, times, amounts, versions and book numbers, which are no personal data.
OTHER_NUMBERS = """2019 (2019) 2019-20 2019-2020 2019-10-12 12-10-2019 12.10.2019 2019.10.12 12/10/2019 1/2/2019 10:30 10:30:15
2019-10-12T10:30:15 1.5 12.50 1,234 1,234.56 1.234,56 1,234,567 1.234.567 12% 3-5 (3) (12) [3] [12] 3) v1.2 1.2.3 2.10.13 4x4
978-3-16-148410-0 3-16-148410-0 (see (or (in [sic] 1st 20th 3D""".split()

TAGS = 1 + 2 * len(KINDS)  # 0 for none, then the first and the further words of each kind
TAG = np.arange(TAGS)
FOLLOWS = (TAG % 2 == 1) | (TAG == 0) | ((TAG[:, None] > 0) & ((TAG[:, None] + 1) // 2 == TAG // 2))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def is_valid(kind: str, value: str) -> bool:
    """Whether a value can be what its notation says."""
    if kind == "email":
        return AT.search(value) is not None
    parts = [p for p in SEPARATED.split(value) if p]
    if kind == "ip":
        between = set(SEPARATED.findall(value))
        return (len(parts) == 4 and len(between) == 1 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts))
    digits = "".join(parts)
    if kind == "phone":
        return 8 <= len(digits) <= 15 and PHONE_CHARS.fullmatch(value) is not None
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def find_emails(text: str) -> Iterator[re.Match]:
    """Addresses from left to right; the next one may begin right where the last one ended."""
    at = text.find("@")
    stop = 0
    while at >= 0:
        match = EMAIL.match(text, stop) or EMAIL_AFTER_BREAK.search(text, stop)
        if not match:
            return
        yield match
        stop = match.end()
        at = text.find("@", stop)


def marked_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """(start, stop) of marked words that follow each other with nothing but white space between them.

    The text is searched for marks only; where a word begins is looked up once a mark is found in it.
    """
    run: list[tuple[int, int]] = []
    stop = 0
    for match in MARKED.finditer(text):
        *unmarked, beginning = f"{text[stop:match.start()]}|".rsplit(None, 1)
        if run and unmarked:
            yield run
            run = []
        stop = match.end()
        run.append((match.start() + 1 - len(beginning), stop))
    if run:
        yield run


def pattern_spans(text: str, runs: Sequence[list[tuple[int, int]]] | None = None) -> list[tuple[str, int, int]]:
    """(kind, start, stop) of what the patterns find, by kind and start, in code points.

    ``runs`` are the text's :func:`marked_runs`. An IP address or card number
    lies within one of them, so nothing else is searched for these.
    """
    found = [("email", *m.span()) for m in find_emails(text)]
    marked = [(run[0][0], run[-1][1]) for run in (marked_runs(text) if runs is None else runs)
              if run[-1][1] - run[0][0] >= len("1.1.1.1")]
    for kind, pattern, parts in (("ip", IP, marked), ("card", CARD, marked), ("phone", PHONE, [(0, len(text))])):
        found += [(kind, *m.span()) for part in parts for m in pattern.finditer(text, *part) if is_valid(kind, m[0])]
    return found


def shapes(word: str) -> tuple[str, str, str, str]:
    """A word's shape with the lengths of its numbers, the shape without them, its number of digits, and its marks."""
    return short_shapes(word) if len(word) <= LONGEST_WORD else ("long",) * 4


@lru_cache(1 << 16)
def short_shapes(word: str) -> tuple[str, str, str, str]:
    word = word.strip(EDGES)
    parts = re.findall(r"[0-9]+|[^\W\d_]+|.", word)
    exact = "".join(f"9{len(p)}," if "0" <= p[0] <= "9" else "a" if p[0].isalpha() else p[0] for p in parts)
    marks = "".join(sorted({p for p in parts if not p[0].isalnum()})) + " at" * bool(AT.search(word))
    return exact, re.sub("[0-9]+,", "", exact), str(sum("0" <= c <= "9" for c in word)), marks


def word_features(words: Sequence[str]) -> list[tuple[str, ...]]:
    """The features of every word of a run: its own shapes and those of its neighbours."""
    own = [("",) * 4, *map(shapes, words), ("",) * 4]
    return [(f"own {b[0]}", f"like {b[1]}", f"digits {b[2]}", f"marks {b[3]}", f"after {a[1]}", f"before {c[1]}")
            for a, b, c in zip(own, own[1:], own[2:])]


def cover(text: str, spans: Sequence[tuple[str, int, int]]) -> np.ndarray:
    """For every character, the number (from 1) of a span that it lies in, or 0."""
    covered = np.zeros(len(text), np.int32)
    for i, (_, start, stop) in enumerate(spans, 1):
        covered[start:stop] = i
    return covered


def tag_runs(text: str) -> list[tuple[list[str], list[int]]]:
    """The words and tags of every short run of marked words, as the patterns see them."""
    runs = list(marked_runs(text))
    spans, tagged = pattern_spans(text, runs), []
    covered = cover(text, spans)
    for run in runs:
        if len(run) <= LONGEST_RUN and all(stop - start <= LONGEST_WORD for start, stop in run):
            inside = [int(covered[start:stop].max()) if spans else 0 for start, stop in run]
            tags = [1 + 2 * KINDS.index(spans[s - 1][0]) + (s in inside[:i]) if s else 0 for i, s in enumerate(inside)]
            tagged.append(([text[start:stop] for start, stop in run], tags))
    return tagged


def label_documents(documents: DataFrame) -> list[tuple[list[str], list[int]]]:
    """The small labelled table: runs of marked words with their tags, one for each pattern of shapes.

    All documents are read; the EXAMPLES most frequent patterns are kept.
    """
    tagged = annotate(documents, lambda: lambda texts: [[[{"words": w, "tags": t} for w, t in tag_runs((x or b"").decode())]
                                                         for x in texts]], f"runs {RUNS}", [])
    runs = tagged.select(F.explode("runs").alias("run"))
    alike = F.transform("run.words", lambda w: F.regexp_replace(F.regexp_replace(w, "[0-9]", "9"), r"\p{L}+", "a"))
    table = runs.groupBy(F.xxhash64(alike, "run.tags").alias("alike")).agg(F.count(F.lit(1)).alias("n"), F.min("run").alias("run"))
    return [(list(r.run.words), list(r.run.tags)) for r in table.orderBy(F.desc("n"), "alike").limit(EXAMPLES).collect()]


def other_notations(kind: str, value: str) -> list[str]:
    """The same value as people write it where the patterns don't look."""
    numbers = [n for n in SEPARATED.split(value) if n]
    if kind == "email":
        marks = (("[at]", "."), ("(at)", "."), ("[at]", "[.]"), ("(at)", "(.)"), ("[at]", "[dot]"), ("(at)", "(dot)"), ("@", "[.]"))
        parts = [v.partition("@") for v in (value, re.sub("[0-9]", "", value))]
        return [f"{name}{at}{host.replace('.', dot)}" for name, _, host in parts for at, dot in marks]
    if kind == "ip":
        return [dot.join(numbers) for dot in ("[.]", "(.)", "[dot]", "(dot)")]
    if kind == "card":
        digits = "".join(numbers)
        return [mark.join(digits[i:i + 4] for i in range(0, len(digits), 4)) for mark in "._/"]
    country, *rest = numbers
    if len(rest) < 2:
        return []
    return [f"({rest[0]}) {'-'.join(rest[1:])}", f"({rest[0]}) {' '.join(rest[1:])}", "-".join(rest), ".".join(rest),
            f"00{country} {' '.join(rest)}", f"00{country}-{'-'.join(rest)}"]


def learn_notations(examples: Sequence[tuple[list[str], list[int]]]) -> ConditionalRandomField | None:
    """The field learned from a labelled table and other notations of what it holds; None without personal data."""
    rewritten, notations = [], set()
    marks_and_digits = lambda words: "".join(f"|{shapes(w)[2:]}|" for w in words)
    for words, tags in examples:
        for first in (i for i, tag in enumerate(tags) if tag % 2):
            stop = first + 1
            while stop < len(tags) and tags[stop] == tags[first] + 1:
                stop += 1
            value = " ".join(words[first:stop]).strip(EDGES)
            for text in other_notations(KINDS[tags[first] // 2], value):
                new = text.split()
                notations.add(marks_and_digits(new))
                rewritten.append((words[:first] + new + words[stop:],
                                  tags[:first] + [tags[first], *[tags[first] + 1] * (len(new) - 1)] + tags[stop:]))
    if not rewritten:
        return None
    rewritten = list({str([shapes(w) for w in words]): (words, tags) for words, tags in rewritten}.values())
    # Where documents hold such a notation, the patterns leave it untagged; it must not teach that it is none.
    table = [e for e in examples if any(e[1]) or not any(n in marks_and_digits(e[0]) for n in notations)] + rewritten
    table += [([word], [0]) for word in OTHER_NUMBERS]
    return ConditionalRandomField(FOLLOWS, DOUBT).fit([word_features(words) for words, _ in table], [tags for _, tags in table])


def learned_spans(text: str, run: list[tuple[int, int]], tags: Sequence[int]) -> Iterator[tuple[str, int, int]]:
    """The spans that the tags of a run mark, without the marks around words."""
    for first in (i for i, tag in enumerate(tags) if tag % 2):
        stop = first + 1
        while stop < len(tags) and tags[stop] == tags[first] + 1:
            stop += 1
        value = text[run[first][0]:run[stop - 1][1]]
        start = run[first][0] + len(value) - len(value.lstrip(EDGES))
        kind, value = KINDS[tags[first] // 2], value.strip(EDGES)
        if value and is_valid(kind, value):
            yield kind, start, start + len(value)


def find_personal_data(documents: DataFrame, examples: Sequence[tuple[list[str], list[int]]] | None = None,
                       carry=None) -> DataFrame:
    """Each document with ``spans``: kind, start and stop (code points) of personal data, by kind and start.

    ``learned`` tells the spans that only the random field found; they never
    overlap one of the patterns, and their numbers pass the same tests.
    ``examples`` is the labelled table (words and tags of runs), by default
    that of :func:`label_documents`. Null and empty texts hold nothing;
    repeated rows are searched each on its own; without any personal data to
    learn from, the patterns alone decide. Time grows in proportion to a
    text's length. ``carry`` as for :func:`rows.annotate`.
    """
    field = learn_notations(label_documents(documents) if examples is None else examples)
    model = documents.sparkSession.sparkContext.broadcast(field)  # some weights for each shape in EXAMPLES runs

    def start():
        field = model.value

        def compute(texts):
            texts = [(t or b"").decode() for t in texts]
            marked = [list(marked_runs(t)) for t in texts]
            by_pattern = [pattern_spans(t, runs) for t, runs in zip(texts, marked)]
            found, covers = [[(*s, False) for s in spans] for spans in by_pattern], {}
            runs = [(i, run) for i, of_text in enumerate(marked) for run in of_text] if field else []
            features = [word_features([texts[i][start:stop] for start, stop in run]) for i, run in runs]
            for (i, run), tags in zip(runs, field.decode(features) if field else []):
                if tags.any():
                    if i not in covers:
                        covers[i] = cover(texts[i], by_pattern[i])
                    found[i] += [(*s, True) for s in learned_spans(texts[i], run, tags) if not covers[i][s[1]:s[2]].any()]
            return [[[dict(zip(("kind", "start", "stop", "learned"), s)) for s in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))]
                     for spans in found]]

        return compute

    return annotate(documents, start, f"spans {SPANS}", carry)


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Numbers, checksum and list of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"), carry=["doc_id"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    by_pattern = F.filter("spans", lambda s: ~s.learned)
    kinds = F.transform(by_pattern, lambda s: s.kind)
    numbers = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *numbers, F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
