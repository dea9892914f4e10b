"""Finding credentials in texts: known forms, and strings that a tokenizer can't compress.

A byte-pair vocabulary covers words, also rare or compound ones, with few
tokens, while a random string needs a token for every one or two characters.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.rows import annotate

# Splits text for the byte-pair rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ASSIGN_WORDS = re.compile("pass|secret|token|api", re.IGNORECASE | re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")

STRING = re.compile("[A-Za-z0-9+/_=-]{16,}")  # what may be a random key
DIGEST = re.compile("(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[0-9A-F]{32}|[0-9A-F]{40}|[0-9A-F]{64})")
IDENTIFIER = re.compile("(?i:[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})|[0-9]+")
CHARACTERS_PER_TOKEN = 2.0  # below this a string counts as random

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:int,stop:int>>"


def load_vocabulary(rank_lines: bytes):
    """A tiktoken encoding from the lines of a rank file."""
    import base64

    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def looks_random(string: str, vocabulary) -> bool:
    """Whether a string is neither digest nor identifier and has few characters per token."""
    if DIGEST.fullmatch(string) or IDENTIFIER.fullmatch(string):
        return False
    if not any(c.isalpha() for c in string):
        return False  # rules of dashes, dates and phone numbers
    return len(string) < CHARACTERS_PER_TOKEN * len(vocabulary.encode_ordinary(string))


def find_spans(text: str, vocabulary) -> list[tuple[str, int, int]]:
    """(kind, start, stop) of every secret in a text, in code points, by start and kind."""
    found = []
    if ASSIGN_WORDS.search(text):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    taken = [(start, stop) for _, start, stop in found]
    for m in STRING.finditer(text):
        start, stop = m.span()
        if not any(a < stop and start < b for a, b in taken) and looks_random(m[0], vocabulary):
            found.append(("random", start, stop))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(documents: DataFrame, rank_file: str, carry=None) -> DataFrame:
    """Each document with ``spans``: kind, start and stop of every secret in its text.

    Kinds: ``assign`` (a named password, secret, token or API key with its
    value), ``access`` (access key ids), ``hex`` (long hexadecimal strings) and
    ``random`` (other strings that the vocabulary in ``rank_file`` covers with
    few characters per token; known digests, UUIDs and plain numbers are left
    out). Null and empty texts have no spans; repeated rows are scanned each on
    its own. ``carry`` as for :func:`rows.annotate`.
    """
    with open(rank_file, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())  # a fixed file of a few MB

    def start():
        vocabulary = load_vocabulary(ranks.value)

        def compute(texts):
            return [[[dict(zip(("kind", "start", "stop"), s)) for s in find_spans((t or b"").decode(), vocabulary)]
                     for t in texts]]

        return compute

    return annotate(documents, start, f"spans {SPANS}", carry)


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Numbers, checksum and list of the secrets in every document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    found = find_secrets(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
                         carry=["doc_id"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"),
                        number("hex").alias("n_hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s.kind != "random")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
