"""Byte-pair encoding by speculation: propose tokens greedily, verify them, merge only where that fails.

A word is cut into the longest vocabulary tokens from left to right. Such a
cut is exactly what merging would have given if every token merges to itself
and no adjacent pair of tokens would have merged across its boundary. Both
facts depend on the tokens alone, so they are checked for many pairs at once
and remembered; the few words that fail are merged step by step.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.rows import annotate

NEVER = np.iinfo(np.int64).max
CACHED_WORDS = 500_000  # words a worker remembers before it starts afresh
HEAD = 3  # first characters by which the possible lengths of tokens are remembered
LONG_WORD = 64  # longer words are merged one at a time

# How byte-level vocabularies spell the 256 bytes: printable ones as themselves, the others from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_NAMES = dict(zip(PRINTABLE, map(chr, PRINTABLE)))
BYTE_NAMES |= {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in BYTE_NAMES)}

# Texts of these characters alone are split here; all others by the tokenizers library. A capital is among them only
# if its small letter is.
NEARBY = [*range(0x09, 0x0E), *range(0x20, 0x7F), *range(0xA0, 0x221)]
PLAIN = re.compile("[" + "".join([re.escape(chr(c)) for c in NEARBY if all(ord(x) in NEARBY for x in chr(c).lower())]) + "]*")
LETTERS, NUMBERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u0220", "0-9\xb2\xb3\xb9\xbc-\xbe"  # among them


class MergeTable:
    """A BPE vocabulary with its merges, and the checks on tokens derived from them."""

    def __init__(self, model: dict):
        self.ids: dict[str, int] = model["vocab"]
        self.size = max(self.ids.values()) + 1
        self.end = model.get("end_of_word_suffix") or ""
        # Tokens inside and at the end of words, and the longest lengths of each by the first characters.
        self.inside = {name: token for name, token in self.ids.items() if not self.end or not name.endswith(self.end)}
        self.final_lengths: dict[str, int] = {}
        for name in self.ids.keys() - self.inside.keys() if self.end else self.ids:
            size = len(name) - len(self.end)
            self.final_lengths[name[:min(HEAD, size)]] = max(self.final_lengths.get(name[:min(HEAD, size)], 0), size)
        found: dict[str, set[int]] = {}
        for name in self.inside:
            found.setdefault(name[:HEAD], set()).add(len(name))
        self.long_lengths = {head: sorted(sizes - {*range(HEAD + 1)}, reverse=True) for head, sizes in found.items()}
        self.lengths: dict[str, tuple[list[int], int]] = {}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = {}
        self.left, self.right = np.full(self.size, -1), np.full(self.size, -1)
        self.made_at = np.full(self.size, -1)
        for rank, (a, b) in enumerate(pairs):
            a, b, whole = self.ids[a], self.ids[b], self.ids[a + b]
            self.merges.setdefault((a, b), (rank, whole))
            if self.made_at[whole] < 0:
                self.left[whole], self.right[whole], self.made_at[whole] = a, b, rank
        keys = np.array([a * self.size + b for a, b in self.merges], dtype=np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks = np.array([rank for rank, _ in self.merges.values()], dtype=np.int64)[order]
        self.merged = np.array([self.ids[a + b] for a, b in pairs], dtype=np.int64)  # by rank
        self.inner = np.array([self.ids.get(chr(c), -1) for c in range(0x200)])
        self.final = np.array([self.ids.get(chr(c) + self.end, -1) for c in range(0x200)])
        self.stable = np.full(self.size, -1, dtype=np.int8)  # whether a token merges to itself; -1: not yet known
        self.fitting: dict[int, bool] = {}

    def exact(self, word: str) -> list[int]:
        """Merge the word's characters, lowest rank first, from left to right."""
        tokens = [self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + self.end]]
        before, after = list(range(-1, len(tokens) - 1)), [*range(1, len(tokens)), -1]
        merge_at = lambda i: self.merges.get((tokens[i], tokens[after[i]])) if i >= 0 and after[i] >= 0 else None
        waiting = [(merge[0], i) for i in range(len(tokens)) if (merge := merge_at(i))]
        heapify(waiting)
        while waiting:
            rank, i = heappop(waiting)
            merge = merge_at(i)
            if not merge or merge[0] != rank:  # one of the two has merged otherwise since
                continue
            taken = after[i]
            tokens[i], tokens[taken], after[i] = merge[1], -1, after[taken]
            if after[i] >= 0:
                before[after[i]] = i
            after[taken] = -1
            for side in (before[i], i):
                if new := merge_at(side):
                    heappush(waiting, (new[0], side))
        return [t for t in tokens if t >= 0]

    def greedy(self, word: str) -> list[int]:
        """Cut the word into the longest tokens from left to right."""
        inside, known, out, i, left = self.inside, self.lengths, [], 0, len(word)
        while True:
            head = word[i:i + HEAD]
            lengths, final = known.get(head) or self._lengths(head)
            if left <= final and (token := self.ids.get(word[i:] + self.end)) is not None:
                out.append(token)
                return out
            for length in lengths:
                if length < left and (token := inside.get(word[i:i + length])) is not None:
                    break
            out.append(token)
            i += length
            left -= length

    def _lengths(self, head: str) -> tuple[list[int], int]:
        """The lengths of tokens that start a text with ``head``, longest first, and of the longest one that ends a word."""
        short = [n for n in range(len(head), 0, -1) if head[:n] in self.inside]
        found = self.lengths[head] = self.long_lengths.get(head, []) + short, self.final_lengths.get(head, 0)
        return found

    def is_stable(self, token: int) -> bool:
        """Whether merging the token's own characters gives the token."""
        name = self.names[token]
        if self.end and name.endswith(self.end):
            return self.exact(name[:-len(self.end)]) == [token]
        end, self.end = self.end, ""
        try:
            return self.exact(name) == [token]
        finally:
            self.end = end

    def rank_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank at which each pair merges, or NEVER."""
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((a >= 0) & (b >= 0) & (self.keys[at] == keys), self.ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the boundary between each ``a`` and the ``b`` after it survives merging.

        The parts that touch the boundary are the last parts of ``a`` and the
        first parts of ``b``, each from its making until the merge that takes
        it up. The boundary falls if two of them merge while both exist; of
        equal merges the left one comes first.
        """
        holds = np.ones(len(a), dtype=bool)
        x, x_until = a, np.full(len(a), NEVER)
        while (x >= 0).any():
            y, y_until = b, np.full(len(b), NEVER - 1)
            while (y >= 0).any():
                rank = self.rank_of(x, y)
                holds &= ~((rank < x_until) & (rank <= y_until))
                y, y_until = np.where(y >= 0, self.left[y], -1), np.where(y >= 0, self.made_at[y], -1)
            x, x_until = np.where(x >= 0, self.right[x], -1), np.where(x >= 0, self.made_at[x], -1)
        return holds

    def exact_all(self, words: list[str]) -> list[list[int]]:
        """:meth:`exact` for many words at once: one merge in every word per round."""
        out: list = [None] * len(words)
        lengths = np.array([len(w) for w in words])
        for i in np.flatnonzero(lengths > LONG_WORD):
            out[i] = self.exact(words[i])
        for width in (8, 16, 32, LONG_WORD):
            rows = np.flatnonzero((lengths <= width) & (lengths > (width // 2 if width > 8 else 0)))
            if not len(rows):
                continue
            codes = np.frombuffer("".join([words[i] for i in rows]).encode("utf-32-le"), "<u4")
            inside = np.arange(width) < lengths[rows, None]
            tokens = np.full(inside.shape, -1)
            tokens[inside] = self.inner[codes]
            tokens[np.arange(len(rows)), lengths[rows] - 1] = self.final[codes[np.cumsum(lengths[rows]) - 1]]
            ranks = self.rank_of(tokens[:, :-1], tokens[:, 1:])
            while len(rows):
                at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), dtype=int)
                each = np.arange(len(rows))
                best = ranks[each, at] if ranks.shape[1] else np.full(len(rows), NEVER)
                done = best == NEVER
                for i, row in zip(rows[done], tokens[done].tolist()):
                    out[i] = [t for t in row if t >= 0]
                rows, at, best, tokens, ranks = (x[~done] for x in (rows, at, best, tokens, ranks))
                if not len(rows):
                    break
                each, columns = np.arange(len(rows)), np.arange(tokens.shape[1] - 1)
                tokens = np.take_along_axis(tokens, columns + (columns > at[:, None]), 1)
                tokens[each, at] = self.merged[best]
                ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= at[:, None]), 1)
                for side in (at - 1, at):
                    new = (side >= 0) & (side < ranks.shape[1])
                    e, k = each[new], side[new]
                    ranks[e, k] = self.rank_of(tokens[e, k], tokens[e, k + 1])
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The tokens of each word (non-empty, in the vocabulary's alphabet), 4 bytes each."""
        if not words:
            return []
        cuts = [self.greedy(word) for word in words]
        tokens = np.fromiter(chain.from_iterable(cuts), np.int64)
        stops = np.cumsum([len(cut) for cut in cuts])
        starts = np.r_[0, stops[:-1]]
        for token in np.unique(tokens[self.stable[tokens] < 0]).tolist():
            self.stable[token] = self.is_stable(token)
        holds = self.stable[tokens] == 1
        second = np.ones(len(tokens), dtype=bool)
        second[starts] = False
        second = np.flatnonzero(second)
        holds[second] &= self.fit(tokens[second - 1], tokens[second])
        coded = tokens.astype("<u4").tobytes()
        out = [coded[4 * a:4 * b] for a, b in zip(starts.tolist(), stops.tolist())]
        failed = np.flatnonzero(~np.logical_and.reduceat(holds, starts)).tolist()
        for i, merged in zip(failed, self.exact_all([words[i] for i in failed])):
            out[i] = np.array(merged, "<u4").tobytes()
        return out

    def fit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """:meth:`compatible`, remembered for each pair."""
        pairs, place = np.unique(a * self.size + b, return_inverse=True)
        if new := [pair for pair in pairs.tolist() if pair not in self.fitting]:
            keys = np.array(new, dtype=np.int64)
            self.fitting.update(zip(new, self.compatible(keys // self.size, keys % self.size).tolist()))
        return np.array([self.fitting[pair] for pair in pairs.tolist()], dtype=bool)[place]

    @property
    def names(self) -> dict[int, str]:
        """The spelling of each token."""
        if "_names" not in self.__dict__:
            self._names = {token: name for name, token in self.ids.items()}
        return self._names


class TextEncoder:
    """Encodes and decodes whole texts with a tokenizer file of byte-level BPE with word ends."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        rules = json.loads(definition)
        library = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        split = next(r for r in rules["pre_tokenizer"]["pretokenizers"] if r["type"] == "Split")
        self.word = re.compile(split["pattern"]["Regex"].replace(r"\p{L}", LETTERS).replace(r"\p{N}", NUMBERS))
        self.table = MergeTable(rules["model"])
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in rules.get("added_tokens", [])}
        names = sorted(self.special, key=len, reverse=True)
        self.marks = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        self.names = self.table.names | {int.from_bytes(i, "little"): name for name, i in self.special.items()}
        self.known: dict[str, bytes] = dict(self.special)

    def split(self, text: str) -> list[str]:
        """The words of a text as the tokenizer splits it, normalised; special tokens stand as they are."""
        if self.marks and "<" in text and self.marks.search(text):
            parts = self.marks.split(text)
            return [w for p in parts for w in ([p] if p in self.special else self.split(p))]
        if PLAIN.fullmatch(text):
            return self.word.findall(unicodedata.normalize("NFC", text).lower())
        text = self.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        split = [self.split(text) for text in texts]
        words = set().union(*split)
        new = list(words - self.known.keys())
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = dict(self.special), list(words - self.special.keys())
            self.table.fitting.clear()
            self.table.lengths.clear()
        spelled = [w if w.isascii() and w.isprintable() else "".join([BYTE_NAMES[b] for b in w.encode()]) for w in new]
        self.known.update(zip(new, self.table.encode_words(spelled)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' names with a blank between them, as for a tokenizer without a decoder."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(documents: DataFrame, tokenizer_file: str, carry=None) -> DataFrame:
    """Each document with ``token_ids`` (binary, 4 bytes a token) and ``decoded`` text.

    ``tokenizer_file`` is a BPE tokenizer file in the JSON format of the
    tokenizers library, without a decoder. Ids equal that library's with no
    special tokens added; special tokens written in a text keep their ids. A
    null or blank text gives no tokens and an empty decoded text. Repeated
    rows are encoded each on its own. ``carry`` as for :func:`rows.annotate`.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())  # a fixed file of a few MB

    def start():
        encoder = TextEncoder(definition.value)

        def compute(texts):
            ids = encoder.encode([(t or b"").decode() for t in texts])
            return ids, [encoder.decode(i) for i in ids]

        return compute

    return annotate(documents, start, "token_ids binary, decoded string", carry)


def encoded_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Number of tokens and checksums of the token ids and the decoded text of every document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    encoded = encode_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                               carry=["doc_id"])
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
