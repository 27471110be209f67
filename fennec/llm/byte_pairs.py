"""Byte-pair encoding and decoding: speculate, verify, and merge only what fails.

A word is first cut greedily into its longest known tokens. That guess is the
encoding exactly when no merge would join two neighbouring tokens before their
own parts are complete, which depends on each adjacent pair alone. All new pairs
of a batch are checked together in NumPy; only the words with a failing pair are
merged step by step. Encodings of words are remembered up to a fixed count.

The tokenizer file is the JSON form of a byte-level BPE model. Its special
tokens are recognised inside texts; null texts count as empty.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from fennec.llm.words import SMALL_SLICE, free_name, slices


def word_pattern(letter: str, number: str, space: str) -> str:
    """How byte-level BPE cuts text into words, for given character classes."""
    return (f"[ ]?[{letter}]++|[ ]?[{number}]++|'(?:[stmd]|re|ve|ll)|[ ]?[^{space}{letter}{number}]++"
            f"|[{space}]+(?![^{space}])|[{space}]+")


def _latin(kind: str) -> str:
    """The Latin-1 characters whose Unicode category begins with ``kind``."""
    return "".join(re.escape(chr(i)) for i in range(256) if unicodedata.category(chr(i)).startswith(kind))


_ANY_WORDS = regex.compile(word_pattern(r"\p{L}", r"\p{N}", r"\s"))
#: The same for Latin-1 texts, with the faster matcher of the standard library.
_LATIN_WORDS = re.compile(word_pattern(_latin("L"), _latin("N"), r"\t-\r \x85\xa0"))
REMEMBERED_WORDS = 150_000
_NEVER = np.int64(1 << 40)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, as character to byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_table(model: dict) -> list[bytes]:
    """The bytes of every token id of a tokenizer file."""
    letters = byte_letters()
    tokens = {i: bytes(letters[c] for c in token) for token, i in model["model"]["vocab"].items()}
    tokens |= {t["id"]: t["content"].encode() for t in model["added_tokens"]}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def decode_ids(ids: bytes, table: list[bytes]) -> str:
    """Text of encoded ids; bytes that are not valid UTF-8 become replacement characters."""
    return b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


class BytePairCodec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        letters = byte_letters()
        vocabulary = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.token_bytes = token_table(model)
        self.size = size = len(self.token_bytes)
        self.single = np.array([vocabulary[bytes([b])] for b in range(256)], np.int64)
        # A token's parts are those of its earliest merge.
        self.left, self.right = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        self.made = np.full(size, -1, np.int64)
        ranks: dict[int, int] = {}
        joined = []
        for rank, merge in enumerate(model["model"]["merges"]):
            a, b = (bytes(letters[c] for c in part)
                    for part in (merge.split(" ") if isinstance(merge, str) else merge))
            left, right, token = vocabulary[a], vocabulary[b], vocabulary[a + b]
            joined.append(token)
            ranks.setdefault(left * size + right, rank)
            if self.made[token] < 0:
                self.made[token], self.left[token], self.right[token] = rank, left, right
        self._joined = np.array(joined, np.int64)
        self._merge_keys = np.array(sorted(ranks), np.int64)
        self._merge_ranks = np.array([ranks[k] for k in self._merge_keys.tolist()], np.int64)
        # Only tokens that merging their own bytes gives back may be proposed.
        exact = self._merge([*vocabulary])
        self.proposed = {token: i for (token, i), ids in zip(vocabulary.items(), exact) if ids.tolist() == [i]}
        # The longest token that begins with given three bytes.
        self.reach: dict[bytes, int] = {}
        for token in self.proposed:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 0))
        self._words: dict[str, bytes] = {}
        self._pairs: dict[int, bool] = {}
        self._specials = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of tokens, ``_NEVER`` where there is none."""
        keys = left * self.size + right
        slot = np.minimum(np.searchsorted(self._merge_keys, keys), len(self._merge_keys) - 1)
        return np.where(self._merge_keys[slot] == keys, self._merge_ranks[slot], _NEVER)

    def _merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Exact encodings: in every word apply the earliest merge, leftmost first, until none is left."""
        done: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids = self.single[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        ranks = np.full(len(ids), _NEVER)  # of each token with the next one of its word
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inner] = self._ranks(ids[inner], ids[inner + 1])
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            least = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(starts, append=len(ids))
            for k in np.flatnonzero(least == _NEVER).tolist():
                done[owner[starts[k]]] = ids[starts[k]:starts[k] + sizes[k]]
            live = np.repeat(least < _NEVER, sizes)
            chosen = (ranks == np.repeat(least, sizes))[live]
            ids, owner, ranks = ids[live], owner[live], ranks[live]
            # Of overlapping equal pairs every other one is merged, from the left.
            at = np.flatnonzero(chosen)
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            ids[at] = self._joined[ranks[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            changed = np.zeros(len(ids), bool)
            changed[at] = True
            changed[at[at > 0] - 1] = True
            ids, owner, ranks, changed = ids[keep], owner[keep], ranks[keep], np.flatnonzero(changed[keep])
            ranks[changed] = _NEVER
            changed = changed[changed + 1 < len(ids)]
            changed = changed[owner[changed] == owner[changed + 1]]
            ranks[changed] = self._ranks(ids[changed], ids[changed + 1])
        return done

    def _propose(self, word: bytes) -> list[int]:
        known, reach, ids, i = self.proposed, self.reach, [], 0
        while i < len(word):
            j = i + reach.get(word[i:i + 3], 2)
            while (token := known.get(word[i:j])) is None:
                j -= 1
            ids.append(token)
            i = j
        return ids

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For pairs of tokens, whether both stay whole when they stand side by side.

        A merge across the boundary joins a token on the right edge of ``left`` with
        one on the left edge of ``right``. It happens if its rank comes before the
        merges that use these two up inside their own tokens; of equal ranks, the
        pair further left is merged first.
        """
        good = np.ones(len(left), bool)
        edge, used = left.copy(), np.full(len(left), _NEVER)
        while (live := np.flatnonzero(good & (edge >= 0))).size:
            other, other_used = right[live].copy(), np.full(len(live), _NEVER)
            while (at := np.flatnonzero(other >= 0)).size:
                rank = self._ranks(edge[live[at]], other[at])
                good[live[at[(rank < used[live[at]]) & (rank <= other_used[at]) & (rank < _NEVER)]]] = False
                other_used[at] = self.made[other[at]]
                other[at] = self.left[other[at]]
            used[live] = self.made[edge[live]]
            edge[live] = self.right[edge[live]]
        return good

    def learn(self, words: set[str]) -> None:
        """Encode words that are not remembered yet."""
        new = [w for w in words if w not in self._words]
        raw = [w.encode() for w in new]
        guesses = [self._propose(w) for w in raw]
        counts = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter((t for ids in guesses for t in ids), np.int64, int(counts.sum()))
        owner = np.repeat(np.arange(len(new)), counts)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, where = np.unique(flat[inner] * self.size + flat[inner + 1], return_inverse=True)
        good = np.array([self._pairs.get(p, 2) for p in pairs.tolist()], np.int8)
        unknown = np.flatnonzero(good == 2)
        good[unknown] = self._compatible(pairs[unknown] // self.size, pairs[unknown] % self.size)
        if len(self._pairs) > REMEMBERED_WORDS:
            self._pairs.clear()
        self._pairs.update(zip(pairs[unknown].tolist(), (good[unknown] == 1).tolist()))
        stored, ends = flat.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
        self._words.update(zip(new, (stored[a:b] for a, b in zip([0, *ends], ends))))
        failing = np.unique(owner[inner[good[where] == 0]]).tolist()
        for i, ids in zip(failing, self._merge([raw[i] for i in failing])):
            self._words[new[i]] = ids.astype("<u4").tobytes()

    def _cut(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return _ANY_WORDS.findall(text)
        return _LATIN_WORDS.findall(text)

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        pieces = []
        for text in texts:
            if self._specials and self._specials.search(text):
                parts = self._specials.split(text)
                pieces.append([w for k, part in enumerate(parts)
                               for w in ([(part,)] if k % 2 else self._cut(part))])
            else:
                pieces.append(self._cut(text))
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
        words = set().union(*pieces)
        marks = {w for w in words if isinstance(w, tuple)}
        self.learn(words - marks)
        known = self._words
        for mark in marks:
            known[mark] = np.array([self.special[mark[0]]], "<u4").tobytes()
        return [b"".join([known[w] for w in own]) for own in pieces]

    def decode(self, ids: bytes) -> str:
        return decode_ids(ids, self.token_bytes)


@lru_cache(maxsize=2)
def codec(definition: str) -> BytePairCodec:
    """The codec of a tokenizer file's content, built once for each task."""
    return BytePairCodec(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_path: str, column: str | None = None, decoded: bool = False) -> DataFrame:
    """``docs`` with the token ids of each text as binary (little-endian unsigned 32-bit integers).

    They go to ``column``, by default ``token_ids``, with underscores in front if ``docs`` has such a column.
    With ``decoded`` the text becomes what its token ids decode to, in the same pass.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    column = column or free_name(docs, "token_ids")
    out = docs.withColumn(column, docs["text"].cast("binary"))

    def run(batches):
        own = codec(shipped.value)
        for batch in slices(batches, limit=SMALL_SLICE):
            ids = own.encode_batch([text or "" for text in batch.column("text").to_pylist()])
            new = {column: pa.array(ids, pa.binary())}
            if decoded:
                new["text"] = pa.array([own.decode(x) for x in ids], pa.string())
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays(
                [new[name] if name in new else batch.column(name) for name in names], names)
        codec.cache_clear()  # Python workers outlive a task and go on to others
    return out.mapInArrow(run, out.schema)


def decode(encoded: DataFrame, tokenizer_path: str, column: str = "token_ids") -> DataFrame:
    """``encoded`` with ``text`` replaced by what the token ids decode to; null ids give an empty text."""
    shipped = encoded.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    names = [*(c for c in encoded.columns if c != "text"), "text"]
    schema = encoded.withColumn("text", encoded[column].cast("string")).select(*names).schema

    def run(batches):
        table = token_table(json.loads(shipped.value))
        for batch in slices(batches, column, SMALL_SLICE):
            texts = [decode_ids(ids or b"", table) for ids in batch.column(column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:-1]), pa.array(texts, pa.string())],
                                             names)
    return encoded.select(*names[:-1]).mapInArrow(run, schema)


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per document: token count, and SHA-256 of the ids and of the decoded text."""
    shipped = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def run(batches):
        own = codec(shipped.value)
        for batch in slices(batches, limit=SMALL_SLICE):
            ids = own.encode_batch([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                 pa.array([hashlib.sha256(own.decode(x).encode()).hexdigest() for x in ids], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        codec.cache_clear()  # Python workers outlive a task and go on to others
    return docs.select("doc_id", "text").mapInArrow(run, schema)
