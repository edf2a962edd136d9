"""Byte-pair encoding by looking up which tokens may follow each other, and decoding.

The merges of a vocabulary produce only certain token sequences.  Whether one
token may follow another is found by undoing their merges, latest first, down to
the bytes: no earlier merge may join the parts that meet.  The answer is kept in
a table of arcs.  The whole table is never built, since it would have an entry
for nearly every pair of tokens.

A word is encoded by reading it from the start with the longest token that
may follow, stepping back where a reading ends early.  Only one reading
of a word is accepted, so the result is that of the merges.  Decoding joins
the byte labels of the arcs.
"""

from __future__ import annotations

import json
import re
from array import array

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Contractions, words, numbers, other signs with one leading space each, and white space.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space between two characters that are not white space; a word always begins there.
_LONE_SPACE = re.compile(r" (?<=\S )(?=\S)")
# Entries of a worker's tables of words and arcs before they are begun anew.
_TABLE_ENTRIES = 300_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves, other bytes for the
    characters from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenAutomaton:
    """A vocabulary: which tokens may follow each other, and the bytes they stand for."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]) -> None:
        letters = _byte_letters()
        self.ids = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if set(token) <= letters.keys()}
        self.labels = {i: token for token, i in self.ids.items()} | {i: token.encode() for token, i in special.items()}
        self.special = special
        longest_first = sorted(map(re.escape, special), key=len, reverse=True)
        self.names = re.compile(f"({'|'.join(longest_first)})") if special else None
        self.reach: dict[bytes, int] = {}  # longest token by its first three bytes
        for token in self.ids:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 0))
        self.rank = dict.fromkeys(self.labels, -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            self._add_gadget(rank, vocabulary[left], vocabulary[right], vocabulary[left + right])
        self._reset()

    def _add_gadget(self, rank: int, left: int, right: int, token: int) -> None:
        if token in self.parts:
            raise ValueError(f"two merges make the token {self.labels[token]!r}")
        self.parts[token] = left, right
        self.rank[token] = rank
        self.merged[left, right] = rank

    def _reset(self) -> None:
        self.arcs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"arcs": {}, "words": {}, "spaced": {}}

    @classmethod
    def from_json(cls, path: str) -> TokenAutomaton:
        """Read a byte-level vocabulary file in the JSON form of the tokenizers library."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        if model["type"] != "BPE" or content["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} holds no byte-level BPE vocabulary")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        return cls(model["vocab"], merges, {t["content"]: t["id"] for t in content["added_tokens"]})

    def follows(self, state: int, token: int) -> bool:
        """Whether the automaton has an arc for ``token`` in the state after token ``state``."""
        known = self.arcs.get((state, token))
        if known is None:
            if len(self.arcs) >= _TABLE_ENTRIES:
                self.arcs.clear()
            known = self.arcs[state, token] = self._arc(state, token)
        return known

    def _arc(self, state: int, token: int) -> bool:
        before = len(self.merged)
        while True:
            if self.merged.get((state, token), before) < before:
                return False
            if self.rank[state] > self.rank[token]:
                before = self.rank[state]
                state = self.parts[state][1]
            elif self.rank[token] >= 0:
                before = self.rank[token] + 1
                token = self.parts[token][0]
            else:
                return True

    def _furthest(self, word: bytes, start: int) -> int:
        """Where the longest token that may begin at ``start`` would end."""
        return min(len(word), start + self.reach.get(word[start : start + 3], 2))

    def _read(self, word: bytes) -> list[int]:
        """The accepted token sequence of one word."""
        whole = self.ids.get(word)
        if whole is not None:
            return [whole]
        path: list[int] = []
        ends = [0]
        end = self._furthest(word, 0)
        while ends[-1] < len(word):
            start = ends[-1]
            while end > start:
                token = self.ids.get(word[start:end])
                if token is not None and (not path or self.follows(path[-1], token)):
                    break
                end -= 1
            if end > start:
                path.append(token)
                ends.append(end)
                end = self._furthest(word, end)
            else:
                path.pop()
                end = ends.pop() - 1
        return path

    def _pack(self, text: str) -> bytes:
        packed = []
        for word in _WORDS.findall(text):
            ids = self.words.get(word)
            if ids is None:
                if len(self.words) >= _TABLE_ENTRIES:
                    self.words.clear()
                ids = self.words[word] = array("I", self._read(word.encode())).tobytes()
            packed.append(ids)
        return b"".join(packed)

    def _encode_plain(self, text: str) -> bytes:
        """Encode text without special tokens.

        The stretches between lone spaces are encoded on their own and
        remembered.  Runs of white space stay whole inside a stretch, since
        their last character may belong to the next word.
        """
        first, *rest = _LONE_SPACE.split(text)
        packed = [self._pack(first)]
        spaced = self.spaced
        for stretch in rest:
            ids = spaced.get(stretch)
            if ids is None:
                if len(spaced) >= _TABLE_ENTRIES:
                    spaced.clear()
                ids = self._pack(" " + stretch)
                if len(stretch) < 64:
                    spaced[stretch] = ids
            packed.append(ids)
        return b"".join(packed)

    def encode(self, text: str) -> bytes:
        """Token ids of a text, packed as little-endian unsigned 32-bit numbers."""
        if self.names is None:
            return self._encode_plain(text)
        parts = self.names.split(text)
        parts[::2] = map(self._encode_plain, parts[::2])
        parts[1::2] = (self.special[name].to_bytes(4, "little") for name in parts[1::2])
        return b"".join(parts)

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; bytes that are no UTF-8 become U+FFFD."""
        ids = array("I", packed)
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


class Tokenizer:
    """Column functions that encode and decode with one vocabulary, which is sent to the tasks once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._automaton = spark.sparkContext.broadcast(TokenAutomaton.from_json(path))

    def encode(self, text: Column) -> Column:
        """Packed token ids (binary, four bytes a token) of a text; null counts as empty."""
        automaton = self._automaton

        @F.arrow_udf("binary")
        def encoded(texts: pa.Array) -> pa.Array:
            return pa.array((automaton.value.encode(t.as_py() or "") for t in texts), pa.binary())

        return encoded.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The text of packed token ids; null stays null."""
        automaton = self._automaton

        @F.arrow_udf("string")
        def decoded(packed: pa.Array) -> pa.Array:
            return pa.array((None if not p.is_valid else automaton.value.decode(p.as_py()) for p in packed), pa.string())

        return decoded.asNondeterministic()(ids)

    def round_trip(self, text: Column) -> Column:
        """Packed ``ids`` of a text and the ``text`` they decode to, by one worker that holds the tables once."""
        automaton = self._automaton

        @F.arrow_udf("struct<ids: binary, text: string>")
        def both_ways(texts: pa.Array) -> pa.Array:
            ids = pa.array((automaton.value.encode(t.as_py() or "") for t in texts), pa.binary())
            decoded = pa.array((automaton.value.decode(i.as_py()) for i in ids), pa.string())
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "text"])

        return both_ways.asNondeterministic()(text)
