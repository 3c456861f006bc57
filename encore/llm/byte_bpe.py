"""Byte-level BPE encoding and decoding with the ranks of a ``.tiktoken`` file.

A sequence of tokens is the one that merging would give exactly if each two neighbours are. So a word
is encoded from left to right with the longest token that fits its predecessor, stepping back where
none does; what fits is remembered per pair, and no position is tried twice.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.words import Remembered, in_groups, only

#: How texts are cut into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PAIR_LIMIT = 1_000_000


class ByteCodec:
    """Encoder and decoder for one rank file."""

    def __init__(self, path: str, split: str = SPLIT):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.token = {rank: token for token, rank in self.ranks.items()}
        self.decimal = {rank: str(rank) for rank in self.token}
        self.split = regex.compile(split)
        # The automaton works on strings: Latin-1 has one character for each byte.
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words = Remembered(lambda new: [self.encode_word(w.encode("utf-8", "surrogatepass")) for w in new])
        self.spaced = Remembered(lambda new: self._join(self.split.findall(" " + x) for x in new))

    def merge(self, word: bytes) -> list[bytes]:
        """Merge the lowest-ranked pair, the first if there are several, until there is none."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' bytes together gives these two tokens."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= PAIR_LIMIT:
                self.pairs.clear()
            a, b = self.token[left], self.token[right]
            known = self.pairs[left, right] = self.merge(a + b) == [a, b]
        return known

    def encode_word(self, word: bytes) -> bytes:
        """The ids of a word, as little-endian 32-bit numbers."""
        if word in self.ranks:
            return self.ranks[word].to_bytes(4, "little")
        # Tokens by where they start, the longest last: the automaton reports them by where they end.
        options: dict[int, list[int]] = {}
        for last, (rank, size) in self.automaton.iter(word.decode("latin-1")):
            options.setdefault(last + 1 - size, []).append(rank)
        token, path, dead, at = self.token, [], set(), 0
        while at < len(word):
            choice = options[at]
            while choice:
                rank = choice.pop()
                end = at + len(token[rank])
                if end not in dead and (not path or self.fits(path[-1], rank)):
                    path.append(rank)
                    at = end
                    break
            else:
                dead.add(at)
                at -= len(token[path.pop()])
        return struct.pack(f"<{len(path)}I", *path)

    def _join(self, split) -> list[bytes]:
        return [*map(b"".join, self.words.values_of([*split]))]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. A cut before a single space never parts a word of the split pattern."""
        cut = [x.split(" ") if not SPACE_RUN.search(x) else BEFORE_WORD.split(x) for x in texts]
        first = self._join(self.split.findall(x[0]) for x in cut)
        rest = self.spaced.values_of([x[1:] for x in cut])
        return [a + b"".join(b) for a, b in zip(first, rest)]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.token.__getitem__, ids))


#: A space before more white space, and one before anything else.
SPACE_RUN = regex.compile(r" \s")
BEFORE_WORD = regex.compile(r" (?=\S)")


def byte_codec(path: str) -> ByteCodec:
    """The codec for a path, loaded once in each Python process."""
    return only(ByteCodec, path)


def encode_texts(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every text (doc_id, ids), one row per input row; none for null and empty texts."""
    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            coded = [x for group in in_groups(batch) for x in byte_codec(ranks).encode_all(group)]
            yield pd.Series([np.frombuffer(x, "<i4") for x in coded])

    return docs.select(F.col(doc_id).alias("doc_id"), ids(F.coalesce(F.col(text), F.lit(""))).alias("ids"))


def decode_texts(encoded: DataFrame, ranks: str) -> DataFrame:
    """The bytes of every row of ids (doc_id, bytes)."""
    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([byte_codec(ranks).decode(x.tolist()) for x in batch], dtype=object)

    return encoded.select("doc_id", decoded("ids").alias("bytes"))


def round_trip_report(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count and digests of the ids and of what they decode to, for every text.

    Null texts count as empty; repeated rows get a row each; other columns are ignored.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = byte_codec(ranks)
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            rows = []
            for group in in_groups(batch):
                for coded in codec.encode_all(group):
                    ids = np.frombuffer(coded, "<u4").tolist()
                    listed = ",".join(map(codec.decimal.__getitem__, ids)).encode()
                    rows.append((len(ids), sha(listed), sha(codec.decode(ids))))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), digests(F.coalesce(F.col(text), F.lit(""))).alias("x"))
    return rows.select("doc_id", "x.*")
