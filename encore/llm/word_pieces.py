"""Word-piece ids from a ``tokenizers`` JSON file by merging whole arrays of words at once.

All new words of a batch lie in one ragged array of symbols. In each step every word applies its own
lowest-ranked pair, at all places where it occurs, until no word has a pair left. Words repeat, so
results are remembered, and a batch looks up each distinct word once.
"""

from __future__ import annotations

import json
import unicodedata
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from encore.llm.words import Remembered, only

NO_RANK = np.iinfo(np.int64).max
#: Characters of the texts to pass at once: the more, the fewer strings are looked up again.
GROUP_CHARS = 6_000_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    return [letters[b] for b in range(256)]


class WordPieces:
    """Vocabulary, merges and splitting rule of a BPE file with word ends, NFC and lower-casing."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.size = 1 + max([*vocab.values(), *[t["id"] for t in spec["added_tokens"]]])
        letters = byte_letters()
        self.inner = np.array([vocab[x] for x in letters], np.int64)
        self.last = np.array([vocab[x + end] for x in letters], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int64), made
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.special_split = regex.compile("(" + "|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) + ")")
        # In upper case, which no other string has once its text is in lower case.
        self.special = {t["content"].upper(): t["id"].to_bytes(4, "little") for t in spec["added_tokens"]}
        self.chunks = Remembered(self.encode_chunks, 500_000)
        # Ranks of pairs of single bytes, which are most of all pairs.
        self.letters = 1 + max(*self.inner, *self.last)
        left, right = np.divmod(np.arange(self.letters ** 2), self.letters)
        self.first_ranks = self.rank_of(left, right)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def merge(self, words: list[str]) -> tuple[bytes, np.ndarray]:
        """The ids of all words, as little-endian 32-bit numbers, and the bytes at which each word's start and the last end."""
        coded = [w.encode() for w in words]
        length = np.fromiter(map(len, coded), np.int64, len(coded))
        symbols = self.inner[np.frombuffer(b"".join(coded), np.uint8)]
        symbols[np.cumsum(length) - 1] = self.last[[w[-1] for w in coded]]
        word = np.repeat(np.arange(len(words)), length)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.append(self.first_ranks[symbols[:-1] * self.letters + symbols[1:]], NO_RANK)
        rank[np.cumsum(length) - 1] = NO_RANK
        while len(symbols):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            over = lowest == NO_RANK
            done.append((word[over], symbols[over]))
            take = (rank == lowest) & ~over
            # In a run such as "aaa" the pairs overlap: from its start, every other one counts.
            again = take & np.append(False, take[:-1])
            if again.any():
                start = np.flatnonzero(take & ~again)
                place = np.flatnonzero(take)
                since = place - start[np.searchsorted(start, place, "right") - 1]
                take[place[since % 2 == 1]] = False
            symbols[take] = self.made[rank[take]]
            keep = ~over
            keep[1:] &= ~take[:-1]
            symbols, word, rank, made = symbols[keep], word[keep], rank[keep], take[keep]
            # Only pairs with a new symbol have a new rank.
            new = np.flatnonzero(made | np.append(made[1:], False))
            new, alone = new[new + 1 < len(word)], new[new + 1 == len(word)]
            rank[new] = np.where(word[new] == word[new + 1], self.rank_of(symbols[new], symbols[new + 1]), NO_RANK)
            rank[alone] = NO_RANK
        owner, ids = (np.concatenate(x) for x in zip(*done))
        flat = ids[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        return flat, np.append(0, 4 * np.cumsum(np.bincount(owner, minlength=len(words))))

    def prepared(self, text: str | None) -> str:
        """The text in composed form and lower case, lines joined, special strings apart and in upper case."""
        if not text:
            return ""
        if "<|" in text:
            parts = self.special_split.split(text)
            return " ".join(x.upper() if i % 2 else self.lowered(x) for i, x in enumerate(parts))
        return self.lowered(text)

    @staticmethod
    def lowered(text: str) -> str:
        """The text in composed form and lower case, lines joined."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        # Letter by letter where a word's place would decide the form of a final sigma.
        low = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        return low.replace("\n", " ")

    def encode_chunks(self, new: list[str]) -> list[bytes]:
        """The ids of each string between spaces."""
        words, until = [], [0]
        for chunk in new:
            if chunk.isalpha():
                words.append(chunk)
            elif chunk[:-1].isalpha() and chunk[-1] in ".,;:!?":
                words += chunk[:-1], chunk[-1]
            elif chunk not in self.special:
                words += self.split.findall(chunk)
            until.append(len(words))
        ids, borders = self.merge(words) if words else (b"", np.zeros(1, np.int64))
        ends = borders[until].tolist()
        return [ids[a:b] if a < b else self.special.get(x, b"") for x, a, b in zip(new, ends, ends[1:])]

    def _looked_up(self, texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the distinct strings between spaces, their number, each string's place among these, and
        the first string of each text, with the end of the last."""
        cut = pc.split_pattern(pa.array([*map(self.prepared, texts)], pa.string()), " ")
        coded = cut.flatten().dictionary_encode()
        ids = self.chunks.values_of([coded.dictionary.to_numpy(zero_copy_only=False).tolist()])[0]
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        return ids, size, coded.indices.to_numpy(), cut.offsets.to_numpy()

    def count_all(self, texts: list[str | None]) -> np.ndarray:
        """The number of ids of each text."""
        _, size, place, borders = self._looked_up(texts)
        return np.diff(np.append(0, np.cumsum(size[place]))[borders])

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        ids, size, place, borders = self._looked_up(texts)
        flat = np.frombuffer(b"".join(ids), "<u4")
        length = size[place]
        until = np.append(0, np.cumsum(length))
        # Each string's ids are copied from where they lie among those of the distinct ones.
        shift = (np.cumsum(size) - size)[place] - until[:-1]
        out = flat[np.arange(until[-1]) + np.repeat(shift, length)]
        return [out[a:b] for a, b in pairwise(until[borders].tolist())]


def word_pieces(path: str) -> WordPieces:
    """The vocabulary at a path, loaded once in each Python process."""
    return only(WordPieces, path)
