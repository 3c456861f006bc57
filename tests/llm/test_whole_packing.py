"""Packing whole documents: the rules of a packing, ids against the tokenizers library, and few sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from encore.llm.whole_packing import pack_whole, plan

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_sequences(pieces, window):
    """Sequences have no gap, no overlap and at most ``window`` tokens."""
    inside = defaultdict(list)
    for p in pieces:
        inside[p["sequence_id"]].append((p["offset"], p["length"]))
    for parts in inside.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= window
    return len(inside)


def test_pieces_hold_the_librarys_ids(docs):
    texts = ["Hello, world!  It's 12 o'clock.", "", None, "two\n\n  lines \t", "é Ω 漢字 🙂 <|endoftext|> x", "word " * 300, "a" * 500, " " * 99]
    texts += [f"text {i} " + "of words " * (i % 23) for i in range(300)]
    library = Tokenizer.from_file(VOCABULARY)
    want = {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    pieces = pack_whole(docs(texts).repartition(4), VOCABULARY, window=64).collect()
    by_doc = defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
    assert set(by_doc) == set(want)
    for i, own in by_doc.items():
        own.sort(key=lambda p: p["piece"])
        rest = len(want[i]) % 64
        assert [p["piece"] for p in own] == [*range(len(own))]
        assert [p["length"] for p in own] == [rest] * (rest > 0) + [64] * (len(want[i]) // 64)
        at = 0
        for p in own:
            assert p["start"] == at
            ids = np.array(want[i][at:at + p["length"]], "<u4")
            assert p["ids_crc32"] == zlib.crc32(ids.tobytes())
            at += p["length"]
    sequences = check_sequences(pieces, 64)
    tokens = sum(map(len, want.values()))
    assert sequences <= 1.03 * tokens / 64


def test_repeated_rows_and_no_rows(docs):
    same = docs(["one text"]).union(docs(["one text"])).union(docs(["one text"]))
    assert pack_whole(same, VOCABULARY).count() == 3
    assert pack_whole(docs([]), VOCABULARY).count() == 0


def test_plan_comes_close_to_the_least_number_of_sequences():
    draw = np.random.default_rng(3)
    lengths = np.minimum(draw.lognormal(5.5, 0.9, 20_000).astype(int) + 1, 1023)
    counts = np.bincount(lengths, minlength=1025)
    places = plan(counts)
    length = np.repeat(np.arange(len(counts)), counts)
    sequence, offset = places.of(length, np.concatenate([np.arange(n) for n in counts]))
    used = check_sequences([{"sequence_id": s, "offset": o, "length": n} for s, o, n in zip(sequence, offset, length)], 1024)
    assert used <= -(-lengths.sum() // 1024) + 2


def test_long_pieces_without_partners_stay_alone():
    counts = np.zeros(101, np.int64)
    counts[[60, 70, 30]] = 5, 5, 2
    places = plan(counts)
    sequence, _ = places.of(np.repeat([60, 70, 30], [5, 5, 2]), np.array([*range(5), *range(5), 0, 1]))
    assert len(set(sequence.tolist())) == 10
