"""Toxic texts by a support vector machine on a gapped-subsequence string kernel.

The kernel compares two words by the three-letter subsequences they share, gaps weighing less, so an
insult stays close to itself with letters inserted, doubled or replaced. Nyström landmarks, words that
mark toxic training texts, make the kernel a short vector; a text has, for each landmark, the
similarity of its closest word. Scoring needs the text alone.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import saved
from encore.llm.words import Remembered, chunks, in_groups, only

#: Digits and signs that stand for letters.
LOOKALIKES = str.maketrans("013457@$", "oieastas")
#: Single letters in a row, as in "i d i o t".
SPELLED = re.compile(r"(?<!\w)\w(?:[\s.*_-]{1,3}\w(?!\w)){3,}")
NOT_LETTERS = re.compile(r"[^\w\n]+|_")
#: Letters read at once, and the most that a landmark may have.
WIDTH, LONGEST = 24, 18
#: Bits of a letter's own code, which hold every letter there is.
BITS = 20
#: Places of the second and third letter after the first, and the weight of each gap.
GAPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
DECAY = 0.7
WEIGHTS = np.array([DECAY ** (last - 2) for _, last in GAPS])


@dataclass(frozen=True)
class Fit:
    """Bounds of the training: texts per class in the sample, landmarks and the similarity below which they
    count as distinct, and the similarity from which a word counts."""

    texts_per_class: int = 2000
    landmarks: int = 48
    distinct: float = 0.7
    floor: float = 0.45
    penalty: float = 1e-3
    steps: int = 600


@dataclass(frozen=True)
class Model:
    """Landmark words with the weight of each, and the offset; ``floor`` as in the fit."""

    landmarks: tuple[str, ...]
    weights: tuple[float, ...] = field(default=())
    offset: float = 0.0
    floor: float = 0.45


def plain(words: list[str]) -> list[str]:
    """Words in lower-case letters without accents, lookalikes replaced; one for each given word."""
    text = unicodedata.normalize("NFKD", "\n".join(words).lower()).translate(LOOKALIKES)
    return NOT_LETTERS.sub("", text).split("\n")


def subsequences(words: list[str]) -> np.ndarray:
    """Codes of each word's gapped three-letter subsequences, by gap and place; 0 where there is none."""
    width = min(WIDTH, max(map(len, words), default=0)) or 1
    letters = np.array([w[:width] for w in words], dtype=f"U{width}").view(np.uint32).reshape(len(words), width)
    padded = np.pad(letters.astype(np.int64), ((0, 0), (0, 4)))
    at = lambda gap: padded[:, gap:gap + width]
    codes = [np.where(at(c) > 0, (at(0) << 2 * BITS) | (at(b) << BITS) | at(c), 0) for b, c in GAPS]
    return np.stack(codes, axis=1)


def norms(codes: np.ndarray) -> np.ndarray:
    """The kernel of each word with itself, square-rooted: equal subsequences add up before squaring."""
    flat = codes.reshape(len(codes), -1)
    gap = np.repeat(np.arange(len(GAPS)), codes.shape[2])
    ordered = np.sort(flat * len(GAPS) + gap, axis=1)
    code, weight = ordered // len(GAPS), np.where(ordered < len(GAPS), 0.0, WEIGHTS[ordered % len(GAPS)])
    start = np.ones_like(code, bool)
    start[:, 1:] = code[:, 1:] != code[:, :-1]
    sums = np.add.reduceat(weight.ravel(), np.flatnonzero(start.ravel()))
    owner = np.nonzero(start)[0]
    return np.sqrt(np.bincount(owner, sums * sums, len(codes)))


SIEVE = 18


def sieve(codes: np.ndarray) -> np.ndarray:
    """A place for each subsequence in a small table that tells most of the unknown ones apart."""
    return (codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SIEVE)


class Similarity:
    """How far each word's similarity to each landmark exceeds the floor."""

    def __init__(self, landmarks: tuple[str, ...], floor: float):
        self.floor, self.size = floor, len(landmarks)
        # Neighbouring stretches of a long string share as many letters as the longest landmark has.
        self.step = WIDTH - max(map(len, landmarks), default=0) + 1
        codes = subsequences([*landmarks])
        # Row 0 stands for all subsequences that no landmark has.
        self.codes = np.union1d(codes, 0)
        self.table = np.zeros((len(self.codes), len(landmarks)))
        for i, (word, norm) in enumerate(zip(np.searchsorted(self.codes, codes), norms(codes))):
            for gap, weight in enumerate(WEIGHTS):
                np.add.at(self.table[:, i], word[gap], weight / max(norm, 1e-9))
        self.table[0] = 0
        self.most = self.table.max(1).astype(np.float32)
        self.maybe = np.zeros(1 << SIEVE, bool)
        self.maybe[sieve(self.codes[1:])] = True
        self.known = Remembered(self.closest)

    def rows(self, codes: np.ndarray) -> np.ndarray:
        """The table's row for each subsequence. Only those that pass the sieve are looked up."""
        found = np.zeros(codes.shape, np.int32)
        some = np.nonzero(self.maybe[sieve(codes)])
        wanted = codes[some]
        row = np.minimum(np.searchsorted(self.codes, wanted), len(self.codes) - 1)
        found[some] = np.where(self.codes[row] == wanted, row, 0)
        return found

    def vectors(self, words: list[str]) -> np.ndarray:
        codes = subsequences(words)
        rows = self.rows(codes)
        # No landmark shares more with a word than the best one for each subsequence, and a word's norm is
        # at least that of its subsequences taken as different: few words can pass the floor.
        shared = self.most[rows].sum(2) @ WEIGHTS
        least = np.sqrt((codes > 0).sum(2) @ WEIGHTS ** 2)
        near = np.flatnonzero(shared > self.floor * least)
        out = np.zeros((len(words), self.size))
        codes, rows = codes[near], rows[near]
        word, gap, place = np.nonzero(rows)
        if len(word):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            parts = self.table[rows[word, gap, place]] * WEIGHTS[gap][:, None]
            out[near[word[first]]] = np.add.reduceat(parts, first) / np.maximum(norms(codes[word[first]]), 1e-9)[:, None]
        return np.maximum(out - self.floor, 0)

    def closest(self, new: list[str]) -> list[bytes]:
        """The vector of each new string as 32-bit numbers; nothing for strings like no landmark."""
        pieces, owner = [], []
        for i, word in enumerate(plain(new)):
            # A very long string is read in overlapping stretches.
            cut = [word] if len(word) <= WIDTH else [word[k:k + WIDTH] for k in range(0, len(word) - WIDTH + self.step, self.step)]
            pieces += cut
            owner += [i] * len(cut)
        best = np.zeros((len(new), self.size))
        # Strings of like length go together, so that short ones take little room.
        order = sorted(range(len(pieces)), key=lambda i: len(pieces[i]))
        for k in range(0, len(pieces), 4000):
            group = order[k:k + 4000]
            vectors = self.vectors([pieces[i] for i in group])
            near = np.flatnonzero(vectors.any(1))
            np.maximum.at(best, [owner[group[i]] for i in near], vectors[near])
        out = [b""] * len(new)
        for i in np.flatnonzero(best.any(1)):
            out[i] = best[i].astype(np.float32).tobytes()
        return out

    def features(self, texts: list[str]) -> np.ndarray:
        """For each text and landmark, the similarity of the closest word."""
        split = [chunks(x) + ["".join(filter(str.isalnum, m)) for m in SPELLED.findall(x)] for x in texts]
        out = np.zeros((len(texts), self.size))
        for i, vectors in enumerate(self.known.values_of(split)):
            near = b"".join(set(vectors))
            if near:
                out[i] = np.frombuffer(near, np.float32).reshape(-1, self.size).max(0)
        return out


def similarity(landmarks: tuple[str, ...], floor: float) -> Similarity:
    """The landmarks' tables, built once in each Python process."""
    return only(Similarity, landmarks, floor)


def _features(texts: pd.Series, landmarks: tuple[str, ...], floor: float) -> Iterator[np.ndarray]:
    for group in in_groups(texts):
        yield similarity(landmarks, floor).features(group)


def choose_landmarks(sample: DataFrame, how: Fit) -> tuple[str, ...]:
    """The words whose presence tells most about the label, from the sample (text, toxic)."""
    @F.pandas_udf("array<string>")
    def letters(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({w for w in plain(chunks(x)) if 3 <= len(w) <= LONGEST}) for x in texts])

    n = {row[0]: row[1] for row in sample.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return ()
    rate = lambda label: F.sum(F.when(F.col("toxic") == label, 1).otherwise(0)) / n[label]
    counted = sample.select("toxic", F.explode(letters("text")).alias("word")).groupBy("word").agg(
        rate(1).alias("bad"), rate(0).alias("good"))
    top = counted.orderBy((F.col("bad") - 3 * F.col("good")).desc(), "word").limit(8 * how.landmarks).collect()
    words = [row["word"] for row in top]
    alike = Similarity(tuple(words), 0.0).vectors(words)
    chosen: list[int] = []
    for i in range(len(words)):
        # Forms of one word would take the place of others.
        if len(chosen) < how.landmarks and not (alike[i, chosen] > how.distinct).any():
            chosen.append(i)
    return tuple(words[i] for i in chosen)


def fit_machine(x: np.ndarray, y: np.ndarray, kernel: np.ndarray, how: Fit) -> tuple[np.ndarray, float]:
    """Weights on the landmark similarities, from a squared-hinge machine in the Nyström space."""
    values, vectors = np.linalg.eigh(kernel)
    root = vectors @ np.diag(np.where(values > 1e-6, values, np.inf) ** -0.5) @ vectors.T
    z = np.column_stack([x @ root, np.ones(len(x))])
    sign = np.where(y > 0, 1.0, -1.0)
    keep = np.append(np.full(x.shape[1], how.penalty), 0)
    step = 1 / (2 * np.linalg.norm(z, 2) ** 2 / len(z) + how.penalty)
    w = ahead = np.zeros(z.shape[1])
    for k in range(how.steps):
        slack = np.maximum(1 - sign * (z @ ahead), 0)
        new = ahead - step * (keep * ahead - 2 * z.T @ (sign * slack) / len(z))
        w, ahead = new, new + k / (k + 3) * (new - w)
    return root @ w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, how: Fit = Fit()) -> Model:
    """Fit the machine on a bounded sample of labelled texts, as many of each class.

    ``labels`` has doc_id and toxic (0 or 1; rows without one are left out). The sample takes the texts
    with the smallest hash, so a rerun gives the same model. With one class only, the model says 0.
    """
    marked = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("labelled"), "toxic")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    share = lambda label: marked.where(F.col("toxic") == label).orderBy(F.xxhash64("labelled"), "labelled").limit(how.texts_per_class)
    sample = texts.join(share(0).unionByName(share(1)), texts["doc_id"] == F.col("labelled")).select("toxic", "text")
    sample = saved(sample, "toxicity")
    landmarks = choose_landmarks(sample, how)
    if not landmarks:
        return Model((), (), -1.0, how.floor)

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.concatenate([*_features(batch["text"], landmarks, how.floor)])
            yield pd.DataFrame({"toxic": batch["toxic"].to_numpy(), "x": [*x]})

    rows = sample.mapInPandas(described, "toxic int, x array<double>").toPandas()
    x, y = np.stack(rows["x"]), rows["toxic"].to_numpy()
    own = Similarity(landmarks, 0.0)
    weights, offset = fit_machine(x, y, own.vectors([*landmarks]), how)
    return Model(landmarks, tuple(weights.tolist()), offset, how.floor)


def toxicity_scores(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A score from 0 to 1 for every text (doc_id, score), one row per input row; above 0.5 is toxic.

    Null texts count as empty and get the score of a text without any known word; repeated rows get the
    same score; other columns are ignored.
    """
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            if model.landmarks:
                x = [*_features(batch, model.landmarks, model.floor)]
                margin = np.concatenate(x) @ np.array(model.weights) + model.offset if x else np.zeros(0)
            else:
                margin = np.full(len(batch), model.offset)
            yield pd.Series(1 / (1 + np.exp(-np.clip(4 * margin, -50, 50))))

    return docs.select(F.col(doc_id).alias("doc_id"), scored(F.coalesce(F.col(text), F.lit(""))).alias("score"))


def held_out(doc_id: str) -> Column:
    """Whether a document is kept for testing: a fifth of all, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents by a model that never saw the held-out labels."""
    model = train(docs, labels.where(~held_out("doc_id")))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    model = train(docs, labels.where(~held_out("doc_id")))
    scores = toxicity_scores(docs.select(F.struct(*docs.columns).alias("doc_id"), "text"), model)
    return scores.where("score < 0.5").select("doc_id.*")
