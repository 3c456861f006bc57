"""How the words of each source differ from those of the other sources in its language.

Words are counted where the texts are read, so that only sums per source and word are shuffled. The comparison of
all sources of a language over all its words is cut along three dimensions into cells (block of sources, block of
sources, block of words). A task owns a cell: it gets both slices of word rates, computes what its words add to the
divergence of each pair, and these parts are summed along the words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import saved

#: Documents of a language that must hold a word for it to count.
LEAST_DOCUMENTS = 30
#: Added to each count, so that unseen words have a rate as well.
SMOOTHING = 5
#: Rates are whole numbers of this part.
UNIT = 1_000_000_000
#: Typical words of each source to report.
TYPICAL = 50
#: About so many sources and words lie in a block, which bounds a cell.
SOURCES, WORDS = 128, 1024
#: Counts that a task holds before it passes them on.
HELD = 400_000
#: By byte: letters in lower case (only A-Z change), all bytes of other alphabets as they are, a space for the rest.
LETTERS = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))

COUNTED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def words_of(text: str) -> list[bytes]:
    """The runs of ASCII letters and characters beyond ASCII, with A-Z in lower case."""
    return text.encode().translate(LETTERS).split()


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From lang, source and text: how often each word occurs and in how many texts. Every source has a row for
    the empty word, which no text contains."""
    words: defaultdict = defaultdict(Counter)
    texts: defaultdict = defaultdict(Counter)

    def passed_on() -> pa.RecordBatch:
        rows = [(*group, w.decode(), n, texts[group][w]) for group, found in words.items() for w, n in found.items()]
        words.clear()
        texts.clear()
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), COUNTED.types)], schema=COUNTED)

    held = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            found, own = words_of(text.as_py()), words[lang, source]
            held -= len(own)
            own.update(found)
            own[b""] += 0
            held += len(own)
            texts[lang, source].update(set(found))
            if held > HELD:
                yield passed_on()
                held = 0
    if words:
        yield passed_on()


def rate(n: str, total: str = "total") -> Column:
    """The smoothed share of a word that occurs ``n`` times, in whole units. Decimals keep the products exact."""
    part = f"cast({n} + {SMOOTHING} as decimal(20,0)) * cast({UNIT} as decimal(10,0))"
    return F.expr(f"1 + {part} div greatest(cast({total} + {SMOOTHING} * terms as decimal(20,0)), 1)")


def cell_divergence(key: tuple, cell: pa.Table) -> pa.Table:
    """What the words of a cell add to the divergence of its pairs of sources, each pair once.

    Rows without a term give a source's rate of unseen words (``p``) and, in one cell of each pair of blocks, how
    many words there are in all (``terms``): they count as unseen by both sources, and seen ones correct this.
    """
    lang, first, second = (x.as_py() for x in key[:3])
    sources, terms = (cell[c].combine_chunks().dictionary_encode() for c in ("source", "term"))
    names, who, which = sources.dictionary, sources.indices.to_numpy(), terms.indices.fill_null(-1).to_numpy()
    p, own = cell["p"].to_numpy(), which < 0
    unseen, block, every = (np.zeros(len(names), np.int64) for _ in range(3))
    for array, column in ((unseen, "p"), (block, "block"), (every, "terms")):
        array[who[own]] = cell[column].to_numpy()[own]
    rates = np.repeat(unseen[:, None], len(terms.dictionary), axis=1)
    rates[who[~own], which[~own]] = p[~own]
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    # In a block with itself, the smaller name comes first, so that all cells name a pair alike.
    order = names.to_numpy(zero_copy_only=False).argsort().argsort()
    a, b, value = [], [], []
    for i in left:
        others = right[order[right] > order[i]] if first == second else right
        both_unseen = np.abs(unseen[others] - unseen[i])
        a.append(np.full(len(others), i))
        b.append(others)
        value.append(np.abs(rates[others] - rates[i]).sum(axis=1) + both_unseen * (every[i] - rates.shape[1]))
    a, b, value = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b, value))
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "value": value})


def divergences(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_documents: int = LEAST_DOCUMENTS,
    typical: int = TYPICAL, sources_in_block: int = SOURCES, words_in_block: int = WORDS,
) -> DataFrame:
    """Each source's distance to the others of its language, and the words that are typical of it.

    A language keeps the words that at least ``least_documents`` of its documents hold. A source's rate of a kept
    word is its smoothed share of the source's kept words, in billionths. Rows of part ``pair`` name another source
    and sum the differences of all rates; rows of part ``term`` name a word that the source has and uses more than
    its language does, with the difference, for the ``typical`` largest. Returns lang, source, part, item, value and
    rank (largest value first, then by item).

    Null texts, languages and sources count as empty ones. Repeated rows count each. A source without kept words is
    compared like any other; where a language keeps none, distances are zero. Other columns are ignored; no rows
    give no rows.
    """
    read = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    by_task = read.mapInArrow(counted, "lang string, source string, term string, n long, docs long")
    counts = saved(by_task.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "word-counts")

    in_lang = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = saved(counts.select("lang", "source", "term", "n").join(
        in_lang.where(F.col("docs") >= least_documents).drop("docs"), ["lang", "term"]), "kept-words")
    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    everyone = counts.where("term = ''").select("lang", "source")
    sizes = everyone.groupBy("lang").agg(F.ceil(F.count("*") / sources_in_block).alias("blocks")).join(langs, "lang", "left")
    groups = saved(everyone.join(totals, ["lang", "source"], "left").join(sizes, "lang").na.fill(0).select(
        "*", F.pmod(F.xxhash64("source"), "blocks").alias("block"),
        F.greatest(F.ceil(F.col("terms") / words_in_block), F.lit(1)).alias("word_blocks")), "sources")
    rated = kept.join(groups, ["lang", "source"]).withColumn("p", rate("n"))

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    above = rated.withColumn("value", F.col("p") - rate("lang_n", "lang_total")).where("n > 0 and value > 0")
    words = above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= typical)

    seen = rated.select("lang", "source", "term", "p", F.lit(0).cast("long").alias("terms"), "block", "blocks",
                        F.pmod(F.xxhash64("term"), "word_blocks").alias("word_block"))
    unseen = groups.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("word_blocks") - 1)).alias("word_block")).select(
        "lang", "source", F.lit(None).cast("string").alias("term"), rate("0").alias("p"),
        F.when(F.col("word_block") == 0, F.col("terms")).otherwise(0).alias("terms"), "block", "blocks", "word_block")
    slices = seen.unionByName(unseen).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = slices.select("lang", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                          "word_block", "source", "term", "p", "terms", "block")
    parts = cells.groupBy("lang", "first", "second", "word_block").applyInArrow(
        cell_divergence, "lang string, a string, b string, value long")
    pairs = parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = pairs.select("lang", "value", F.explode(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("x"))
    others = both.select("lang", "x.source", F.lit("pair").alias("part"), "x.item", "value").withColumn("rank", F.row_number().over(best))
    return others.unionByName(words)
