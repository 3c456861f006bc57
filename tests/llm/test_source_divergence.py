"""Divergence of sources against a plain computation from its definition."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from encore.llm.source_divergence import divergences, rate

LETTERS = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows, least, typical=50):
    """All result rows, computed group by group."""
    count, texts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = [w.translate(LOWER) for w in LETTERS.findall(text or "")]
        count[lang or "", source or ""].update(words)
        texts[lang or ""].update(set(words))
    out = set()
    by_bytes = lambda x: (-x[1], x[0].encode())
    for lang in {g[0] for g in count}:
        kept = [w for w, n in texts[lang].items() if n >= least]
        rates = {}
        for group in [None, *[s for g, s in count if g == lang]]:
            own = count[lang, group] if group is not None else sum((c for g, c in count.items() if g[0] == lang), Counter())
            total = sum(own[w] for w in kept)
            rates[group] = {w: 1 + 10**9 * (own[w] + 5) // (total + 5 * len(kept)) for w in kept}
        for source in rates.keys() - {None}:
            p = rates[source]
            pairs = [(o, sum(abs(p[w] - q[w]) for w in kept)) for o, q in rates.items() if o not in (None, source)]
            terms = [(w, p[w] - rates[None][w]) for w in kept if count[lang, source][w] and p[w] > rates[None][w]]
            for part, found in (("pair", sorted(pairs, key=by_bytes)), ("term", sorted(terms, key=by_bytes)[:typical])):
                out |= {(lang, source, part, item, value, k) for k, (item, value) in enumerate(found, 1)}
    return out


def made(seed, documents, sources):
    """Texts whose words depend on their source."""
    draw = random.Random(seed)
    words = [f"{a}{b}" for a in "abcdéßΩ漢" for b in ("la", "Mo", "ri", "xü", "")] + ["The", "it's", "x-y", "İ", "ab1cd"]
    rows = []
    for _ in range(documents):
        source = draw.randrange(sources)
        rows.append((draw.choice(["en", "fr"]), f"s{source}", " ".join(draw.choice(words[source % 7:]) for _ in range(draw.randrange(30)))))
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, n int")


def result(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_divergences_match_their_definition(spark):
    rows = made(1, 400, 9) + [(None, None, "alone"), ("en", "empty", None), ("en", "Ünused", "zzz"), ("fr", "s1", "la " * 5000)]
    df = frame(spark, rows).repartition(4)
    want = plain(rows, 12, typical=7)
    # Small blocks spread the comparison over many cells, large ones leave a single cell for each language.
    assert result(divergences(df, least_documents=12, typical=7, sources_in_block=2, words_in_block=5)) == want
    assert result(divergences(df, least_documents=12, typical=7)) == want


def test_no_kept_words_and_no_rows(spark):
    rows = [("en", "a", "one"), ("en", "b", "two"), ("fr", "c", "")]
    assert result(divergences(frame(spark, rows))) == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
    assert divergences(frame(spark, [])).count() == 0


def test_rates_stay_exact_for_large_counts(spark):
    n, total, terms = 987_654_321_987_654, 10**17 + 7, 12_345
    got = spark.sql(f"select {n}L as n, {total}L as total, {terms}L as terms").select(rate("n")).first()[0]
    assert got == 1 + 10**9 * (n + 5) // (total + 5 * terms)
