"""Personal data in texts: fixed patterns, and identifiers learned from the contexts of known ones.

Emails, addresses, card and phone numbers found by fixed patterns are the seeds. The words around
them become context patterns. Seeds and other identifier-shaped strings form a graph with the
contexts they occur in; scores pass from strings to contexts and back for a few rounds, and strings
that trusted contexts surround are reported as well. Unseen strings say nothing about a context;
identifiers of other kinds, dates and ordinary words in the same place speak against it. All steps use
SQL functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.spans import given, in_blocks, labelled, locate, near, spread, written
from encore.llm.storage import saved

KINDS = ("email", "ip", "card", "phone")
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    # A match can only start where a run of local-part characters starts or the last match ended.
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Strings that look like an identifier of some kind: many digits with separators, or a masked email.
SHAPED = (
    r"[+(]?[0-9](?:[ ().:/_-]{0,2}[0-9]){6,}+"
    rf"|(?<!{LOCAL}){LOCAL}++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)++"
)
# Dates are written like identifiers but are none.
DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
DATE = rf"^(?:(?:19|20)[0-9]{{2}}[-/.]{DAY}[-/.]{DAY}|{DAY}[-/.]{DAY}[-/.](?:19|20)[0-9]{{2}})(?![0-9])"
MARK = "\ufffc"


@dataclass(frozen=True)
class Bootstrap:
    """How far the contexts are trusted.

    rounds: passes of scores between strings and contexts.
    support: different strings of one kind that a context must surround before it counts.
    trust: their share of all it surrounds whose kind, or lack of one, is known.
    accept: score from which a string is reported.
    """

    rounds: int = 2
    support: int = 5
    trust: float = 0.8
    accept: float = 0.9


def _luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        d = F.substring(digits, F.char_length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))

    places = F.sequence(F.lit(0), F.char_length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid(kind: str) -> Column:
    """The spans of a kind whose values hold up."""
    return F.filter(kind, lambda s: _holds(kind, s["value"]))


def _holds(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.char_length(digits).between(14, 19) & _luhn(F.substring(digits, 1, 19))
    if kind == "phone":
        return F.char_length(digits).between(10, 15)
    return F.lit(True)


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One pass over the texts: base spans per kind, and identifier-shaped mentions with their contexts.

    ``doc_key`` tells apart rows that share an id but not a text.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = locate(own, "text", PATTERNS | {"shaped": SHAPED}, context=("shaped",))

    def mention(s: Column, base: Column) -> Column:
        known = [F.when(near(base[k], s, lambda _: F.lit(True)), k) for k in KINDS]
        kind = F.coalesce(*known, F.when(s["value"].rlike(DATE), "none"))
        return F.struct(*[s[c].alias(c) for c in ("start", "end", "value")], kind.alias("kind"), s["left"].alias("left"), s["right"].alias("right"))

    valid = found.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), "shaped", *[_valid(k).alias(k) for k in KINDS],
    )
    base = F.struct(*[spread(F.col(k)).alias(k) for k in KINDS])
    mentions = given(base, lambda b: F.transform("shaped", lambda s: mention(s, b)))
    return valid.select("doc_id", "doc_key", *KINDS, mentions.alias("mentions"))


def ordinary_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every word that is no identifier with each context around it: context, word."""
    shaped = "|".join([*PATTERNS.values(), SHAPED])
    marked = F.lower(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), shaped, f" {MARK} "))
    words = docs.select(F.filter(F.split(marked, r"\s+"), lambda w: w != "").alias("words"))
    placed = words.select(F.explode(F.transform("words", lambda w, i: F.struct(
        w.alias("word"), F.when(i > 0, F.get("words", i - 1)).alias("left"), F.get("words", i + 1).alias("right")
    ))).alias("x")).select("x.*").where(F.col("word") != MARK)
    sides = F.array(F.concat(F.lit("<"), "left"), F.concat(F.lit(">"), "right"), F.concat("left", F.lit(" _ "), "right"))
    return placed.select("word", F.explode(sides).alias("context")).where("context is not null")


def discover(mentions: DataFrame, words: DataFrame, how: Bootstrap = Bootstrap()) -> DataFrame:
    """Unseen strings (value, kind, score) that contexts of known identifiers surround.

    ``mentions`` has value, kind (null if unknown, "none" if it is no identifier), left and right;
    ``words`` has the ordinary words and their contexts. The graph's edges are counted once; every round
    then joins aggregated tables. Empty contexts say nothing and are left out.
    """
    sides = F.array(
        F.when(F.col("left") != "", F.concat(F.lit("<"), "left")),
        F.when(F.col("right") != "", F.concat(F.lit(">"), "right")),
        F.when((F.col("left") != "") & (F.col("right") != ""), F.concat("left", F.lit(" _ "), "right")),
    )
    edges = saved(
        mentions.select("value", "kind", F.explode(sides).alias("context")).where("context is not null")
        .groupBy("context", "value").agg(F.max("kind").alias("kind")),
        "contexts",
    )
    # Saved first, so that its size is known and the many words need not be shuffled for the join.
    wide = saved(edges.groupBy("context").count().where(F.col("count") >= how.support).select("context"), "wide")
    against = words.join(wide, "context").groupBy("context").agg(F.approx_count_distinct("word").alias("words"))
    plain = saved(wide.join(against, "context", "left").select("context", F.coalesce("words", F.lit(0)).alias("words")), "plain")
    seeds = edges.where("kind is not null").select("context", "kind", F.lit(1.0).alias("score"))
    known = seeds
    scores = None
    for _ in range(how.rounds):
        kinds = known.groupBy("context", "kind").agg(F.sum("score").alias("mass"), F.count("*").alias("strings"))
        judged = kinds.groupBy("context").agg(F.sum("strings").alias("judged"))
        trusted = (
            kinds.where((F.col("strings") >= how.support) & (F.col("kind") != "none"))
            .join(judged, "context").join(plain, "context")
            .select("context", F.col("kind").alias("as_kind"),
                    (F.col("mass") / (F.col("judged") + F.col("words") + 1)).alias("trust"))
            .where(F.col("trust") >= how.trust)
        )
        scores = saved(
            edges.where("kind is null").join(trusted, "context")
            .groupBy("value", "as_kind").agg((1 - F.exp(F.sum(F.log(1 - F.col("trust"))))).alias("score")),
            "scores",
        )
        known = seeds.unionByName(
            edges.where("kind is null").drop("kind").join(scores, "value")
            .select("context", F.col("as_kind").alias("kind"), "score")
        )
    return scores.where(F.col("score") >= how.accept).groupBy("value").agg(
        F.max_by("as_kind", F.struct("score", "as_kind")).alias("kind"), F.max("score").alias("score")
    )


def find_personal_data(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", how: Bootstrap = Bootstrap()
) -> DataFrame:
    """Personal data of every document, one row per input row.

    Returns doc_id, doc_key, n_<kind> (base matches), base and spans: arrays of (start, order, end, kind),
    spans with what the contexts added. Null and empty texts have no spans; repeated rows get the same
    result each; other columns are ignored; an empty table gives an empty result.
    """
    scanned = saved(scan(docs, doc_id, text), "identifiers")
    mentions = scanned.select("doc_key", F.explode("mentions").alias("m")).select("doc_key", "m.*")
    found = discover(mentions, ordinary_words(docs, text), how)
    place = F.create_map(*[x for i, k in enumerate(KINDS) for x in (F.lit(k), F.lit(i))])
    added = (
        mentions.where("kind is null").select("doc_key", "start", "end", "value").join(found, "value")
        .groupBy("doc_key").agg(F.collect_set(F.struct(
            "start", place[F.col("kind")].alias("order"), "end", F.col("kind").alias("kind")
        )).alias("added"))
    )
    base = F.concat(*[labelled(F.col(k), k, i) for i, k in enumerate(KINDS)])
    rows = scanned.select(
        "doc_id", "doc_key", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS], F.array_sort(base).alias("base")
    )
    return rows.join(added, "doc_key", "left").select(
        "doc_id", "doc_key", *[f"n_{k}" for k in KINDS], "base",
        F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans give one mark.

    A position in a text is found by reading up to it, so each block of spans works on its own stretch of text.
    """
    def block_step(state: Column, block: Column) -> Column:
        end = F.greatest(state["at"], F.array_max(F.transform(block, lambda s: s["end"])))
        stretch = F.struct(state["at"].alias("from"), F.substring(text, state["at"] + 1, end - state["at"]).alias("text"))

        def marked(here: Column) -> Column:
            def step(inner: Column, s: Column) -> Column:
                gap = F.substring(here["text"], inner["at"] - here["from"] + 1, s["start"] - inner["at"])
                mark = F.array(gap, F.concat(F.lit("<"), s["kind"], F.lit(">")))
                return F.struct(
                    F.greatest(inner["at"], s["end"]).alias("at"),
                    F.when(s["start"] >= inner["at"], F.concat(inner["out"], mark)).otherwise(inner["out"]).alias("out"))

            return F.aggregate(block, F.struct(here["from"].alias("at"), F.array().cast("array<string>").alias("out")), step)

        return given(given(stretch, marked), lambda x: F.struct(
            x["at"].alias("at"), F.concat(state["out"], F.array(F.array_join(x["out"], ""))).alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(in_blocks(spans), start, block_step, lambda state: F.array_join(F.concat(
        state["out"], F.array(F.substring(text, state["at"] + 1, F.char_length(text)))), ""))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts, a digest of the base spans and the written spans for every document."""
    found = find_personal_data(docs)
    return found.select(
        "doc_id", *[f"n_{k}" for k in KINDS], F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced by marks such as ``<email>``; all rows and columns stay.

    ``n_chars``, if there is one, follows the new text.
    """
    found = find_personal_data(docs).where(F.size("spans") > 0).select("doc_key", "spans").dropDuplicates(["doc_key"])
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    marks = found.select(F.col("doc_key").alias("__key"), F.col("spans").alias("__spans"))
    joined = keyed.join(marks, "__key", "left").withColumn(
        "__text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col("__spans")))
    )
    changed = {"text": F.col("__text"), "n_chars": F.when(
        F.col("__spans").isNull(), F.col("n_chars")).otherwise(F.char_length("__text")).cast(docs.schema["n_chars"].dataType)
    } if "n_chars" in docs.columns else {"text": F.col("__text")}
    return joined.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])
