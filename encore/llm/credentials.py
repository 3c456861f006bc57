"""Secrets in texts: assignments, access identifiers and hex keys, and credentials linked from their parts.

A long random-looking string alone is weak evidence, and so is an account name or an address. Parts of
different kinds that lie close together in one text support each other: an interval join finds the
pairs, and only weak parts with a partner are reported. Secrets found by themselves are partners too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.spans import given, labelled, locate, near, spread, written
from encore.llm.storage import saved

KINDS = ("assign", "access", "hex")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]++)"""
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]++", "hex": "[0-9a-f]{24,}+"}
# Parts that count only together: who, with what, and where.
PARTS = {
    "identity": r"""(?i:access_?key(?:_?id)?|client_?id|account|user(?:name)?|login)["']? *[:=] *["']?[A-Za-z0-9@+/_.-]{3,}+""",
    "key": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+",
    "endpoint": r"""(?i:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]++""",
}
SCOPE_CHARS = 300


def find_secrets(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", scope_chars: int = SCOPE_CHARS
) -> DataFrame:
    """Secrets of every document, one row per input row.

    Returns doc_id, n_<kind> (base matches), base and spans: arrays of (start, order, end, kind), spans
    with the linked parts. Null and empty texts have none; repeated rows get the same result each; other
    columns are ignored; an empty table gives an empty result.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = locate(own, "text", PATTERNS | PARTS)
    valid = {
        "assign": lambda s: F.char_length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 6,
        "access": lambda s: F.char_length(s["value"]) >= 20,
        "hex": lambda s: F.lit(True),
    }
    base = [F.filter(k, valid[k]).alias(k) for k in KINDS]
    # A key mixes small letters with capitals or digits; long words and lines of dashes don't.
    mixed = F.filter("key", lambda s: s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z0-9]")).alias("key")
    others = [mixed if k == "key" else F.col(k) for k in PARTS]
    scanned = saved(
        found.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), *base, *others)
        .select("doc_id", "doc_key", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
                F.array_sort(F.concat(*[labelled(F.col(k), k, i) for i, k in enumerate(KINDS)])).alias("base"),
                F.concat(*[labelled(F.col(k), k, len(KINDS) + i) for i, k in enumerate(PARTS)],
                         labelled(F.col("access"), "identity", -1), labelled(F.col("assign"), "key", -1),
                         labelled(F.col("hex"), "key", -1)).alias("parts")),
        "secrets",
    )
    # A text with parts of one kind only has nothing to link.
    parts = (
        scanned.where(F.size(F.array_distinct(F.transform("parts", lambda p: p["kind"]))) > 1)
        .dropDuplicates(["doc_key"]).select("doc_key", F.explode("parts").alias("part"))
        .select("doc_key", "part.*")
    )
    bins = parts.select("doc_key", "start", "end", "kind", F.floor(F.col("start") / scope_chars).alias("bin"))
    partners = bins.select(
        "doc_key", F.col("start").alias("at"), F.col("kind").alias("other"),
        F.explode(F.array(F.col("bin") - 1, F.col("bin"), F.col("bin") + 1)).alias("bin"),
    )
    place = F.create_map(*[x for i, k in enumerate(PARTS) for x in (F.lit(k), F.lit(len(KINDS) + i))])
    linked = (
        bins.join(partners, ["doc_key", "bin"])
        .where((F.col("kind") != F.col("other")) & (F.abs(F.col("start") - F.col("at")) <= scope_chars))
        # A name and an address alone open nothing: one of the two must be a key.
        .where((F.col("kind") == "key") | (F.col("other") == "key"))
        .groupBy("doc_key").agg(F.collect_set(F.struct(
            "start", place[F.col("kind")].alias("order"), "end", "kind")).alias("linked"))
    )
    # What lies within a secret that is reported anyway is not listed again.
    inside = lambda b, p: (b["start"] <= p["start"]) & (p["end"] <= b["end"])
    fresh = given(spread(F.col("base")), lambda blocks: F.filter(
        "linked", lambda p: ~near(blocks, p, lambda b: inside(b, p))))
    return scanned.join(linked, "doc_key", "left").select(
        "doc_id", *[f"n_{k}" for k in KINDS], "base",
        F.when(F.col("linked").isNull(), F.col("base")).otherwise(F.array_sort(F.concat(F.col("base"), fresh))).alias("spans"),
    )


def secrets_report(docs: DataFrame) -> DataFrame:
    """Counts, a digest of the base spans and the written spans for every document."""
    return find_secrets(docs).select(
        "doc_id", *[f"n_{k}" for k in KINDS], F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
