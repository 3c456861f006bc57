"""Boilerplate lines: lines that appear on many different sites are removed from all texts but one.

A HyperLogLog sketch per line counts its sites; sketches merge in the aggregation, so a line that
every document carries costs one small row per task. Counts near the threshold, where a sketch could
err, are taken again exactly. A text in which every line is shared has nothing of its own to set apart
from a template: it is a copy, and stays whole. SQL functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import saved

SKETCH_BITS = 8
#: Three standard errors of a sketch of that size.
SKETCH_ERROR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


@dataclass(frozen=True)
class Spread:
    """A line is boilerplate from ``min_sites`` different sites; blank lines never are."""

    min_sites: int = 5


def _line_hashes(text: Column) -> Column:
    return F.transform(F.split(text, "\n", -1), lambda line: F.xxhash64(F.trim(line)))


def _counts(line: Column) -> Column:
    return line.rlike(r"[^\s\p{Z}]")


def _lines(docs: DataFrame, doc_id: str, text: str, site: str) -> DataFrame:
    """A row for every line that is not blank: its hash, site and document."""
    counted = F.filter(F.split(text, "\n", -1), lambda line: _counts(line))
    return docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("doc_key"), F.col(site).alias("site"),
        F.explode(F.transform(counted, lambda line: F.xxhash64(F.trim(line)))).alias("line"),
    )


def boilerplate(lines: DataFrame, how: Spread = Spread()) -> DataFrame:
    """The boilerplate lines and their first document: line, first_id. A missing site counts as none."""
    spread = lines.where("site is not null").groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min("doc_id").alias("first_id")
    )
    low, high = how.min_sites * (1 - SKETCH_ERROR), how.min_sites * (1 + SKETCH_ERROR)
    candidates = saved(spread.where(F.col("sites") >= low), "spread")
    near = candidates.where(F.col("sites") <= high).select("line", "first_id")
    pairs = lines.where("site is not null").join(near.select("line"), "line")
    exact = pairs.groupBy("line").agg(F.countDistinct("site").alias("sites")).where(F.col("sites") >= how.min_sites).select("line")
    return candidates.where(F.col("sites") > high).select("line", "first_id").unionByName(near.join(exact, "line"))


def strip_boilerplate(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", site: str = "source", how: Spread = Spread()
) -> DataFrame:
    """The documents without boilerplate lines; all rows and columns stay, with two columns added.

    ``n_lines`` counts a text's lines, ``n_removed`` those taken out. The document with the smallest id
    keeps the line, so nothing is lost from the whole; a text of boilerplate lines only stays as it is. Lines compare without the spaces around them. A
    null text stays null and has no lines; an empty text has one; repeated rows are treated alike; a row
    without a site adds to no count but is cleaned. Added names that clash replace the old columns.
    """
    lines = saved(_lines(docs, doc_id, text, site), "lines")
    found = boilerplate(lines, how)
    drop = (
        lines.join(found, "line").groupBy("doc_key").agg(
            F.collect_set("line").alias("__shared"),
            F.collect_set(F.when(F.col("doc_id") != F.col("first_id"), F.col("line"))).alias("__drop"),
        ).withColumnRenamed("doc_key", "__key")
    )
    joined = docs.withColumn("__key", F.xxhash64(doc_id, text)).join(drop, "__key", "left")
    kept = F.array_join(F.filter(
        F.split(text, "\n", -1), lambda line: ~F.array_contains("__drop", F.xxhash64(F.trim(line)))), "\n")
    removed = F.size(F.filter(_line_hashes(F.col(text)), lambda line: F.array_contains("__drop", line)))
    own = F.exists(F.split(text, "\n", -1), lambda line: _counts(line) & ~F.array_contains("__shared", F.xxhash64(F.trim(line))))
    has = F.coalesce((F.size("__drop") > 0) & own, F.lit(False))
    return joined.select(
        *[F.when(has, kept).otherwise(F.col(text)).alias(text) if c == text else F.col(c)
          for c in docs.columns if c not in ("n_lines", "n_removed")],
        F.when(F.col(text).isNull(), 0).otherwise(F.size(F.split(text, "\n", -1))).cast("long").alias("n_lines"),
        F.when(has, removed).otherwise(0).cast("long").alias("n_removed"),
    )
