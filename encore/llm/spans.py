"""Pattern matches with their positions, computed with built-in SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Arrays are worked on in blocks of at least so many items.
BLOCK = 64


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def in_blocks(items: Column) -> Column:
    """An array cut into blocks, for long ones about as many as a block has items.

    Adding to an array copies it, and searching one reads it, so n such steps on one array take n² time. On blocks
    they take far less.
    """
    def cut(x: Column) -> Column:
        size = F.greatest(F.ceil(F.sqrt(F.size(x))), F.lit(BLOCK)).cast("int")
        last = F.floor((F.size(x) - 1) / size).cast("int")
        return F.when(F.size(x) > 0, F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(x, b * size + 1, size)))

    return F.coalesce(given(items, cut), F.slice(F.array(items), 1, 0))


def spread(spans: Column) -> Column:
    """Spans sorted by start as blocks with their own start and end, for :func:`near`."""
    return F.transform(in_blocks(spans), lambda block: F.struct(
        block[0]["start"].alias("start"), F.array_max(F.transform(block, lambda s: s["end"])).alias("end"), block.alias("spans")))


def near(blocks: Column, span: Column, test: Callable[[Column], Column]) -> Column:
    """Whether the test holds for a span of the blocks that overlaps the given one."""
    meets = lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"])
    return F.exists(blocks, lambda b: meets(b) & F.exists(b["spans"], lambda s: meets(s) & test(s)))


def _word(gap: Column, last: bool) -> Column:
    """The last or first word of a text between two matches, in lower case."""
    plain = F.translate(gap, "\t\n\r\x0b\x0c", "     ")
    return F.lower(F.substring_index(F.rtrim(plain), " ", -1) if last else F.substring_index(F.ltrim(plain), " ", 1))


def _placed(matches: Column, gaps: Column, context: bool) -> Column:
    """Positions of matches, given the text between them: each starts after all that precedes it."""
    kind = f"array<struct<start:int,end:int,value:string{',left:string,right:string' if context else ''}>>"

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.char_length(item["gap"])
        end = start + F.char_length(item["value"])
        words = [_word(item["gap"], True).alias("left"), _word(item["next"], False).alias("right")] if context else []
        span = F.struct(start.alias("start"), end.alias("end"), item["value"].alias("value"), *words)
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def block_step(state: Column, block: Column) -> Column:
        own = F.aggregate(block, F.struct(state["at"].alias("at"), F.array().cast(kind).alias("spans")), step)
        return given(own, lambda x: F.struct(
            x["at"].alias("at"), F.concat(state["blocks"], F.array(x["spans"])).alias("blocks")))

    def located(x: Column) -> Column:
        pieces = F.arrays_zip(F.slice(x["gaps"], 1, F.size(x["matches"])).alias("gap"), x["matches"].alias("value"),
                              *([F.slice(x["gaps"], 2, F.size(x["matches"])).alias("next")] if context else []))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("blocks"))
        return F.aggregate(in_blocks(pieces), start, block_step, lambda state: F.flatten(state["blocks"]))

    return F.when(F.size(matches) > 0, given(F.struct(matches.alias("matches"), gaps.alias("gaps")), located)).otherwise(
        F.array().cast(kind))


def locate(df: DataFrame, text: str, patterns: dict[str, str], context: tuple[str, ...] = ()) -> DataFrame:
    """Add one column per pattern: the leftmost non-overlapping matches as (start, end, value).

    Positions count code points, the end is exclusive. A null text has no match. Patterns must
    not match the empty string; use possessive repeats so that long runs need no recursion.
    Matches of the patterns named in ``context`` also have ``left`` and ``right``, the whole words beside
    them, empty if there is none before the next match.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = df.select("*", *[
        F.regexp_extract_all(whole, F.lit(p), F.lit(0)).alias(f"_found_{name}") for name, p in patterns.items()
    ])
    return found.select(*df.columns, *[
        _placed(F.col(f"_found_{name}"), F.split(whole, p, -1), name in context).alias(name) for name, p in patterns.items()
    ])


def labelled(spans: Column, kind: str, order: int) -> Column:
    """Spans as (start, order, end, kind), ready for sorting by position and then by kind."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")
    ))


def written(spans: Column) -> Column:
    """Labelled spans as text: ``kind:start:end`` by start and kind, joined by commas."""
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
