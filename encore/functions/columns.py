"""Column expressions: seeded hashing, damped ratios, vector maths, ranking.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_53_BITS = (1 << 53) - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_hash(seed: int, *cols: Column | str) -> Column:
    """A reproducible draw in [0, 1) from the content of ``cols`` and ``seed``.

    It depends only on the values, never on partitioning or row order, so a
    split made with it is the same on every rerun and cluster layout.
    """
    h = F.xxhash64(F.lit(seed).cast("long"), *[_col(c) for c in cols])
    return h.bitwiseAND(F.lit(_53_BITS)).cast("double") / F.lit(float(1 << 53))


def damped_ratio(num: Column | str, den: Column | str, beta: Column | float) -> Column:
    """``num / (den + beta)`` in double precision; null when the divisor is 0."""
    b = beta if isinstance(beta, Column) else F.lit(float(beta))
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double") + b)


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two numeric arrays, accumulated in double precision."""
    prods = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column | str) -> Column:
    """Euclidean length of a numeric array, in double precision."""
    squares = F.transform(_col(a), lambda x: x.cast("double") * x.cast("double"))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x))


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine of the angle between two vectors; null if either is all zeros."""
    den = norm(a) * norm(b)
    return F.when(den > 0, dot(a, b) / den)


def is_zero_vector(a: Column | str) -> Column:
    return F.forall(_col(a), lambda x: x == 0)


def average_precision(hit_positions: Column | str, n_truth: Column | str, k: int) -> Column:
    """AP@k from the sorted list positions (1-based) that hold a relevant item.

    The i-th hit at position p contributes i / p (the precision at p, since
    list items are distinct); the sum is divided by min(|truth|, k). An empty
    truth set scores 0.
    """
    pos = F.filter(_col(hit_positions), lambda p: p <= k)
    total = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(pos), F.lit(1))),
        F.lit(0.0),
        lambda acc, i: acc + F.when(i <= F.size(pos), i / F.element_at(pos, i)).otherwise(0.0),
    )
    den = F.least(_col(n_truth), F.lit(k)).cast("double")
    return F.when(den > 0, total / den).otherwise(F.lit(0.0))


def array_json(a: Column | str) -> Column:
    """An array as compact JSON text."""
    return F.to_json(_col(a))


def invalid_reason() -> Column:
    """The first rule a listen breaks, or null for a valid listen.

    Only missing values are invalid: odd spellings and odd times are kept,
    since keys are compared exactly as stored.
    """
    return (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(F.col("recording_msid").isNull(), F.lit("null_track"))
        .when(F.col("recording_msid") == "", F.lit("empty_track"))
        .when(F.col("timestamp").isNull(), F.lit("null_time"))
    )
