"""Derivations shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import TRACK, USER
from encore.operators import interactions as I
from encore.sources.tables import Tables


def active_train_counts(t: Tables) -> DataFrame:
    """Rows per (active user, non-null key) of the training log."""
    return I.active_play_counts(t.train_listens())


def test_truth_pairs(t: Tables) -> DataFrame:
    """Distinct (user, key) pairs of the test log, both non-null."""
    return I.truth_pairs(t.test_listens())


def non_null_pairs(log: DataFrame) -> DataFrame:
    return log.where(F.col(USER).isNotNull() & F.col(TRACK).isNotNull())
