"""Vectors as rows of arrays, and their division into blocks of bounded size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has components and all are finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad), F.lit(False))


def stacked(vectors: pd.Series) -> np.ndarray:
    """Equally long vectors as the rows of one matrix."""
    return np.stack([*vectors]).astype(np.float64)
