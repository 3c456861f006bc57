"""Token counts of whole texts, by merging arrays of words in step (see ``word_pieces``)."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.word_pieces import GROUP_CHARS, word_pieces
from encore.llm.words import in_groups

MAX_TOKENS = 2048


def count_tokens(texts: pd.Series, path: str) -> pd.Series:
    """The number of tokens of each text; none for a null or empty one."""
    out = [x for group in in_groups(texts, GROUP_CHARS) for x in word_pieces(path).count_all(group)]
    return pd.Series(out, dtype="int64")


def token_counts(
    docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Bytes and tokens of every text and whether it exceeds ``max_tokens``, one row per input row.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file that every executor can read. Null texts
    count as empty; repeated rows get a row each; other columns are ignored.
    """
    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield count_tokens(batch, vocabulary)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), counted("text").alias("n_tokens"))
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)
