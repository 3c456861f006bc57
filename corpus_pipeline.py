"""From raw documents to packed training sequences.

Toxic documents go; lines that many sites share are taken out; one document of each near-duplicate
group stays; personal data is masked; what remains is packed into sequences. Each stage reads what the
one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm.jobs import WORD_PIECES, table, vocabulary
from encore.llm.line_spread import strip_boilerplate
from encore.llm.packing import pack
from encore.llm.pii import mask_personal_data
from encore.llm.simhash import keep_one_per_class
from encore.llm.storage import saved
from encore.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a model trained on the folder's labels finds toxic."""
    return drop_toxic(docs, table(spark, folder, "labels"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that appear on many sites."""
    return strip_boilerplate(docs).select(*docs.columns)


def without_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_per_class(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data."""
    return mask_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return pack(docs, vocabulary(WORD_PIECES))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("near-duplicates", without_duplicates),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
