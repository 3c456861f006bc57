"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from encore.session import job_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder of the shared storage and read it back.

    This cuts the lineage: what follows survives a lost executor without repeating what led here,
    and several readers do not compute it again.
    """
    path = job_dir(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
