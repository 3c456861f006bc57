"""Sinks: partitioned Parquet, flat Parquet and CSV exports, read-backs.

Every writer overwrites its target so that a rerun after a stop leaves the same
table, except :func:`append_once`, which only ever adds rows, and
:func:`replace_table`, which keeps the old table whole until the new one is.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_COL = "user_bucket"


def user_bucket(user: Column | str, buckets: int) -> Column:
    """A bounded partition value for a user id, so the layout never holds one
    folder per user (millions of tiny files) however many users there are."""
    c = F.col(user) if isinstance(user, str) else user
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def write_partitioned(df: DataFrame, path: str, by: str = "user_id", buckets: int | None = 64,
                      only_present: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as Parquet partitioned by user bucket.

    With ``buckets=None`` the table is partitioned by the raw ``by`` column
    (one folder per value), as small tables sometimes want. Rows are clustered
    by the partition value first so each task writes few files; the clustering
    is a rebalance, so adaptive execution splits a partition that a heavy user
    or a large bucket makes too big instead of writing it from one task.
    With ``only_present``, partitions without a row in ``df`` keep their files;
    ``df`` may then be read from the same table.
    """
    mode = "dynamic" if only_present else "static"
    if buckets is None:
        out = df.hint("rebalance", by).sortWithinPartitions(by)
        out.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(by).parquet(path)
        return
    out = df.withColumn(BUCKET_COL, user_bucket(by, buckets))
    out = out.hint("rebalance", BUCKET_COL).sortWithinPartitions(BUCKET_COL, by)
    out.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(BUCKET_COL).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by :func:`write_partitioned` back with declared types.

    Partition columns come back last and with inferred types, so columns are
    selected by name and cast to the declared schema.
    """
    df = spark.read.option("mergeSchema", "false").parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)


def json_arrays(df: DataFrame) -> DataFrame:
    """Arrays and structs as compact JSON text, since CSV cannot hold them."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(cols)


# Keys are compared exactly as stored, so no white space may be trimmed, and
# an empty string must stay distinct from a null.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files with a header line."""
    json_arrays(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with declared column types."""
    # A quoted empty field is an empty string, a bare one a null; no text stands for null.
    options = CSV_OPTIONS | {"emptyValue": "", "nullValue": "\\N", "multiLine": "true"}
    return spark.read.options(**options).schema(schema).csv(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a finished write left its marker at ``path``."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def append_once(spark: SparkSession, rows: DataFrame, path: str, key_cols: list[str] | None = None) -> DataFrame:
    """Append ``rows`` to the Parquet log at ``path`` and return the whole log.

    Rows whose key (all columns by default) is already in the log are not
    appended again, so retrying an append after a failure adds no second copy.
    Existing rows are never rewritten; the write itself is an atomic append.
    """
    key_cols = key_cols or rows.columns
    try:
        existing = spark.read.schema(rows.schema).parquet(path)
        has_log = True
    except Exception as exc:  # no log yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        has_log = False
    if has_log:
        seen = existing.select(key_cols).distinct()
        same = [rows[c].eqNullSafe(seen[c]) for c in key_cols]
        fresh = rows.join(seen, same, "left_anti")
    else:
        fresh = rows
    fresh.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, by: str) -> None:
    """Write ``df`` to the table at ``path``, replacing the values of ``by`` that it holds and leaving all others as they are.

    All cores write, each its share of the values.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(tasks, by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def replace_table(df: DataFrame, path: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the new content of the table at ``path`` and return it.

    Each write goes to a folder of its own, and counts from the moment Spark marks it as finished. Readers see the old
    table until then and the new one afterwards, also when a write stops halfway. Older folders stay for running readers.
    ``by`` names columns to partition by.
    """
    df.write.partitionBy(*by).parquet(f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex}")
    return current_table(df.sparkSession, path)


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The last finished write of :func:`replace_table`."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker) or []
    if not len(found):
        raise FileNotFoundError(f"no finished table at {path}")
    return spark.read.parquet(max(str(x.getPath().getParent()) for x in found))
