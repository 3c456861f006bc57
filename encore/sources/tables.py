"""Readers for the project's tables, each with a declared schema.

Files are read with the declared schema after a footer-only check that every
declared column exists with a type Spark can read as declared (an integer may
widen to a long, a float to a double). Anything else fails
the job before a task runs, instead of surfacing as nulls downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTENS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("recording_msid", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

USER_FACTORS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]
)

TRACK_FACTORS = T.StructType(
    [
        T.StructField("recording_msid", T.StringType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]
)

TRACK_DICTIONARY = T.StructType(
    [
        T.StructField("recording_msid", T.StringType()),
        T.StructField("track_id", T.LongType()),
    ]
)

TRIALS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("rank", T.LongType()),
        T.StructField("reg", T.DoubleType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("map", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

PLAY_COUNTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("recording_msid", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

# Type pairs (found in file, declared) that read without loss.
_WIDENINGS = {
    (T.IntegerType(), T.LongType()),
    (T.ShortType(), T.LongType()),
    (T.ByteType(), T.LongType()),
    (T.ShortType(), T.IntegerType()),
    (T.ByteType(), T.IntegerType()),
    (T.FloatType(), T.DoubleType()),
    (T.IntegerType(), T.DoubleType()),
}


def _readable(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared or (found, declared) in _WIDENINGS:
        return True
    if isinstance(found, T.ArrayType) and isinstance(declared, T.ArrayType):
        return _readable(found.elementType, declared.elementType)
    return False


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise ``TypeError`` unless every declared column can be read as declared."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif not _readable(by_name[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise TypeError(f"{what}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table and return exactly the declared columns and types."""
    found = spark.read.parquet(path).schema
    check_schema(found, schema, path)
    df = spark.read.parquet(path)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_listens(spark: SparkSession, path: str) -> DataFrame:
    """A raw listen log: ``user_id, recording_msid, timestamp``; repeats count."""
    return read_declared(spark, path, LISTENS)


def read_user_factors(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, USER_FACTORS)


def read_track_factors(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, TRACK_FACTORS)


def read_track_dictionary(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, TRACK_DICTIONARY)


def read_trials(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, TRIALS)


class Tables:
    """Named access to the tables of one folder (``<name>.parquet`` files)."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    def train_listens(self) -> DataFrame:
        return read_listens(self.spark, self.path("train_listens"))

    def test_listens(self) -> DataFrame:
        return read_listens(self.spark, self.path("test_listens"))

    def user_factors(self) -> DataFrame:
        return read_user_factors(self.spark, self.path("user_factors"))

    def track_factors(self) -> DataFrame:
        return read_track_factors(self.spark, self.path("track_factors"))

    def track_dictionary(self) -> DataFrame:
        return read_track_dictionary(self.spark, self.path("track_dictionary"))

    def trial_results(self) -> DataFrame:
        return read_trials(self.spark, self.path("trial_results"))
