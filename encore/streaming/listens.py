"""Listen counts kept current with Structured Streaming as listens arrive.

Arriving listens are Parquet files landing in a folder (or one file), read as
a file stream with the declared listen schema. Each job keeps its progress and
its running state in a checkpoint under the shared folder, so a job stopped at
any point and started again resumes where it stopped.

Results are written from ``foreachBatch`` into a folder per micro-batch id
(``batch_id=<n>``), always with overwrite. A batch that Spark replays after a
failure writes the same rows into the same folder again, so every arrived row
counts exactly once:

- Running totals (:func:`running_totals`) come from a state-store aggregation
  in update mode: a batch holds the new totals of the keys it touched, and the
  current table is each key's row from its latest batch.
- Distinct sets (:func:`first_sightings`) come from a state-store
  ``dropDuplicates``: a batch holds only keys never seen before, and the
  current table is the union of all batches.

Neither needs a watermark, since nothing may be dropped for lateness; state
grows with the number of distinct keys, which the state store spreads over
``spark.sql.shuffle.partitions`` partitions.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from encore import TIME, TRACK, USER
from encore.functions import invalid_reason
from encore.operators import interactions as I
from encore.operators import popularity as P
from encore.sources.tables import LISTENS, check_schema

BATCH = "batch_id"


def listen_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Listens arriving as Parquet files under ``path`` (a folder or one file).

    Files present are checked against the declared schema before the stream
    starts; later files are read with it. ``files_per_batch`` bounds how many
    new files one micro-batch takes.
    """
    present = spark.read.parquet(path)
    check_schema(present.schema, LISTENS, path)
    reader = spark.readStream.schema(LISTENS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    files = present.inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        # A single file: watch its folder for that file name.
        folder = path.rstrip("/")[: -len(name)] or "."
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH}={batch_id}"))

    return write


def run_to_end(stream: DataFrame, checkpoint: str, sink_path: str, mode: str) -> None:
    """Process every row available now in micro-batches, writing each batch
    to ``sink_path/batch_id=<n>``, and wait until the stream has caught up.

    State is kept in RocksDB, on disk, since it has a row for every key seen."""
    stream.sparkSession.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    query: StreamingQuery = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(sink_path))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def running_totals(stream: DataFrame, keys: list[str], aggs: list[Column], checkpoint: str, path: str) -> None:
    """Keep per-key aggregates of the whole stream in ``path`` (update mode)."""
    run_to_end(stream.groupBy(*keys).agg(*aggs), checkpoint, path, "update")


def first_sightings(stream: DataFrame, keys: list[str], checkpoint: str, path: str) -> None:
    """Write each distinct ``keys`` tuple of the stream once, when first seen."""
    run_to_end(stream.select(*keys).dropDuplicates(keys), checkpoint, path, "append")


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], full)


def latest_totals(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The current table kept by :func:`running_totals`: each key's latest row."""
    rows = _read_batches(spark, path, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def all_sightings(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The distinct tuples kept by :func:`first_sightings`."""
    return _read_batches(spark, path, schema).drop(BATCH)


# ---------------------------------------------------------------------------
# Jobs. Each takes the arriving log's path and a folder for its checkpoints and
# tables, runs until every available row is in, and returns the current result.


def keep_play_counts(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """``user_id, recording_msid, count`` over every arrived row with both keys."""
    rows = listen_stream(spark, source, files_per_batch).where(F.col(USER).isNotNull() & F.col(TRACK).isNotNull())
    running_totals(rows, [USER, TRACK], [F.count(F.lit(1)).alias("count")], f"{out}/checkpoint", f"{out}/counts")
    schema = T.StructType([LISTENS[USER], LISTENS[TRACK], T.StructField("count", T.LongType())])
    return latest_totals(spark, f"{out}/counts", schema, [USER, TRACK])


def keep_user_activity(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """``user_id, num_interactions, active``: every row of a non-null user counts."""
    rows = listen_stream(spark, source, files_per_batch).where(F.col(USER).isNotNull())
    running_totals(rows, [USER], [F.count(F.lit(1)).alias("num_interactions")], f"{out}/checkpoint", f"{out}/users")
    schema = T.StructType([LISTENS[USER], T.StructField("num_interactions", T.LongType())])
    users = latest_totals(spark, f"{out}/users", schema, [USER])
    return users.withColumn("active", F.col("num_interactions") >= I.MIN_INTERACTIONS)


def keep_daily_listens(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """``day, listens, listeners, tracks`` per UTC day; late rows update their day.

    Row counts are running totals; distinct listeners and tracks come from
    first sightings of (day, user) and (day, track), counted per day.
    """
    rows = listen_stream(spark, source, files_per_batch).where(F.col(TIME).isNotNull())
    dated = rows.withColumn("day", utc_day(TIME))
    running_totals(dated, ["day"], [F.count(F.lit(1)).alias("listens")], f"{out}/checkpoint/listens", f"{out}/listens")
    first_sightings(dated.where(F.col(USER).isNotNull()), ["day", USER], f"{out}/checkpoint/users", f"{out}/users")
    first_sightings(dated.where(F.col(TRACK).isNotNull()), ["day", TRACK], f"{out}/checkpoint/tracks", f"{out}/tracks")
    day = T.StructField("day", T.DateType())
    listens = latest_totals(spark, f"{out}/listens", T.StructType([day, T.StructField("listens", T.LongType())]), ["day"])
    users = all_sightings(spark, f"{out}/users", T.StructType([day, LISTENS[USER]]))
    tracks = all_sightings(spark, f"{out}/tracks", T.StructType([day, LISTENS[TRACK]]))
    listeners = users.groupBy("day").agg(F.count(F.lit(1)).alias("listeners"))
    n_tracks = tracks.groupBy("day").agg(F.count(F.lit(1)).alias("tracks"))
    joined = listens.join(listeners, "day", "left").join(n_tracks, "day", "left")
    return joined.select(
        "day", "listens",
        F.coalesce("listeners", F.lit(0)).cast("long").alias("listeners"),
        F.coalesce("tracks", F.lit(0)).cast("long").alias("tracks"),
    )


def keep_track_popularity(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None,
                          beta: float = P.BETA, k: int = P.TOP_K) -> DataFrame:
    """The damped-popularity top ``k`` over active users' rows, kept current.

    The state is per (user, key) row counts, null keys included, so a user's
    activity counts every row and earlier rows join the totals the moment the
    user becomes active. The top list is computed from the current counts.
    """
    rows = listen_stream(spark, source, files_per_batch).where(F.col(USER).isNotNull())
    running_totals(rows, [USER, TRACK], [F.count(F.lit(1)).alias("count")], f"{out}/checkpoint", f"{out}/counts")
    schema = T.StructType([LISTENS[USER], LISTENS[TRACK], T.StructField("count", T.LongType())])
    counts = latest_totals(spark, f"{out}/counts", schema, [USER, TRACK])
    activity = counts.groupBy(USER).agg(F.sum("count").alias("n"))
    active = activity.where(F.col("n") >= I.MIN_INTERACTIONS).select(USER)
    kept = counts.where(F.col(TRACK).isNotNull()).join(active, USER, "left_semi")
    top = P.top_popular(P.popularity_scores(kept, beta), k)
    return top.select(F.col("position").cast("int"), TRACK, "listeners", "plays", "score")


def keep_test_truth(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """``user_id, truth, n_tracks``: each user's distinct keys, sorted."""
    rows = listen_stream(spark, source, files_per_batch).where(F.col(USER).isNotNull() & F.col(TRACK).isNotNull())
    first_sightings(rows, [USER, TRACK], f"{out}/checkpoint", f"{out}/pairs")
    pairs = all_sightings(spark, f"{out}/pairs", T.StructType([LISTENS[USER], LISTENS[TRACK]]))
    return I.truth_sets(pairs)


def keep_validated(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Split arriving listens into ``out/clean`` and ``out/quarantine`` tables.

    Each batch writes both tables' rows into its own batch folder, so a
    replayed batch replaces its rows and every arrived row lands exactly once
    in one of the two. Returns the quarantined rows with their reason.
    """
    tagged = listen_stream(spark, source, files_per_batch).withColumn("reason", invalid_reason())
    clean_path, bad_path = f"{out}/clean", f"{out}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            folder = f"{BATCH}={batch_id}"
            batch.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
                os.path.join(clean_path, folder)
            )
            batch.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(os.path.join(bad_path, folder))
        finally:
            batch.unpersist()

    query = (
        tagged.writeStream.option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    schema = T.StructType(LISTENS.fields + [T.StructField("reason", T.StringType())])
    return all_sightings(spark, bad_path, schema)


def read_clean(spark: SparkSession, out: str) -> DataFrame:
    """The valid rows written by :func:`keep_validated`."""
    return all_sightings(spark, f"{out}/clean", LISTENS)
