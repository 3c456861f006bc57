"""Table exports and maintained tables: flat Parquet, CSV, partitioned counts, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import TRACK, USER
from encore.operators import interactions as I
from encore.plans.activity import ACTIVE_TRAIN_COUNTS_SQL
from encore.session import input_key, job_dir
from encore.sources import sinks
from encore.sources.tables import PLAY_COUNTS, Tables

TRUTH_JSON = T.StructType(
    [
        T.StructField(USER, T.LongType()),
        T.StructField("truth_json", T.StringType()),
        T.StructField("n_tracks", T.IntegerType()),
    ]
)


def truth_json(log: DataFrame) -> DataFrame:
    """Each user's sorted distinct keys as a compact JSON array, with its length."""
    truth = I.truth_sets(log)
    return truth.select(USER, F.to_json("truth").alias("truth_json"), "n_tracks")


def export_prepared_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write test truth and active training counts as flat Parquet and as CSV.

    Returns the truth read back from the CSV export, so what a reader of the
    CSV sees is exactly what is returned.
    """
    t = Tables(spark, tables_dir)
    out = job_dir(spark, "export_prepared_tables", input_key(spark, tables_dir))
    truth = truth_json(t.test_listens())
    sinks.write_parquet(truth, f"{out}/test_truth_parquet")
    saved = spark.read.parquet(f"{out}/test_truth_parquet")
    sinks.write_csv(saved, f"{out}/test_truth_csv")
    counts = I.active_play_counts(t.train_listens())
    sinks.write_parquet(counts, f"{out}/train_counts_parquet")
    sinks.write_csv(spark.read.parquet(f"{out}/train_counts_parquet"), f"{out}/train_counts_csv")
    return sinks.read_csv(spark, f"{out}/test_truth_csv", TRUTH_JSON)


EXPORT_PREPARED_TABLES_SQL = """
SELECT user_id, to_json(list_sort(list(DISTINCT recording_msid)))::VARCHAR AS truth_json,
       CAST(count(DISTINCT recording_msid) AS INTEGER) AS n_tracks
FROM test_listens WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL GROUP BY user_id
"""


def write_partitioned_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users' play counts written partitioned by user bucket and read back."""
    t = Tables(spark, tables_dir)
    out = job_dir(spark, "write_partitioned_counts", input_key(spark, tables_dir), "counts")
    sinks.write_partitioned(I.active_play_counts(t.train_listens()), out)
    return sinks.read_partitioned(spark, out, PLAY_COUNTS)


WRITE_PARTITIONED_COUNTS_SQL = ACTIVE_TRAIN_COUNTS_SQL

STORED_COUNTS = T.StructType(
    [
        T.StructField(USER, T.LongType()),
        T.StructField(TRACK, T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("last_batch", T.StringType()),
    ]
)

LEDGER = T.StructType([T.StructField("batch_id", T.StringType()), T.StructField("finished", T.BooleanType())])


class CountStore:
    """A play-count table in user buckets that takes batches of counts by merge.

    A merge rewrites the buckets of the batch's users and leaves the files of all others as they are. A ledger
    records when a batch starts and when it is finished; a finished one is not merged again. Each row names the
    batch that changed it last, so repeating a merge that stopped halfway adds only what is still missing. Until it
    is repeated, no other batch is taken. Readers may see some buckets before and some after a running merge.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.path = path
        self.buckets = buckets

    def _batches(self) -> dict[str, bool]:
        """Whether each batch is finished, from at most two ledger rows a batch."""
        if not sinks.exists(self.spark, f"{self.path}/ledger"):
            return {}
        ledger = self.spark.read.schema(LEDGER).parquet(f"{self.path}/ledger")
        return {r[0]: r[1] for r in ledger.groupBy("batch_id").agg(F.bool_or("finished")).collect()}

    def _record(self, batch_id: str, finished: bool) -> None:
        entry = self.spark.createDataFrame([(batch_id, finished)], LEDGER)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/ledger")

    def _stored(self) -> DataFrame:
        schema = T.StructType([*STORED_COUNTS.fields, T.StructField(sinks.BUCKET_COL, T.IntegerType())])
        return self.spark.read.schema(schema).parquet(f"{self.path}/counts")

    def current(self) -> DataFrame:
        if not self._batches():
            raise FileNotFoundError(f"no count table at {self.path}")
        return self._stored().drop(sinks.BUCKET_COL)

    def create(self, counts: DataFrame, batch_id: str = "initial") -> None:
        """Store ``counts`` as the table's first content unless the table already exists."""
        if self._batches():
            return
        first = counts.select(USER, TRACK, "count", F.lit(batch_id).alias("last_batch"))
        sinks.write_partitioned(first, f"{self.path}/counts", USER, self.buckets)
        self._record(batch_id, True)

    def merge(self, batch: DataFrame, batch_id: str) -> DataFrame:
        """Add the counts of ``batch`` (one row per user and key) to the table; a finished batch changes nothing."""
        batches = self._batches()
        if not batches:
            raise FileNotFoundError(f"no count table at {self.path}")
        if batches.get(batch_id):
            return self.current()
        stopped = [name for name, finished in batches.items() if not finished and name != batch_id]
        if stopped:
            raise RuntimeError(f"the merge of batch {stopped[0]!r} stopped halfway; repeat it first")
        if batch_id not in batches:
            self._record(batch_id, False)
        bucket = sinks.user_bucket(USER, self.buckets)
        touched = [r[0] for r in batch.select(bucket).distinct().collect()]  # at most one row a bucket
        stored = self._stored().where(F.col(sinks.BUCKET_COL).isin(touched)).drop(sinks.BUCKET_COL)
        added = F.when(F.col("last_batch").eqNullSafe(F.lit(batch_id)), 0).otherwise(F.coalesce("_add", F.lit(0)))
        merged = stored.join(batch.select(USER, TRACK, F.col("count").alias("_add")), [USER, TRACK], "full").select(
            USER,
            TRACK,
            (F.coalesce("count", F.lit(0)) + added).cast("long").alias("count"),
            F.when(F.col("_add").isNotNull(), F.lit(batch_id)).otherwise(F.col("last_batch")).alias("last_batch"),
        )
        if touched:
            sinks.write_partitioned(merged, f"{self.path}/counts", USER, self.buckets, only_present=True)
        self._record(batch_id, True)
        return self.current()


def upsert_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the test log's play counts into the stored training play counts."""
    t = Tables(spark, tables_dir)
    store = CountStore(spark, job_dir(spark, "stored_play_counts", input_key(spark, tables_dir)))
    store.create(I.play_counts(t.train_listens()), "train_listens")
    batch_id = "test_listens"
    merged = store.merge(I.play_counts(t.test_listens()), batch_id)
    return merged.select(USER, TRACK, "count", (F.col("last_batch") == batch_id).alias("from_batch"))


UPSERT_PLAY_COUNTS_SQL = """
WITH s AS (SELECT user_id, recording_msid, count(*) AS n FROM train_listens
           WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL GROUP BY ALL),
b AS (SELECT user_id, recording_msid, count(*) AS n FROM test_listens
      WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL GROUP BY ALL)
SELECT coalesce(s.user_id, b.user_id) AS user_id, coalesce(s.recording_msid, b.recording_msid) AS recording_msid,
       coalesce(s.n, 0) + coalesce(b.n, 0) AS count, b.n IS NOT NULL AS from_batch
FROM s FULL OUTER JOIN b ON s.user_id = b.user_id AND s.recording_msid = b.recording_msid
"""
