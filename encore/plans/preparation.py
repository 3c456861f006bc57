"""Preparation jobs: numbered listens, splits, dictionaries, cohort and sample.

Jobs that persist tables write them under the session's shared folder (see
:mod:`encore.session`), overwriting earlier outputs so a rerun after a stop
leaves the same tables. The returned DataFrame is read back from what was
written, which cuts the lineage: later stages never recompute the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import TIME, TRACK, TRACK_ID, USER
from encore.operators import ids as D
from encore.operators import interactions as I
from encore.operators import splits as S
from encore.session import input_key, job_dir
from encore.sources import sinks
from encore.sources.tables import Tables

PREPARED = T.StructType(
    [
        T.StructField("split", T.StringType()),
        T.StructField(USER, T.LongType()),
        T.StructField(TRACK, T.StringType()),
        T.StructField(TRACK_ID, T.LongType()),
        T.StructField("count", T.LongType()),
    ]
)

SPLITS = ("train", "valid", "test")


def number_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users' listens with an occurrence number and a unique interaction id."""
    t = Tables(spark, tables_dir)
    return D.number_listens(I.dealt_listens(t.train_listens()), dealt_by=(I.PART,)).select(
        USER, TRACK, TIME, F.col("occurrence").cast("int").alias("occurrence"), "interaction_id"
    )


def split_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users' listens, each sent to 'train' (80%) or 'valid' by a seeded hash."""
    t = Tables(spark, tables_dir)
    numbered = D.number_listens(I.dealt_listens(t.train_listens()), dealt_by=(I.PART,))
    return S.split_listens(numbered).select(
        USER, TRACK, TIME, F.col("occurrence").cast("int").alias("occurrence"), "split"
    )


#: Listens to keep of each heavier account, about.
LISTENS_PER_USER = 1000


def sample_listens_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users' listens, thinned out where an account has more than about a thousand, so that none dominates a model."""
    log = Tables(spark, tables_dir).train_listens()
    fraction = F.least(F.lit(1.0), LISTENS_PER_USER / F.col("num_interactions"))
    fractions = I.active_users(log).select(USER, fraction.alias("fraction"))
    return S.sample_by_user(D.number_listens(log), fractions).select(
        USER, TRACK, TIME, F.col("occurrence").cast("int").alias("occurrence"), "fraction")


def split_counts(rows: DataFrame, fraction: float = S.TRAIN_FRACTION, seed: int = S.SEED,
                 dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """``split, user_id, recording_msid, count`` from listen rows with a non-null key.

    Each listen is drawn on its own, so identical rows may land in different
    splits; per pair, train plus valid counts equal its rows. Columns
    ``dealt_by`` of the rows follow from user and key.
    """
    numbered = D.number_listens(rows.where(F.col(TRACK).isNotNull()), dealt_by=dealt_by)
    split = S.split_listens(numbered, fraction, seed)
    return split.groupBy("split", USER, *dealt_by, TRACK).agg(F.count(F.lit(1)).alias("count")).drop(*dealt_by)


def _write_prepared(pairs: DataFrame, dictionary: DataFrame, out: str) -> DataFrame:
    """Write the dictionary and the encoded split counts, then read them back."""
    spark = pairs.sparkSession
    sinks.write_parquet(dictionary, f"{out}/track_dictionary")
    saved = spark.read.parquet(f"{out}/track_dictionary")
    encoded = pairs.join(saved, TRACK)  # every key of `pairs` is in the dictionary
    encoded = encoded.select("split", USER, TRACK, F.col(TRACK_ID).cast("long").alias(TRACK_ID), "count")
    # Clustered by (split, user) like a repartition, but adaptive execution may
    # split a partition that one heavy user makes too large.
    encoded.hint("rebalance", "split", USER).write.mode("overwrite").partitionBy("split").parquet(f"{out}/pairs")
    return sinks.read_partitioned(spark, f"{out}/pairs", PREPARED)


def _write_model_inputs(prepared: DataFrame, out: str, splits=SPLITS) -> None:
    """Training counts and truth sets (sorted distinct track ids), partitioned by user."""
    train = prepared.where(F.col("split") == "train").select(USER, TRACK_ID, "count")
    sinks.write_partitioned(train, f"{out}/train_counts")
    for name in splits:
        if name == "train":
            continue
        pairs = prepared.where(F.col("split") == name).select(USER, F.col(TRACK_ID).alias(TRACK))
        truth = I.truth_sets(pairs).select(USER, "truth")
        sinks.write_partitioned(truth, f"{out}/{name}_truth")


def prepare_split_tables(spark: SparkSession, train_log: DataFrame, test_log: DataFrame, out: str,
                         fraction: float = S.TRAIN_FRACTION, seed: int = S.SEED) -> DataFrame:
    """Full preparation of two raw logs into tables under ``out``.

    Active users' training rows are split per listen; test rows are kept
    whole. The dictionary numbers the keys of both. Writes ``counts`` (all
    split counts), ``track_dictionary``, ``pairs`` (the counts with track
    ids), ``train_counts``, ``valid_truth`` and ``test_truth``; returns ``pairs``.
    """
    train_rows = I.dealt_listens(train_log, by=(TRACK,)).where(F.col(TRACK).isNotNull())
    test_rows = test_log.where(F.col(USER).isNotNull() & F.col(TRACK).isNotNull())
    tv = split_counts(train_rows, fraction, seed, dealt_by=(I.PART,))
    te = I.play_counts(test_rows).select(F.lit("test").alias("split"), USER, TRACK, "count")
    # The counts hold every key, and are far smaller than the log that would be read and shuffled again for the dictionary.
    sinks.write_parquet(tv.unionByName(te), f"{out}/counts")
    pairs = train_log.sparkSession.read.parquet(f"{out}/counts")
    prepared = _write_prepared(pairs, D.track_dictionary(pairs.select(TRACK)), out)
    _write_model_inputs(prepared, out)
    return prepared


def prepare_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training counts, validation and test truth and a dictionary from both logs."""
    t = Tables(spark, tables_dir)
    out = job_dir(spark, "prepare_splits", input_key(spark, tables_dir))
    return prepare_split_tables(spark, t.train_listens(), t.test_listens(), out)


def prepare_cohort_tables(spark: SparkSession, log: DataFrame, out: str, n: int = 500,
                          order: str = "least", fraction: float = S.TRAIN_FRACTION,
                          seed: int = S.SEED) -> DataFrame:
    """Preparation for a cohort of the ``n`` least (or most) active users.

    No activity threshold and no test log; the dictionary numbers only the
    cohort's keys. Writes the dictionary, training counts, validation truth
    and ``stage_counts`` (rows before and after the cohort filter and per
    split); returns the split counts.
    """
    members = I.cohort(log, n, order).select(USER)
    rows = I.keep_users(log, members)
    with_key = rows.where(F.col(TRACK).isNotNull())
    pairs = split_counts(with_key, fraction, seed)
    prepared = _write_prepared(pairs, D.track_dictionary(with_key.select(TRACK)), out)
    _write_model_inputs(prepared, out, ("train", "valid"))
    per_split = prepared.groupBy(F.col("split").alias("stage")).agg(F.sum("count").cast("long").alias("rows"))
    stages = (
        log.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("all").alias("stage"), "rows")
        .unionByName(rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("cohort").alias("stage"), "rows"))
        .unionByName(per_split)
    )
    sinks.write_parquet(stages.coalesce(1), f"{out}/stage_counts")
    return prepared


def prepare_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training counts and validation truth of the 500 least active users."""
    t = Tables(spark, tables_dir)
    out = job_dir(spark, "prepare_cohort", input_key(spark, tables_dir))
    return prepare_cohort_tables(spark, t.train_listens(), out).where(F.col("split") != "test")


SAMPLE_FRACTION = 0.01


def prepare_sample_tables(spark: SparkSession, train_log: DataFrame, test_log: DataFrame, out: str,
                          fraction: float = SAMPLE_FRACTION, seed: int = S.SEED) -> DataFrame:
    """An exact-size sample of active users' play counts on dense coordinates.

    Writes ``user_index``, ``item_index``, the sampled counts as Parquet
    (``sample``) and CSV (``sample_csv``), and ``test_truth`` of sampled users
    keyed by original ids. Returns the sampled counts with coordinates.
    """
    counts = I.active_play_counts(train_log)
    sampled = S.sample_exact(counts, fraction, [USER, TRACK], seed)
    sinks.write_parquet(sampled, f"{out}/sampled_counts")
    sampled = spark.read.parquet(f"{out}/sampled_counts")
    users = D.dense_ids(sampled, USER, "user_idx")
    items = D.dense_ids(sampled, TRACK, "item_idx")
    sinks.write_parquet(users, f"{out}/user_index")
    sinks.write_parquet(items, f"{out}/item_index")
    users = spark.read.parquet(f"{out}/user_index")
    items = spark.read.parquet(f"{out}/item_index")
    entries = sampled.join(users, USER).join(items, TRACK).select(USER, TRACK, "count", "user_idx", "item_idx")
    sinks.write_parquet(entries, f"{out}/sample")
    entries = spark.read.parquet(f"{out}/sample")
    sinks.write_csv(entries, f"{out}/sample_csv")
    truth = I.keep_users(I.truth_sets(test_log), users.select(USER))
    sinks.write_parquet(truth, f"{out}/test_truth")
    return entries


def prepare_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 1% exact sample of active users' counts, renumbered densely."""
    t = Tables(spark, tables_dir)
    out = job_dir(spark, "prepare_sample", input_key(spark, tables_dir))
    return prepare_sample_tables(spark, t.train_listens(), t.test_listens(), out)


def build_track_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ids 0…n−1 for the item universe, written for the models that use it."""
    t = Tables(spark, tables_dir)
    keys = I.item_universe(I.active_listens(t.train_listens()), t.test_listens()).select(TRACK)
    out = job_dir(spark, "build_track_dictionary", input_key(spark, tables_dir))
    sinks.write_parquet(D.track_dictionary(keys), f"{out}/track_dictionary")
    return spark.read.parquet(f"{out}/track_dictionary")


def extend_track_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved dictionary plus new ids for keys of both logs it lacks.

    The merged dictionary is kept in versions, one series for each state of the
    saved dictionary. New keys are numbered on from the last version; a version
    counts once its marker is written, so a stop in between does no harm.
    """
    t = Tables(spark, tables_dir)
    keys = t.train_listens().select(TRACK).unionByName(t.test_listens().select(TRACK))
    out = job_dir(spark, "extend_track_dictionary", input_key(spark, tables_dir, tables=("track_dictionary",)))
    current, version = latest_dictionary(spark, out)
    first = t.track_dictionary()
    merged = D.extend_dictionary(first if current is None else current, keys)
    if current is None or merged.where("is_new").take(1):
        version += 1
        sinks.write_parquet(merged.select(TRACK, TRACK_ID), f"{out}/v{version}")
        spark.createDataFrame([(version,)], "version int").write.mode("append").parquet(f"{out}/versions")
        current = spark.read.parquet(f"{out}/v{version}")
    top = first.agg(F.max(TRACK_ID)).first()[0]
    return current.withColumn("is_new", F.col(TRACK_ID) > F.lit(-1 if top is None else top))


def latest_dictionary(spark: SparkSession, out: str) -> tuple[DataFrame | None, int]:
    """The newest complete version under ``out`` and its number, or None and 0."""
    if not sinks.exists(spark, f"{out}/versions"):
        return None, 0
    version = spark.read.schema("version int").parquet(f"{out}/versions").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{out}/v{version}"), version


def encode_test_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test play counts with keys swapped for saved ids; unknown keys drop out."""
    t = Tables(spark, tables_dir)
    counts = I.play_counts(t.test_listens())
    return D.encode(counts, t.track_dictionary()).select(USER, TRACK_ID, "count")


ENCODE_TEST_COUNTS_SQL = """
SELECT l.user_id, d.track_id, count(*) AS count FROM test_listens l
JOIN track_dictionary d ON d.recording_msid = l.recording_msid
WHERE l.user_id IS NOT NULL GROUP BY ALL
"""


def decode_track_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded test counts mapped back to their keys through the dictionary."""
    t = Tables(spark, tables_dir)
    encoded = encode_test_counts(spark, tables_dir)
    return D.decode(encoded, t.track_dictionary()).select(USER, TRACK_ID, TRACK, "count")


DECODE_TRACK_IDS_SQL = f"""
SELECT e.user_id, e.track_id, d.recording_msid, e.count
FROM ({ENCODE_TEST_COUNTS_SQL}) e JOIN track_dictionary d ON d.track_id = e.track_id
"""


def compact_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users' play counts on dense (user_idx, item_idx) coordinates."""
    t = Tables(spark, tables_dir)
    counts = I.active_play_counts(t.train_listens())
    users = D.dense_ids(counts, USER, "user_idx")
    items = D.dense_ids(counts, TRACK, "item_idx")
    out = job_dir(spark, "compact_matrix", input_key(spark, tables_dir))
    sinks.write_parquet(users, f"{out}/user_index")
    sinks.write_parquet(items, f"{out}/item_index")
    users = spark.read.parquet(f"{out}/user_index")
    items = spark.read.parquet(f"{out}/item_index")
    return counts.join(users, USER).join(items, TRACK).select(USER, TRACK, "count", "user_idx", "item_idx")


def check_track_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and log coverage of the saved dictionary, in one row."""
    t = Tables(spark, tables_dir)
    d = t.track_dictionary()
    log_keys = (
        t.train_listens().select(TRACK).unionByName(t.test_listens().select(TRACK))
        .where(F.col(TRACK).isNotNull()).distinct()
    )
    # One full outer join of the distinct log keys with every dictionary row
    # carries all the statistics; nothing is joined row-by-row elsewhere.
    lk = log_keys.select(F.col(TRACK).alias("_lk"))
    dk = d.select(F.col(TRACK).alias("_dk"), F.col(TRACK_ID).alias("_id"), F.lit(True).alias("_d"))
    both = lk.join(dk, lk["_lk"] == dk["_dk"], "full")
    in_dict = F.col("_d").isNotNull()
    in_log = F.col("_lk").isNotNull()
    stats = both.agg(
        F.count(F.when(in_dict, 1)).alias("entries"),
        F.count_distinct("_dk").alias("distinct_keys"),
        F.count_distinct("_id").alias("distinct_ids"),
        F.count(F.when(in_dict & (F.col("_dk").isNull() | F.col("_id").isNull()), 1)).alias("null_entries"),
        F.count(F.when(F.col("_id") < 0, 1)).alias("negative_ids"),
        F.min("_id").alias("min_id"),
        F.max("_id").alias("max_id"),
        F.count_distinct("_lk").alias("log_keys"),
        F.count_distinct(F.when(in_dict, F.col("_lk"))).alias("covered_keys"),
        F.count_distinct(F.when(~in_log, F.col("_dk"))).alias("retired_keys"),
    )
    return stats.select(
        *[F.col(c).cast("long").alias(c) for c in
          ("entries", "distinct_keys", "distinct_ids", "null_entries", "negative_ids", "min_id", "max_id",
           "log_keys", "covered_keys", "retired_keys")],
        (
            (F.col("distinct_keys") == F.col("entries"))
            & (F.col("distinct_ids") == F.col("entries"))
            & (F.col("null_entries") == 0)
            & (F.col("negative_ids") == 0)
        ).alias("valid"),
    )


CHECK_TRACK_DICTIONARY_SQL = """
WITH lk AS (SELECT recording_msid FROM train_listens WHERE recording_msid IS NOT NULL
            UNION SELECT recording_msid FROM test_listens WHERE recording_msid IS NOT NULL),
dk AS (SELECT DISTINCT recording_msid FROM track_dictionary WHERE recording_msid IS NOT NULL),
s AS (SELECT count(*) AS entries, count(DISTINCT recording_msid) AS distinct_keys,
             count(DISTINCT track_id) AS distinct_ids,
             count(*) FILTER (WHERE recording_msid IS NULL OR track_id IS NULL) AS null_entries,
             count(*) FILTER (WHERE track_id < 0) AS negative_ids,
             min(track_id) AS min_id, max(track_id) AS max_id FROM track_dictionary),
c AS (SELECT (SELECT count(*) FROM lk) AS log_keys,
             (SELECT count(*) FROM lk WHERE recording_msid IN (SELECT recording_msid FROM dk)) AS covered_keys,
             (SELECT count(*) FROM dk WHERE recording_msid NOT IN (SELECT recording_msid FROM lk)) AS retired_keys)
SELECT s.*, c.*, (distinct_keys = entries AND distinct_ids = entries AND null_entries = 0 AND negative_ids = 0)
       AS valid FROM s, c
"""

