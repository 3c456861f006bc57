"""Identifiers: dense ids for keys, interaction ids for listens, encode / decode.

Dense numbering never funnels all keys through one partition. Keys are hashed
into a fixed number of buckets; each bucket is numbered on its own, and a
bucket's offset is the running total of the sizes of earlier buckets, a table
of at most ``buckets`` rows. The result depends only on the set of keys, so a
rerun or a repartitioned input gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore import TIME, TRACK, TRACK_ID, USER

ID_BUCKETS = 4096

# Identical rows beyond this many copies are numbered in chunks spread over
# tasks, so one heavily repeated row cannot pin a single task.
OCCURRENCE_CHUNK = 100_000


def dense_ids(keys: DataFrame, key: str, id_col: str, buckets: int = ID_BUCKETS, start: Column | int = 0) -> DataFrame:
    """Map the distinct non-null values of ``key`` one-to-one onto start…start+n−1."""
    k = keys.where(F.col(key).isNotNull()).select(key).distinct()
    k = k.withColumn("_h", F.xxhash64(key)).withColumn("_b", F.pmod("_h", F.lit(buckets)))
    sizes = k.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # At most `buckets` rows, so one ordered window over them is cheap.
    offsets = sizes.select(
        "_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off")
    )
    w = Window.partitionBy("_b").orderBy("_h", key)
    numbered = k.withColumn("_r", F.row_number().over(w))
    base = start if isinstance(start, Column) else F.lit(start)
    # Every bucket has an offset. An inner join would filter the keys once more, and so shuffle them apart from those counted.
    return numbered.join(F.broadcast(offsets), "_b", "left").select(
        key, (base + F.col("_off") + F.col("_r") - 1).cast("long").alias(id_col)
    )


def track_dictionary(keys: DataFrame, buckets: int = ID_BUCKETS) -> DataFrame:
    """``recording_msid, track_id`` with ids 0…n−1."""
    return dense_ids(keys, TRACK, TRACK_ID, buckets)


def encode(df: DataFrame, dictionary: DataFrame, key: str = TRACK, id_col: str = TRACK_ID) -> DataFrame:
    """Swap the string key for its numeric id; rows with unknown keys drop out."""
    return df.join(dictionary.select(key, id_col), key).drop(key)


def decode(df: DataFrame, dictionary: DataFrame, key: str = TRACK, id_col: str = TRACK_ID) -> DataFrame:
    """Map numeric ids back to their keys through a one-to-one dictionary."""
    return df.join(dictionary.select(key, id_col), id_col)


def extend_dictionary(saved: DataFrame, keys: DataFrame, buckets: int = ID_BUCKETS) -> DataFrame:
    """Keep every saved id and number keys not yet in ``saved`` after its maximum.

    Returns ``recording_msid, track_id, is_new``. New ids continue from
    max(saved id) + 1 without gaps; rerunning with the result as ``saved``
    adds nothing.
    """
    known = saved.select(TRACK, TRACK_ID)
    fresh = keys.where(F.col(TRACK).isNotNull()).select(TRACK).distinct().join(known.select(TRACK), TRACK, "left_anti")
    top = known.agg(F.max(TRACK_ID)).first()[0]
    start = 0 if top is None else top + 1
    new_rows = dense_ids(fresh, TRACK, TRACK_ID, buckets, start=start).withColumn("is_new", F.lit(True))
    return known.withColumn("is_new", F.lit(False)).unionByName(new_rows)


def interaction_id(user: Column, track: Column, ts: Column, occurrence: Column) -> Column:
    """A unique text id from a listen's content and its occurrence number.

    The free-text key comes last with a one-letter tag, and every other part
    is numeric, so distinct inputs always give distinct ids; nulls are
    spelled as empty parts (user, time) or the tag ``n`` (key).
    """
    return F.concat_ws(
        "|",
        F.coalesce(user.cast("string"), F.lit("")),
        F.coalesce(F.unix_micros(ts).cast("string"), F.lit("")),
        occurrence.cast("string"),
        F.coalesce(F.concat(F.lit("s"), track), F.lit("n")),
    )


def number_listens(log: DataFrame, chunk: int = OCCURRENCE_CHUNK, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """Number identical rows 1, 2, … and give every listen an ``interaction_id``.

    Identical rows are interchangeable, so the log is counted per distinct
    row and the copies are regenerated with their occurrence numbers. Rows
    with more than ``chunk`` copies are regenerated in ranges spread over
    tasks. Output: ``user_id, recording_msid, timestamp, occurrence,
    interaction_id``, one row per input row.

    Columns ``dealt_by`` follow from a row's content and stay in the output. Rows
    that are already dealt to tasks by them are counted where they are.
    """
    cols = [USER, *dealt_by, TRACK, TIME]
    groups = log.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    # Columns of their own let both branches of the union share one shuffle of the log.
    small = groups.where(F.col("_n") <= chunk).select(
        *[F.col(c).alias(c) for c in cols], F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("occurrence")
    )
    ranges = groups.where(F.col("_n") > chunk).select(
        *cols, "_n", F.explode(F.sequence(F.lit(0), ((F.col("_n") - 1) / chunk).cast("int"))).alias("_c")
    )
    ranges = ranges.repartition(F.xxhash64(*cols, "_c"))
    large = ranges.select(
        *cols,
        F.explode(
            F.sequence(
                (F.col("_c") * chunk + 1).cast("int"),
                F.least(F.col("_n"), (F.col("_c") + 1) * chunk).cast("int"),
            )
        ).alias("occurrence"),
    )
    rows = small.unionByName(large)
    return rows.withColumn(
        "interaction_id", interaction_id(F.col(USER), F.col(TRACK), F.col(TIME), F.col("occurrence"))
    )


def compact_matrix(counts: DataFrame, buckets: int = ID_BUCKETS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Renumber users and items of ``counts`` densely from zero.

    Returns ``(entries, user_index, item_index)``: entries keep the original
    ids and add ``user_idx`` and ``item_idx``; the two indexes map original
    ids to matrix coordinates (shape = their sizes).
    """
    user_index = dense_ids(counts, USER, "user_idx", buckets)
    item_index = dense_ids(counts, TRACK, "item_idx", buckets)
    entries = counts.join(user_index, USER).join(item_index, TRACK)
    return entries.select(USER, TRACK, "count", "user_idx", "item_idx"), user_index, item_index
