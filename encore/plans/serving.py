"""Serving jobs: a vector for every listener and one table of recommendations for all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import TRACK, USER
from encore.functions import is_zero_vector
from encore.operators import interactions as I
from encore.operators.bounded_search import bounded_top_k
from encore.operators.folding import explain_lists, fold_in, with_vectors
from encore.operators.retrieval import exact_top_k
from encore.plans.popularity import shared_list_for_users, top_popular
from encore.session import job_dir, run_key
from encore.sources import sinks
from encore.sources.tables import Tables

K = 100


def fold_in_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A vector for every listener of either log whom the saved model doesn't know.

    Their plays are counted before the known users are taken out, which shrinks what that join moves.
    """
    t = Tables(spark, tables_dir)
    counts = I.play_counts(t.train_listens().unionByName(t.test_listens()))
    return fold_in(counts.join(t.user_factors().select(USER), USER, "left_anti"), t.track_factors())


def _live(vectors: DataFrame, source: str) -> DataFrame:
    features = F.col("features").cast("array<double>").alias("features")
    return vectors.where(~is_zero_vector("features")).select(USER, features, F.lit(source).alias("source"))


def recommend_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the 100 best tracks of every listener.

    Lists come from the learned vector, else from one folded in from the listener's plays, else from popularity.
    A rerun replaces the table in one step.
    """
    t = Tables(spark, tables_dir)
    out = job_dir(spark, "recommend_all_users", run_key(tables_dir))
    vectors = _live(t.user_factors(), "model").unionByName(_live(fold_in_users(spark, tables_dir), "folded"))
    vectors = sinks.replace_table(vectors, f"{out}/vectors")
    lists = bounded_top_k(vectors, t.track_factors(), K).lists.join(vectors.select(USER, "source"), USER)
    everyone = t.train_listens().select(USER).unionByName(t.test_listens().select(USER)).unionByName(t.user_factors().select(USER))
    others = everyone.where(F.col(USER).isNotNull()).distinct().join(vectors.select(USER), USER, "left_anti")
    popular = shared_list_for_users(others, top_popular(spark, tables_dir)).withColumn("source", F.lit("popular"))
    columns = [USER, "position", TRACK, "source"]
    return sinks.replace_table(lists.select(columns).unionByName(popular.select(columns)), f"{out}/lists")


def refresh_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the saved model up to date with both logs without fitting it again.

    Tracks that the model lacks get a vector from the listeners it knows; then every listener's vector is solved anew
    from their plays, new tracks included. Saved tracks keep theirs. Both vector tables are written as one table with
    a partition for each ``side``, so a stopped run leaves the old model whole. ``status`` is 'new', 'updated' or 'kept'.
    """
    t = Tables(spark, tables_dir)
    out = job_dir(spark, "refresh_factors", run_key(tables_dir))
    counts = sinks.replace_table(I.play_counts(t.train_listens().unionByName(t.test_listens())), f"{out}/counts")
    features = F.col("features").cast("array<double>").alias("features")
    users, tracks = t.user_factors().select(USER, features), t.track_factors().select(TRACK, features)
    unknown = counts.join(tracks.select(TRACK), TRACK, "left_anti")
    new = fold_in(unknown, users, owner=TRACK, item=USER).select(TRACK, F.lit("new").alias("status"), "features")
    tracks = sinks.replace_table(tracks.select(TRACK, F.lit("kept").alias("status"), "features").unionByName(new), f"{out}/tracks")
    solved = fold_in(counts, tracks).select(USER, F.col("features").alias("solved"))
    status = F.when(F.col("features").isNull(), "new").when(F.col("solved").isNull(), "kept").otherwise("updated")
    refreshed = users.join(solved, USER, "full").select(
        F.lit("user").alias("side"), USER, F.lit(None).cast("string").alias(TRACK), status.alias("status"),
        F.coalesce("solved", "features").alias("features"))
    model = refreshed.unionByName(tracks.select(F.lit("track").alias("side"), TRACK, "status", "features"), allowMissingColumns=True)
    return sinks.replace_table(model, f"{out}/model", by=("side",)).select("side", USER, TRACK, "status", "features")


def explain_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's 10 best tracks that they haven't played, and for each the 3 played ones that speak most for it.

    Plays are saved with their tracks' vectors and a listener's plays side by side, so that sums over a listener are
    nearly complete before they are shuffled.
    """
    t = Tables(spark, tables_dir)
    out = job_dir(spark, "explain_recommendations", run_key(tables_dir))
    tracks = t.track_factors()
    played = with_vectors(I.play_counts(t.train_listens()), tracks)
    played = sinks.replace_table(played.hint("rebalance", USER), f"{out}/played")
    vectors = sinks.replace_table(fold_in(played, tracks), f"{out}/vectors")
    lists = exact_top_k(vectors, tracks, 10, skip=played.select(USER, TRACK))
    lists = sinks.replace_table(lists, f"{out}/lists")
    reasons = explain_lists(lists, played, tracks)
    return lists.join(reasons, [USER, "position"]).select(
        USER, "position", TRACK, "score", "reason_position", "reason_msid", "contribution")


def length_bound_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the catalogue the length-bounded search scores for each user's exact top 100."""
    t = Tables(spark, tables_dir)
    reach = bounded_top_k(t.user_factors(), t.track_factors(), K).reach
    n_tracks = t.track_factors().count()
    return reach.agg(
        F.count(F.lit(1)).alias("n_users"), F.lit(n_tracks).cast("long").alias("n_tracks"), F.lit(K).alias("k"),
        F.try_divide(F.sum("n_scored"), F.count(F.lit(1)) * F.lit(n_tracks)).cast("double").alias("scored_share"))
