"""Titles that listeners play in one session more often than chance.

Sessions with the same titles are counted together before any pair is formed, so the many sessions of one or
two titles cost a few rows. Pairs are added up within each task before they are shuffled; there are at most as
many as the catalogue has pairs of titles, however many sessions there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.listeners import joined_spans, play_spans
from encore.session import checkpoint_root


def session_titles(exports: DataFrame) -> DataFrame:
    """How many sessions hold exactly which titles: titles (in code point order, without NULL), sessions.

    Titles are gathered by day first, like the sessions themselves, so no task holds all plays of one listener.
    """
    days = joined_spans(play_spans(exports, "track_name"), ["listener_id", "day"], F.collect_set("track_name").alias("titles"))
    found = joined_spans(days, ["listener_id"], F.array_distinct(F.flatten(F.collect_list("titles"))).alias("titles"))
    return found.select(F.array_sort("titles").alias("titles")).groupBy("titles").agg(F.count("*").alias("sessions"))


def titles_together(exports: DataFrame) -> DataFrame:
    """Pairs of titles that a session holds: track_a, track_b, sessions_together, lift.

    Lift is how many times more sessions hold both than if titles fell into sessions independently.
    """
    checkpoint_root(exports.sparkSession)
    baskets = session_titles(exports).checkpoint()
    total = baskets.agg(F.sum("sessions")).first()[0] or 0
    titles = baskets.select(F.explode("titles").alias("title"), "sessions").groupBy("title").agg(F.sum("sessions").alias("held"))
    firsts = baskets.select("titles", "sessions", F.posexplode("titles").alias("place", "track_a"))
    later = F.slice("titles", F.col("place") + 2, F.size("titles"))
    pairs = firsts.select("track_a", F.explode(later).alias("track_b"), "sessions").groupBy("track_a", "track_b")
    counted = pairs.agg(F.sum("sessions").alias("sessions_together"))
    held = counted.join(titles.toDF("track_a", "held_a"), "track_a").join(titles.toDF("track_b", "held_b"), "track_b")
    chance = F.col("held_a").cast("double") * F.col("held_b")
    lift = F.col("sessions_together").cast("double") * F.lit(total) / chance
    return held.select("track_a", "track_b", "sessions_together", lift.alias("lift"))
