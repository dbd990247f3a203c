"""Rating events: distinct interactions, redelivery, lateness and orphans.

The event feed is at-least-once: a redelivered event repeats its whole row,
``rating_id`` included.  A viewer may rate one video many times (distinct events).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = ("rating_id", "user_id", "video_id", "rating", "device", "rated_at", "ingested_at")


def interactions_from_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct ``(user_id, video_id)`` pairs with a known video.

    Rating value, device, time, redelivery and bot status do not matter; viewers
    and videos missing from the catalogue are kept.  The distinct is a hash
    aggregate with a map-side partial step, so repeated ratings collapse before
    the shuffle.
    """
    return (
        ratings.where(F.col("video_id").isNotNull())
        .select("user_id", "video_id")
        .distinct()
    )


def as_items(interactions: DataFrame, item_col: str = "video_id") -> DataFrame:
    """Rename an interaction table to the generic ``(user_id, item_id)`` shape."""
    return interactions.select("user_id", F.col(item_col).alias("item_id"))


def dedupe_rating_events(ratings: DataFrame) -> DataFrame:
    """One row per ``rating_id`` with the event's fields and its copy count."""
    return ratings.groupBy("rating_id").agg(
        F.any_value("user_id").alias("user_id"),
        F.any_value("video_id").alias("video_id"),
        F.any_value("rated_at").alias("rated_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def distinct_events(ratings: DataFrame) -> DataFrame:
    """Exactly-once events: redelivered copies are identical rows, keep one."""
    return ratings.select(*EVENT_COLUMNS).dropDuplicates(["rating_id"])


def late_rating_events(ratings: DataFrame, max_delay_s: int = 86400) -> DataFrame:
    """Events whose ingest came strictly more than ``max_delay_s`` after rating."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("rated_at")
    late = ratings.where(delay > F.lit(int(max_delay_s) * 1_000_000))
    return (
        late.select(
            "rating_id", "user_id", "video_id", "rated_at", "ingested_at",
            F.floor(delay / 1_000_000).cast("bigint").alias("delay_s"),
        )
        .dropDuplicates(["rating_id"])
    )


def orphan_ratings(ratings: DataFrame, viewers: DataFrame, videos: DataFrame) -> DataFrame:
    """Events naming a viewer or a (non-null) video missing from the catalogue.

    Both catalogue lookups are left joins on a distinct id column, so Catalyst
    can broadcast a small catalogue and shuffle-join a large one.
    """
    events = ratings.select("rating_id", "user_id", "video_id").dropDuplicates(["rating_id"])
    known_viewers = viewers.select("user_id", F.lit(True).alias("_viewer"))
    known_videos = videos.select("video_id", F.lit(True).alias("_video"))
    flagged = (
        events.join(known_viewers, "user_id", "left")
        .join(known_videos, "video_id", "left")
        .select(
            "rating_id", "user_id", "video_id",
            F.col("_viewer").isNull().alias("missing_viewer"),
            (F.col("video_id").isNotNull() & F.col("_video").isNull()).alias("missing_video"),
        )
    )
    return flagged.where("missing_viewer OR missing_video")


def item_fanout(interactions: DataFrame, item_col: str = "video_id") -> DataFrame:
    """Distinct raters per item and the viewer pairs a naive overlap join would emit."""
    return (
        interactions.groupBy(item_col)
        .agg(F.count(F.lit(1)).alias("n_viewers"))
        .select(
            item_col, "n_viewers",
            F.expr("n_viewers * (n_viewers - 1) div 2").alias("n_pairs"),
        )
    )
