"""Rating event feed: redelivery, lateness, orphans and exactly-once ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgewise.session import scratch_path
from bridgewise.sources import ratings as rsrc
from bridgewise.sources.batches import committed_batches, read_batches, write_batch
from bridgewise.sources.tables import read_table

EVENT_SCHEMA = ("rating_id bigint, user_id bigint, video_id bigint, rating double, device string, "
                "rated_at timestamp, ingested_at timestamp")


def dedupe_rating_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return rsrc.dedupe_rating_events(read_table(spark, base_dir, "ratings"))


def late_rating_events(spark: SparkSession, base_dir: str, max_delay_s: int = 86400) -> DataFrame:
    return rsrc.late_rating_events(read_table(spark, base_dir, "ratings"), max_delay_s)


def orphan_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return rsrc.orphan_ratings(read_table(spark, base_dir, "ratings"),
                               read_table(spark, base_dir, "viewers"), read_table(spark, base_dir, "videos"))


def ingest_rating_events(spark: SparkSession, feed: DataFrame, target_dir: str, batch: int) -> None:
    """Upsert one feed batch into the exactly-once event table at ``target_dir``.

    Events already stored by earlier batches are skipped (by ``rating_id``) and
    copies inside the batch collapse to one.  Writing batch ``n`` replaces its
    own partition only, so a retried batch neither loses nor doubles events.
    """
    stored = read_batches(spark, target_dir, EVENT_SCHEMA).where(F.col("batch") < batch).select("rating_id")
    fresh = rsrc.distinct_events(feed).join(stored, "rating_id", "left_anti")
    write_batch(fresh, target_dir, batch)


def ingest_feed_by_year(spark: SparkSession, base_dir: str, target_dir: str) -> DataFrame:
    """Add the events not stored yet, one batch for each year of ``ingested_at`` that has some.

    Progress is judged by event, so a run after a stop goes on where it ended,
    and a run over a grown feed adds exactly the new events.
    """
    ratings = read_table(spark, base_dir, "ratings")
    stored = read_batches(spark, target_dir, EVENT_SCHEMA)
    year = F.year("ingested_at")
    fresh = ratings.join(stored.select("rating_id"), "rating_id", "left_anti").select(year.alias("year")).distinct()
    years = sorted((r["year"] for r in fresh.collect()), key=lambda y: (y is not None, y))
    first = max(committed_batches(spark, target_dir, EVENT_SCHEMA), default=0) + 1
    for batch, wanted in enumerate(years, first):
        ingest_rating_events(spark, ratings.where(year.eqNullSafe(F.lit(wanted))), target_dir, batch)
    return read_batches(spark, target_dir, EVENT_SCHEMA).drop("batch")


def rating_event_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_feed_by_year(spark, base_dir, scratch_path(spark, "event-ingest"))
