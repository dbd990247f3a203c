"""Co-rating: link viewers whose distinct item sets share at least ``t`` items.

The naive plan self-joins interactions on the item and counts pairs.  One
popular item with ``f`` raters then emits ``f(f-1)/2`` pairs in one join key,
and in the rating data one featured video holds about a tenth of all ratings.

This module uses exact prefix filtering instead.  Order all items globally from
rarest to most common.  A viewer with ``n`` items keeps the first ``n - t + k``
of them as its *prefix*.  Two viewers sharing at least ``t`` items must share at
least ``k`` items of their prefixes, so candidate pairs come only from a join on
prefix items.  The ``t - k`` most common items are never in a prefix, so the hot
video emits no candidates at all.  With ``k`` = 2, the many pairs that have a single
rare item in common are never looked at again.  The rest of a candidate's overlap
lies among the ``t - k`` most common items of one of the two viewers, which are looked
up one by one.  Nothing is dropped, capped or sampled, and the result equals the naive join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgewise.session import default_parallelism, materialize

#: Prefix items that a candidate pair must share.  Each one more lengthens all prefixes by an item.
PREFIX_MATCHES = 2

#: Items whose viewers are counted by bit masks: at most 65,536 masks reach the driver.
COMMON_ITEMS = 16

#: Pairs that one task counts in memory, at about 100 bytes each.
PAIRS_PER_TASK = 2_000_000


def user_item_sets(interactions: DataFrame) -> DataFrame:
    """Each viewer's distinct items in ascending order and their number.

    The array is bounded by the item catalogue; counts come from the same
    aggregation.
    """
    return (
        interactions.select("user_id", "item_id").distinct()
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("item_id")).alias("items"),
             F.count(F.lit(1)).alias("n_items"))
    )


def active_users(interactions: DataFrame, min_items: int = 7) -> DataFrame:
    """Viewers with at least ``min_items`` distinct items, with that count."""
    return (
        interactions.select("user_id", "item_id").distinct()
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_items"))
        .where(F.col("n_items") >= min_items)
    )


def _distinct_pairs(interactions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return interactions.select(*keys, "user_id", "item_id").where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    ).distinct()


def placed_items(pairs: DataFrame, beyond: int, keys: Sequence[str] = ()) -> DataFrame:
    """Each viewer's items with their number of viewers, ``freq``, and the place where the viewer's prefix ends.

    The prefix ends below the viewer's ``beyond``-th most common item, ``(end_freq, end_item)``.
    That item and the more common ones are the viewer's *tail*; the latter have no end
    beside them.  Rows are dealt to viewers once, for prefixes and tails alike.
    """
    keys = list(keys)
    # stored, so that both sides of the join come straight from a shuffle: only then does
    # adaptive execution split the rows of a hot item
    freq = materialize(pairs.groupBy(*keys, "item_id").agg(F.count(F.lit(1)).alias("freq")))
    placed = pairs.join(freq, [*keys, "item_id"]).select(*keys, "user_id", "item_id", "freq")
    if beyond <= 0:
        last = F.lit(2**63 - 1)
        return placed.withColumns({"end_freq": last, "end_item": last})
    most_common = Window.partitionBy(*keys, "user_id").orderBy(F.desc("freq"), F.desc("item_id")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.withColumns({
        "end_freq": F.nth_value("freq", beyond).over(most_common),
        "end_item": F.nth_value("item_id", beyond).over(most_common)})


IN_PREFIX = "struct(freq, item_id) < struct(end_freq, end_item)"


def candidate_pairs(pairs: DataFrame, min_shared: int, keys: Sequence[str] = (), of: DataFrame | None = None) -> DataFrame:
    """Viewer pairs ``u < v`` that share enough prefix items (a superset of the result).

    With ``of``, a table of ``user_id``, only pairs with at least one of these viewers.
    """
    keys = list(keys)
    matches = min(PREFIX_MATCHES, min_shared)
    placed = placed_items(pairs, min_shared - matches, keys)
    ordered = F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")
    if of is None:
        return _prefix_matches(placed, matches, keys).select(*keys, *ordered)
    pre = materialize(placed.where(IN_PREFIX).select(*keys, "user_id", "item_id"))
    a = pre.join(of, "user_id", "left_semi").withColumnRenamed("user_id", "u")
    met = a.join(pre.withColumnRenamed("user_id", "v"), [*keys, "item_id"]).where("u != v") \
        .groupBy(*keys, "u", "v").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= matches)
    return met.select(*keys, *ordered).distinct()


def _prefix_matches(placed: DataFrame, matches: int, keys: list[str]) -> DataFrame:
    """Viewer pairs with at least ``matches`` prefix items in common, and their number ``n_prefix``.

    ``u`` is the viewer whose prefix ends at the rarer item.  Viewers with many items have
    their end among the most common ones and come second, so that pairs can be dealt
    out by ``u`` alone.  Few pairs meet twice in one task, so they are counted after that.
    """
    pre = placed.where(IN_PREFIX)
    a, b = (pre.select(*keys, "item_id", F.col("user_id").alias(u), F.struct("end_freq", "end_item", "user_id").alias(f"{u}_end"))
            for u in "uv")
    return a.join(b, [*keys, "item_id"]).where("u_end < v_end").select(*keys, "u", "v").repartition(*keys, "u") \
        .groupBy(*keys, "u", "v").agg(F.count(F.lit(1)).alias("n_prefix")).where(F.col("n_prefix") >= matches)


def _overlaps(pairs: DataFrame, min_shared: int, keys: list[str]) -> DataFrame:
    """Exact number of shared items of each candidate pair.

    No item of ``u``'s prefix is in ``v``'s tail, as ``u``'s prefix ends first.  Besides the
    prefix items in common, only the few items of ``u``'s tail are looked up among ``v``'s.
    """
    matches = min(PREFIX_MATCHES, min_shared)
    placed = placed_items(pairs, min_shared - matches, keys)
    met = _prefix_matches(placed, matches, keys)
    if min_shared == matches:  # prefixes are whole sets
        return met.withColumnRenamed("n_prefix", "n_shared")
    tails = placed.where(f"NOT coalesce({IN_PREFIX}, false)").select(
        *keys, F.col("user_id").alias("u"), "item_id", F.col("end_item").isNotNull().alias("_end"))
    held = pairs.select(*keys, F.col("user_id").alias("v"), "item_id", F.lit(1).alias("_held"))
    # one row of each pair stays even if none of the tail is shared
    return met.join(tails, [*keys, "u"]).join(held, [*keys, "v", "item_id"], "left").where("_held = 1 OR _end") \
        .groupBy(*keys, "u", "v").agg((F.first("n_prefix") + F.count("_held")).alias("n_shared"))


def shared_items(pairs: DataFrame, candidates: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per item that both viewers ``u`` and ``v`` of a candidate pair hold.

    Each candidate expands over the items of its smaller side and probes the
    other side's ``(viewer, item)`` rows, so work is the sum of
    ``min(|I(u)|, |I(v)|)`` over candidates.  Other candidate columns are kept.
    """
    keys = list(keys)
    sizes = pairs.groupBy(*keys, "user_id").agg(F.count(F.lit(1)).alias("n"))
    su = sizes.select(*keys, F.col("user_id").alias("u"), F.col("n").alias("_nu"))
    sv = sizes.select(*keys, F.col("user_id").alias("v"), F.col("n").alias("_nv"))
    u_smaller = F.col("_nu") <= F.col("_nv")
    oriented = candidates.join(su, [*keys, "u"]).join(sv, [*keys, "v"]).select(
        *candidates.columns,
        F.when(u_smaller, F.col("u")).otherwise(F.col("v")).alias("_small"),
        F.when(u_smaller, F.col("v")).otherwise(F.col("u")).alias("_big"))
    small_items = pairs.select(*keys, F.col("user_id").alias("_small"), "item_id")
    big_items = pairs.select(*keys, F.col("user_id").alias("_big"), "item_id")
    expanded = oriented.join(small_items, [*keys, "_small"])
    return expanded.join(big_items, [*keys, "_big", "item_id"], "left_semi").select(*candidates.columns, "item_id")


def verified_overlaps(pairs: DataFrame, candidates: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Exact number of shared items of each candidate pair that shares any."""
    return shared_items(pairs, candidates, keys).groupBy(*keys, "u", "v").agg(F.count(F.lit(1)).alias("n_shared"))


def cooccurrence_edges(interactions: DataFrame, min_shared: int = 7, keys: Sequence[str] = ()) -> DataFrame:
    """Viewer pairs ``src < dst`` whose distinct item sets share ``>= min_shared`` items.

    ``interactions`` has ``user_id`` and ``item_id`` (plus any ``keys`` columns,
    such as a month or a source, that split the data into separate graphs).
    Returns ``(*keys, src, dst, n_shared)``.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    keys = list(keys)
    pairs = _distinct_pairs(interactions, keys)
    return _overlaps(pairs, min_shared, keys).where(F.col("n_shared") >= min_shared).select(
        *keys, F.least("u", "v").alias("src"), F.greatest("u", "v").alias("dst"), F.col("n_shared").cast("bigint")
    )


def common_overlaps(holders: dict[int, int], n_items: int) -> list[int]:
    """Pairs of viewers by how many of ``n_items`` items both hold, from the viewers that hold each exact set.

    ``holders`` is keyed by bit mask.  With ``f(S)`` viewers that hold at least the set
    ``S``, the sum of ``f(S) * (f(S) - 1) / 2`` over all sets of ``j`` items counts each pair
    once for every ``j`` items it shares.  These sums give the number of pairs for each
    overlap, and no pair is looked at.
    """
    held = np.zeros(1 << n_items, np.int64)
    for mask, n in holders.items():
        held[mask] += n
    for bit in range(n_items):
        split = held.reshape(-1, 2, 1 << bit)
        split[:, 0] += split[:, 1]
    sizes = np.bitwise_count(np.arange(1 << n_items))
    sums = [sum(f * (f - 1) // 2 for f in held[sizes == j].tolist()) for j in range(n_items + 1)]
    return [sum((-1) ** (j - n) * math.comb(j, n) * sums[j] for j in range(n, n_items + 1)) for n in range(n_items + 1)]


def counting_tasks(n_rows: int, at_least: int) -> int:
    """Tasks among which to deal ``n_rows`` pairs, so that the memory of each stays the same as they grow."""
    return max(at_least, math.ceil(n_rows / PAIRS_PER_TASK))


def _all_overlaps(pairs: DataFrame, n_common: int = COMMON_ITEMS) -> DataFrame:
    """``(n_shared, n_pairs)`` for every overlap from 1.

    A viewer's share of the ``n_common`` most common items is one bit mask.  Only pairs that
    share a rarer item are joined, and they bring their masks along, so that ANDing these
    counts the rest of the overlap.  All pairs' overlaps among the common items come from
    the number of viewers with each mask, of which there are at most ``2 ** n_common``.
    """
    spark = pairs.sparkSession
    frequent = pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("f")).orderBy(F.desc("f"), "item_id").limit(n_common).collect()
    places = spark.createDataFrame([(r["item_id"], 1 << i) for i, r in enumerate(frequent)], "item_id bigint, bit int")
    marked = materialize(pairs.join(F.broadcast(places), "item_id", "left"))
    masks = marked.where("bit IS NOT NULL").groupBy("user_id").agg(F.bit_or("bit").alias("mask"))
    holders = {r["mask"]: r["n"] for r in masks.groupBy("mask").agg(F.count(F.lit(1)).alias("n")).collect()}
    rare = materialize(marked.where("bit IS NULL").join(masks, "user_id", "left").select(
        "item_id", "user_id", F.coalesce("mask", F.lit(0)).alias("mask")))
    n_met = rare.groupBy("item_id").agg(F.count(F.lit(1)).alias("f")).agg(F.sum(F.expr("f * (f - 1) div 2"))).first()[0] or 0
    a, b = (rare.select("item_id", F.col("user_id").alias(u), F.col("mask").alias(f"{u}_mask")) for u in "uv")
    common = F.bit_count(F.col("u_mask").bitwiseAND(F.col("v_mask"))).alias("common")
    met = a.join(b, "item_id").where("u < v").select("u", "v", common) \
        .repartition(counting_tasks(n_met, default_parallelism(spark)), "u", "v") \
        .groupBy("u", "v").agg(F.count(F.lit(1)).alias("rare"), F.first("common").alias("common"))
    found = Counter({n: k for n, k in enumerate(common_overlaps(holders, len(frequent)))})
    for r in met.groupBy("rare", "common").agg(F.count(F.lit(1)).alias("n")).collect():
        found[r["common"]] -= r["n"]
        found[r["common"] + r["rare"]] += r["n"]
    return spark.createDataFrame([(n, k) for n, k in found.items() if n and k], "n_shared bigint, n_pairs bigint")


def overlap_histogram(interactions: DataFrame, from_shared: int = 1) -> DataFrame:
    """Number of viewer pairs by exact overlap size, for overlaps ``>= from_shared``.

    From 2 on, pairs come from prefix filtering; below, the most common items are
    counted without any pairs.  Returns ``(n_shared, n_pairs, pairs_at_least)``.
    """
    pairs = _distinct_pairs(interactions, [])
    if from_shared <= 1:
        hist = _all_overlaps(pairs)
    else:
        hist = cooccurrence_edges(pairs, from_shared).groupBy("n_shared").agg(F.count(F.lit(1)).alias("n_pairs"))
    at_least = Window.orderBy(F.col("n_shared").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.select(
        F.col("n_shared").cast("bigint"), F.col("n_pairs").cast("bigint"),
        F.sum("n_pairs").over(at_least).cast("bigint").alias("pairs_at_least"),
    )


def threshold_choice(interactions: DataFrame, probes: Sequence[int] = (7, 4, 1)) -> DataFrame:
    """Smallest threshold ``t >= 1`` whose edge count is at most the number of viewers.

    Overlap counts are exact for every size at or above a probe, so probing from
    a high threshold downwards stops as soon as the answer is pinned, and only
    falls back to lower (costlier) probes when needed.  Returns one row
    ``(threshold, n_edges, n_users)``.
    """
    spark = interactions.sparkSession
    pairs = _distinct_pairs(interactions, [])
    n_users = pairs.select("user_id").distinct().count()
    for probe in probes:
        hist = overlap_histogram(pairs, from_shared=probe).collect()
        at_least = {int(r["n_shared"]): int(r["pairs_at_least"]) for r in hist}
        top = max(at_least) if at_least else 0

        def edges(t: int) -> int:
            if t > top:
                return 0
            # at_least is defined on occurring sizes; read it at the next occurring one
            return at_least[min(k for k in at_least if k >= t)]

        if edges(probe) > n_users or probe == 1:
            t = probe
            while edges(t) > n_users:
                t += 1
            return spark.createDataFrame(
                [(t, edges(t), n_users)], "threshold bigint, n_edges bigint, n_users bigint"
            )
    raise AssertionError("unreachable: probe 1 always decides")
