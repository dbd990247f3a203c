"""Deal documents into shards of nearly equal bytes, tokens and rows.

Equal texts stay together in one shard, unless they outweigh half of it; then they
are placed in several units, none heavier than about that.  Units are vectors of bytes, words and
rows, placed from the largest to the smallest into the shard where the dot
product of the unit with the shard's remaining capacity is highest.

The number of units is bounded whatever the corpus holds: texts are hashed into
a fixed number of units, and a text whose copies outweigh one of them is a unit
of its own.  Its rows are numbered in pieces, so that no task holds them all.
Only the pieces' sums reach the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgewise.llm.storage import staged

UNITS = 1 << 14
#: The share of a shard up to which equal texts are placed as one.
WHOLE = 0.5
#: How much an uneven spread of each measure counts.
WEIGHTS = {"bytes": 1.0, "words": 0.05, "rows": 0.05}


def place_units(sizes: np.ndarray, shards: int, weights: np.ndarray) -> np.ndarray:
    """The shard of each unit; ``sizes`` has a row for each unit and a column for each measure."""
    share = sizes / np.maximum(sizes.sum(axis=0), 1)
    room = np.full((shards, sizes.shape[1]), 1 / shards)
    placed = np.zeros(len(sizes), np.int64)
    for unit in np.argsort(-share[:, 0], kind="stable"):
        placed[unit] = best = int(np.argmax(room @ (weights * share[unit])))
        room[best] -= share[unit]
    return placed


def placed_together(pieces: np.ndarray, heavy: pd.DataFrame, shards: int) -> np.ndarray:
    """The unit of each piece: a heavy text's pieces are one unit, or as many as its weight needs."""
    if heavy.empty:
        return pieces
    first, count = heavy["first"].to_numpy(), heavy["pieces"].to_numpy()
    own = np.searchsorted(first, pieces, "right") - 1
    units = np.minimum(count, np.ceil(count * shards / (UNITS * WHOLE)).astype(np.int64))
    return np.where(own < 0, pieces, first[own] + (pieces - first[own]) * units[own] // count[own])


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """All columns of ``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Bytes are those of the UTF-8 text and one more; a null text has none.  Columns of
    ``docs`` that are called ``shard`` or ``slot`` are replaced.  Ties are broken by
    ``doc_id``.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    text = F.coalesce("text", F.lit(""))
    group = F.xxhash64(text)
    size = F.octet_length(text) + F.lit(1)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    facts = staged(docs.select("doc_id", group.alias("group"), size.cast("long").alias("bytes"), words.cast("long").alias("words")), "sizes")
    total = facts.agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")).first()
    # Texts with more than a UNITS-th of the bytes or rows; there are at most twice UNITS of them.
    pieces = F.ceil(F.greatest(F.sum("bytes") * UNITS / F.lit(total["bytes"] or 1), F.count("*") * UNITS / F.lit(total["rows"] or 1)))
    large = facts.groupBy("group").agg(pieces.alias("pieces"), F.count("*").alias("copies")).where("pieces > 1 and copies > 1").select("group", "pieces")
    heavy = large.orderBy("group").toPandas().astype("int64")
    heavy["first"] = UNITS + heavy["pieces"].cumsum() - heavy["pieces"]
    large = F.broadcast(spark.createDataFrame(heavy, "group long, pieces long, first long"))
    piece = F.coalesce(F.col("first") + F.pmod(F.xxhash64("doc_id"), "pieces"), F.pmod("group", F.lit(UNITS)))

    sums = facts.join(large, "group", "left").groupBy(piece.alias("piece")).agg(
        F.sum("bytes").alias("bytes"), F.sum("words").alias("words"), F.count("*").alias("rows")).orderBy("piece").toPandas()
    units, unit = np.unique(placed_together(sums["piece"].to_numpy(np.int64), heavy, shards), return_inverse=True)
    sizes = np.zeros((len(units), len(WEIGHTS)))
    np.add.at(sizes, unit, sums[list(WEIGHTS)].to_numpy(float))
    sums["shard"] = place_units(sizes, shards, np.array(list(WEIGHTS.values())))[unit]
    sums["first_slot"] = sums.groupby("shard")["rows"].cumsum() - sums["rows"]
    places = F.broadcast(spark.createDataFrame(sums[["piece", "shard", "first_slot"]], "piece long, shard int, first_slot long"))
    own = [F.col(f"doc.`{c}`") for c in docs.columns]
    dealt = docs.select(F.struct(*docs.columns).alias("doc"), group.alias("group")).join(large, "group", "left")
    dealt = dealt.withColumn("doc_id", F.col("doc.doc_id"))
    in_piece = F.row_number().over(Window.partitionBy("piece").orderBy("doc_id")) - 1
    return (dealt.withColumn("piece", piece).withColumn("in_piece", in_piece).join(places, "piece")
            .select(*own, "shard", (F.col("first_slot") + F.col("in_piece")).alias("slot")))
