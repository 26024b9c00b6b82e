"""Spreading documents over shards that are even in bytes, words and rows at once.

Vector bin packing: equal texts form a group with a size in three dimensions,
and each group goes to the shard where the dot product of its size with the
remaining capacity is highest, large groups first. Small groups are first summed
into a fixed number of bundles and heavy ones are divided, so the number of
units that are placed doesn't depend on the number of documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators.numbering import materialize, number_rows
from storeledger.sources.tables import read_table

SHARDS = 40
#: Bytes that each row takes besides its text.
ROW_BYTES = 16
#: Bundles of small groups for each shard. A group beyond a bundle's share of the corpus is divided.
BUNDLES = 128

_SIZES = ["size", "words", "rows"]


def place_units(units: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unit, from an array of sizes with a column for each dimension."""
    capacity = np.maximum(units.sum(axis=0), 1) / shards
    sizes = units / capacity
    residual = np.ones((shards, units.shape[1]))
    placed = np.zeros(len(units), np.int64)
    for i in np.argsort(-sizes.max(axis=1), kind="stable"):
        placed[i] = shard = int(np.argmax(residual @ sizes[i]))
        residual[shard] -= sizes[i]
    return placed


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of each row of ``docs``.

    Slots count from 0 in each shard. A null text has no bytes and is a group
    with the other null texts and the empty ones. Equal texts share a shard unless
    their group is heavier than a bundle; then its rows are dealt out one by
    one, repeated ones too. Columns other than ``doc_id`` and ``text`` are left out.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = materialize(
        docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
            F.lit(1).cast("long").alias("rows"),
        )
    )
    group = ["text_hash", "text_crc32"]
    totals = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _SIZES]).first()
    grouped = rows.groupBy(*group).agg(*[F.sum(c).alias(c) for c in _SIZES])
    weight = F.greatest(*[F.col(c) / max(totals[c], 1) for c in _SIZES]) * (shards * BUNDLES)
    # At most three heavy groups for each bundle, as the weights of one dimension add up to the number of bundles.
    heavy = grouped.where(weight > 1).select(*group, F.ceil(weight).cast("long").alias("parts"))
    own = F.pmod(F.xxhash64("row"), F.col("parts"))
    unit = F.struct(
        F.when(F.col("parts").isNull(), F.pmod("text_hash", F.lit(shards * BUNDLES))).otherwise(F.col("text_hash")).alias("u"),
        F.coalesce(own, F.lit(-1)).alias("part"),
    )
    dealt = rows.join(F.broadcast(heavy), group, "left").withColumn("unit", unit)
    units = dealt.groupBy("unit").agg(*[F.sum(c).alias(c) for c in _SIZES]).orderBy("unit").collect()
    placed = place_units(np.array([[u[c] for c in _SIZES] for u in units], float).reshape(-1, 3), shards)
    places = rows.sparkSession.createDataFrame(
        [(u.unit, int(s)) for u, s in zip(units, placed, strict=True)], "unit struct<u: long, part: long>, shard int"
    )
    chosen = dealt.join(F.broadcast(places), "unit").select("doc_id", "size", "text_crc32", "shard")
    numbered = materialize(number_rows(chosen, [F.col(c) for c in ("shard", "text_crc32", "doc_id")], "number"))
    first = numbered.groupBy("shard").agg(F.min("number").alias("first"))  # one row for each shard
    return numbered.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot")
    )


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal size."""
    placed = shard_documents(read_table(spark, folder, "documents"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
