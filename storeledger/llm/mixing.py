"""Mixing sources so that small ones weigh more than their share of the tokens.

Temperature mixing: each source's weight is its token share raised to an
exponent between 0 and 1. The exponent is narrowed down until the weights reach
a target entropy, or until no source repeats more often than allowed. The token
budget is chosen so that the largest source appears exactly once: no document is
lost, and smaller sources repeat. Whole repetitions are permutations of the
source in blocks; the last, partial one stops where the budget ends.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storeledger.llm.columns import free_name
from storeledger.operators.numbering import materialize
from storeledger.sources.tables import read_table

#: The smallest source may appear this often.
MAX_REPEATS = 2.0
BLOCK_ROWS = 1024
#: Exponents tried at once; each round divides the interval by this number less one.
_TRIED = 33
_ROUNDS = 4


def mixing_exponent(totals: DataFrame, max_repeats: float = MAX_REPEATS, min_entropy: float | None = None) -> float:
    """The exponent for a table of ``tokens`` per source.

    By default the lowest exponent at which the smallest source repeats at most
    ``max_repeats`` times. With ``min_entropy``, a share of the entropy of equal
    weights, the highest exponent that reaches it. An empty table gives 1.
    """
    bounds = totals.agg(F.max("tokens"), F.min("tokens"), F.count("*")).first()
    largest, smallest, n = bounds
    if not n or largest == smallest:
        return 1.0
    share = F.col("tokens") / F.lit(float(largest))
    low, high = 0.0, 1.0
    for _ in range(_ROUNDS):
        tried = [low + (high - low) * i / (_TRIED - 1) for i in range(_TRIED)]
        if min_entropy is None:
            fits = [(largest / smallest) ** (1 - a) <= max_repeats for a in tried]
            cut = next((i for i, ok in enumerate(fits) if ok), _TRIED - 1)
        else:
            powers = [F.pow(share, F.lit(a)) for a in tried]
            sums = totals.agg(*[F.sum(p) for p in powers], *[F.sum(p * F.log(share)) for p in powers]).first()
            entropy = [math.log(z) - a * s / z for a, z, s in zip(tried, sums[:_TRIED], sums[_TRIED:], strict=True)]
            reached = [e >= min_entropy * math.log(n) for e in entropy]
            cut = next((i for i, ok in enumerate(reached) if not ok), _TRIED)
        low, high = tried[max(cut - 1, 0)], tried[min(cut, _TRIED - 1)]
    return high if min_entropy is None else low


def mix_sources(docs: DataFrame, max_repeats: float = MAX_REPEATS, min_entropy: float | None = None) -> DataFrame:
    """``docs`` in mixed proportions, with where each row stands in a last column, a struct.

    The column is named ``draw``, or has underscores behind that if ``docs``
    holds it already. ``draw.epoch`` counts the repetitions of the row's source
    from 0, and sorting by ``draw.block`` and ``draw.row`` gives the mixed
    order. A document's tokens are its words and an end mark, so null and empty
    texts count 1. A null source is a source of its own. Repeated rows count
    each for themselves.
    """
    tokens, block, key, place = "tokens", "mix_block", "mix_hash", "mix_place"
    words = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    # Whole rows travel in a column of their own, so their names can't clash with others.
    document = F.struct(*[docs[c] for c in docs.columns]).alias("document")
    rows = docs.select(document, "source", (words + 1).cast("long").alias(tokens), F.xxhash64("doc_id", "text").alias(key))
    totals = materialize(rows.groupBy("source").agg(F.sum(tokens).alias("tokens"), F.count("*").alias("n")))
    exponent = mixing_exponent(totals, max_repeats, min_entropy)
    largest = totals.agg(F.max("tokens")).first()[0] or 1
    repeats = F.pow(F.lit(float(largest)) / F.col("tokens"), F.lit(1 - exponent))
    sources = totals.select(
        F.col("source").alias("mix_source"),
        F.ceil(F.col("n") / BLOCK_ROWS).alias("mix_blocks"),
        F.floor(repeats + 1e-9).cast("int").alias("mix_whole"),
        ((repeats - F.floor(repeats + 1e-9)) * F.col("tokens")).alias("mix_rest"),
    )
    rows = rows.join(sources, rows["source"].eqNullSafe(sources["mix_source"]))
    rows = rows.withColumn(block, F.pmod(F.col(key), F.col("mix_blocks")))

    # The partial repetition takes the source's blocks in a new order until the rest of the budget is spent.
    shuffled = F.xxhash64(F.col(block), F.col("mix_whole"))
    in_order = Window.partitionBy("mix_source").orderBy("order", "b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("mix_source", F.col(block).alias("b"), shuffled.alias("order")).agg(F.sum(tokens).alias("t"))
    blocks = blocks.select(
        F.col("mix_source").alias("block_source"), "b", F.coalesce(F.sum("t").over(in_order), F.lit(0)).alias("before")
    )
    in_block = Window.partitionBy("mix_source", block).orderBy(F.xxhash64(key, "mix_whole"), key)
    running = F.sum(tokens).over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn(place, running)
    rows = rows.join(blocks, rows["mix_source"].eqNullSafe(blocks["block_source"]) & (rows[block] == blocks["b"]))
    times = F.col("mix_whole") + (F.col("before") + F.col(place) <= F.col("mix_rest")).cast("int")
    epoch = F.explode(F.sequence(F.lit(0), times - 1))
    drawn = rows.select("document", "mix_source", block, key, epoch.alias("mix_epoch"))
    order = F.struct(
        F.col("mix_epoch").alias("epoch"),
        F.xxhash64("mix_source", block, "mix_epoch").alias("block"),
        F.xxhash64(key, "mix_epoch").alias("row"),
    )
    return drawn.select("document.*", order.alias(free_name(docs, "draw")))


def draw_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the mixed corpus holds, how often and in what order."""
    mixed = mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "draw.*")
