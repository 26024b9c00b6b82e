"""Exact global numbering and ranking without a single-task window.

A window with an ``orderBy`` and no ``partitionBy`` moves every row into one
task. Here the rows are range-partitioned and sorted by Spark's global sort,
the sorted result is written once so that its partitions and in-partition
positions are fixed, and each partition's first number is the count of rows
in the partitions before it (a table with one row per partition, broadcast).
Recomputing a lost partition reads the written copy, so numbers never shift.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.session import checkpoint_dir, copies_pass, copy_path, scratch_path, short_lived_shuffles
from storeledger.sources.tables import COMPACT_PARQUET

_PART = "__nr_part"
_POS = "__nr_pos"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where a per-entity table feeds several ranks: it is computed once,
    and a lost executor re-reads the checkpoint instead of recomputing it.
    Where copies are removed soon, it is a compressed one.
    """
    if copies_pass():
        return write_compressed(df)
    checkpoint_dir(df.sparkSession)
    with short_lived_shuffles(df.sparkSession):
        # A frame keeps the settings that it was made with, so the block needs one of its own.
        return df.select("*").checkpoint(eager=True)


def write_compressed(df: DataFrame) -> DataFrame:
    """As :func:`materialize`, but in compressed columns: for a copy as long as the sales table."""
    path = copy_path(scratch_path(df.sparkSession, "rows"))
    with short_lived_shuffles(df.sparkSession):
        df.write.options(**COMPACT_PARQUET).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(
    df: DataFrame, order: Sequence[Column], name: str, write: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Add ``name`` = 1..n following ``order``. ``write`` keeps the sorted rows.

    Rows must be distinct on ``order`` for the numbering to be reproducible;
    see :func:`number_sales` for inputs with repeated rows.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    fixed = write(tagged)
    starts = fixed.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("__nr_rows"), F.min(_POS).alias("__nr_first")
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per sort partition: its size is bounded by the partition count.
    offsets = starts.select(
        _PART,
        "__nr_first",
        F.coalesce(F.sum("__nr_rows").over(before), F.lit(0)).alias("__nr_offset"),
    )
    numbered = fixed.join(F.broadcast(offsets), _PART)
    return numbered.withColumn(
        name, (F.col("__nr_offset") + F.col(_POS) - F.col("__nr_first") + 1).cast("bigint")
    ).drop(_PART, _POS, "__nr_first", "__nr_offset")


def rank_table(df: DataFrame, order: Sequence[Column], values: Sequence[str], name: str) -> DataFrame:
    """Distinct ``values`` of ``df`` with their dense rank in ``order``."""
    return number_rows(df.select(*values).distinct(), order, name)


def attach_ranks(df: DataFrame, tables: Sequence[tuple[DataFrame, Sequence[str], str]]) -> DataFrame:
    """Join several rank tables (table, values, name) to ``df`` null-safely."""
    for ranks, values, name in tables:
        df = _null_safe_join(df, ranks, values, name)
    return df


def _null_safe_join(df: DataFrame, ranks: DataFrame, values: Sequence[str], name: str) -> DataFrame:
    renamed = ranks.select(*[F.col(v).alias(f"__rk_{v}") for v in values], F.col(name))
    cond = [df[v].eqNullSafe(renamed[f"__rk_{v}"]) for v in values]
    joined = df.join(renamed, cond, "inner")
    return joined.drop(*[f"__rk_{v}" for v in values])


def dense_rank(df: DataFrame, order: Sequence[Column], values: Sequence[str], name: str) -> DataFrame:
    """Add a global dense rank of ``values`` following ``order``.

    Distinct values are numbered (an aggregate, so hot values collapse map-side)
    and joined back null-safely; adaptive execution splits skewed join keys.
    """
    return _null_safe_join(df, rank_table(df, order, values, name), values, name)


def top_dense_ranks(
    df: DataFrame, order: Sequence[Column], values: Sequence[str], name: str, k: int
) -> DataFrame:
    """Rows whose dense rank is at most ``k``, with that rank.

    Only the ``k`` best distinct values are found (a per-partition top-k and a
    merge), so the ranked table holds at most ``k`` rows and is broadcast.
    """
    best = df.select(*values).distinct().orderBy(*order).limit(k)
    ranked = best.withColumn(name, F.dense_rank().over(Window.orderBy(*order)).cast("bigint"))
    renamed = ranked.select(*[F.col(v).alias(f"__rk_{v}") for v in values], F.col(name))
    cond = [df[v].eqNullSafe(renamed[f"__rk_{v}"]) for v in values]
    return df.join(F.broadcast(renamed), cond, "inner").drop(*[f"__rk_{v}" for v in values])


# Of rows that are all the same, sorting can send each run of so many to a task of its own.
COPY_CHUNK = 1 << 20


def number_sales(df: DataFrame, order_columns: Sequence[str], name: str) -> DataFrame:
    """Number rows 1..n by ``order_columns`` ascending with NULLs first.

    ``df`` must consist of ``order_columns`` only, so that rows tied on the
    whole order are identical and any numbering among them gives the same
    table. Where they stand in ``df`` breaks the tie, so a hot group of copies
    is sorted by several tasks.
    """
    chunk = F.floor(F.monotonically_increasing_id() / F.lit(COPY_CHUNK)).alias("__chunk")
    order = [F.col(c).asc_nulls_first() for c in order_columns] + [F.col("__chunk").asc()]
    return number_rows(df.select("*", chunk), order, name, write_compressed).drop("__chunk")


def running_sum(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name`` = sum of ``value`` over all rows up to and including this one in ``order``.

    ``order`` must be a total order. The rows are range-partitioned and
    checkpointed as in :func:`number_rows`; each partition's running sum starts
    from the total of the partitions before it. NULL values add nothing; the
    running sum is NULL only while every value so far is NULL.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    fixed = materialize(tagged)
    totals = fixed.groupBy(_PART).agg(F.sum(value).alias("__rs_total"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per sort partition: bounded by the partition count.
    offsets = totals.select(_PART, F.sum("__rs_total").over(before).alias("__rs_offset"))
    within = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = fixed.withColumn("__rs_local", F.sum(value).over(within))
    joined = local.join(F.broadcast(offsets), _PART)
    running = F.when(
        F.col("__rs_local").isNull() & F.col("__rs_offset").isNull(), F.lit(None)
    ).otherwise(F.coalesce(F.col("__rs_offset"), F.lit(0)) + F.coalesce(F.col("__rs_local"), F.lit(0)))
    return joined.withColumn(name, running).drop(_PART, _POS, "__rs_local", "__rs_offset")


def competition_rank(df: DataFrame, order: Sequence[Column], values: Sequence[str], name: str) -> DataFrame:
    """Add a global rank where tied rows share the lowest rank (1, 1, 3, ...).

    The rank of a value is one plus the number of rows ordered strictly before
    it: a running sum of counts over distinct values, joined back null-safely.
    """
    counted = materialize(df.groupBy(*values).agg(F.count(F.lit(1)).alias("__cr_rows")))
    summed = running_sum(counted, order, "__cr_rows", "__cr_through")
    ranks = summed.select(*values, (F.col("__cr_through") - F.col("__cr_rows") + 1).cast("bigint").alias(name))
    return _null_safe_join(df, ranks, values, name)
