"""Relational building blocks shared by the star and the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.operators.numbering import materialize


#: Bits that tell which rows may have a copy. More copies let more other rows through, never fewer of their own.
COPY_BITS = 1 << 25


def row_digest(columns: Sequence[str]) -> Column:
    """64 bits that are equal for equal rows, and for fewer than one in 10^19 pairs of different ones."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def mark_copies(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: false for rows that surely differ from all others, true for all that have a copy.

    Rows are told apart by a 64-bit digest, so only digests move between tasks.
    The digests that occur repeatedly are kept as bits of a table of fixed size,
    which all tasks get. Some rows without a copy are marked, too.
    """
    digest = F.xxhash64(*df.columns)
    repeated = df.select(digest.alias("digest")).groupBy("digest").count().where("count > 1")
    return mark_members(df, digest, repeated.select("digest"), name)


def mark_members(df: DataFrame, value: Column, members: DataFrame, name: str) -> DataFrame:
    """Add ``name``: true if the integer ``value`` may be in ``members``, a table of one column, and false if it surely isn't.

    The members are kept as bits of a table of fixed size, which all tasks get.
    """
    place = F.coalesce(F.pmod(value.cast("bigint"), F.lit(COPY_BITS)), F.lit(-1)).alias("__place")
    bits = (
        members.select(F.pmod(F.col(members.columns[0]).cast("bigint"), F.lit(COPY_BITS)).alias("__place"))
        .groupBy(F.expr("__place div 64").alias("__word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(__place % 64 as int))")).alias("__bits"))
    )
    placed = df.select("*", place).withColumn("__word", F.expr("if(__place < 0, -1L, __place div 64)"))
    found = placed.join(F.broadcast(materialize(bits)), "__word", "left")
    held = F.expr("coalesce(shiftrightunsigned(__bits, cast(__place % 64 as int)) & 1L, 0L) = 1L")
    return found.select(*df.columns, held.alias(name))


def first_by_order(
    df: DataFrame, key: str, order: Sequence[str], values: Sequence[tuple[str, str]]
) -> DataFrame:
    """One row per ``key`` carrying ``values`` (source, alias) of its first row.

    The first row is the smallest by ``order`` and then by the values in the
    given order, all ascending with NULLs first, so the survivor is fixed. The
    minimum is an algebraic aggregate: partial minima combine map-side.
    """
    # All rows of a key share it, so it orders none of them.
    fields = [F.col(c).alias(f"__o{i}") for i, c in enumerate(order) if c != key]
    fields += [F.col(src).alias(f"__v{i}") for i, (src, _) in enumerate(values)]
    rows = df.select(key, F.struct(*fields).alias("__row"))
    return rows.groupBy(key).agg(F.min("__row").alias("__first")).select(
        key, *[F.col(f"__first.__v{i}").alias(alias) for i, (_, alias) in enumerate(values)]
    )


def attach_subtotal(
    df: DataFrame, measure: str, by: Sequence[str], name: str, *, zero: Column | None = None
) -> DataFrame:
    """Add ``name``: the sum of ``measure`` over rows sharing ``by``.

    Groups are matched with plain equality, so a row with a NULL in ``by``
    gets ``zero`` (0 by default) rather than its group's total.
    """
    present = None
    for c in by:
        present = F.col(c).isNotNull() if present is None else present & F.col(c).isNotNull()
    subtotals = df.where(present).groupBy(*by).agg(F.sum(measure).alias(name))
    fill = F.lit(0) if zero is None else zero
    joined = df.join(subtotals, list(by), "left")
    return joined.withColumn(name, F.when(present, F.col(name)).otherwise(fill))


def scalars(one_row: DataFrame) -> dict:
    """The values of a one-row global aggregate, fetched to the Spark driver (a handful of values)."""
    row = one_row.first()
    return {} if row is None else row.asDict()


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Put the values of a one-row aggregate on every row as typed literals."""
    values = scalars(one_row)
    return df.withColumns(
        {f.name: F.lit(values.get(f.name)).cast(f.dataType) for f in one_row.schema.fields}
    )
