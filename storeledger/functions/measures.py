"""Aggregate expressions with exact decimal arithmetic.

Money is summed as decimal so that totals, subtotals and ranks do not depend
on summation order; it is cast to double only when a report is shaped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean(column: str | Column) -> Column:
    """Mean of the non-NULL values: exact sum as double over their count; NULL if none."""
    c = F.col(column) if isinstance(column, str) else column
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def varies(value: Column, other: Column) -> Column:
    """Whether ``value`` takes two different values over the rows that have both; exact, unlike a sum of squares."""
    paired = F.when(other.isNotNull(), value)
    return F.coalesce(F.min(paired) < F.max(paired), F.lit(False))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson coefficient over pairs with both values present.

    NULL with fewer than two pairs or with zero variance on either side
    (``corr`` would raise under ANSI mode instead).
    """
    xc = (F.col(x) if isinstance(x, str) else x).cast("double")
    yc = (F.col(y) if isinstance(y, str) else y).cast("double")
    squares = F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc))
    return F.when(varies(xc, yc) & varies(yc, xc), F.try_divide(F.regr_sxy(yc, xc), squares))
