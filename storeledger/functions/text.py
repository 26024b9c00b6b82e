"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def clean_text_column(column: Column) -> Column:
    """Strip U+0020 spaces at both ends; an empty result becomes NULL.

    Spark's ``trim`` removes only the space character, so tabs, other white
    space, case and Unicode form are kept as delivered.
    """
    trimmed = F.trim(column)
    return F.when(trimmed != F.lit(""), trimmed)


def clean_text(df: DataFrame) -> DataFrame:
    """Clean every string column of ``df`` in one projection, keeping order, names and types."""
    return df.select(
        *[
            clean_text_column(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
