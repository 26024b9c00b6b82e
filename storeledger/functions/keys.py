"""Content-hash surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between identity parts inside the hashed text.
KEY_SEPARATOR = "||"


def packed_key(key: str | Column) -> Column:
    """The 32 bytes that a content key spells out. They sort as the key does and take half its room."""
    return F.unhex(key)


def key_text(packed: str | Column) -> Column:
    """The content key of :func:`packed_key`."""
    return F.lower(F.hex(packed))


def content_key(*parts: str | Column) -> Column:
    """Lower-case hex SHA-256 of the parts as text joined by ``||``; NULL reads as ''.

    Integers render in plain decimal. The separator is not escaped, so part
    lists that differ only in where ``||`` falls hash alike (see the
    key-collision audit).
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    text = F.concat_ws(KEY_SEPARATOR, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
    return F.sha2(text, 256)
