"""One master key for sellers, products, stores and suppliers that differ only in spelling."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.operators.numbering import materialize
from storeledger.plans.inputs import LazyStar
from storeledger.schemas import PRODUCT, SELLER, STORE, SUPPLIER

ENTITIES_WITH_MASTERS = (SELLER, PRODUCT, STORE, SUPPLIER)

#: Runs of the characters that Unicode calls white space.
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def comparison_text(text: str | None) -> str | None:
    """What all spellings of a text have in common: case, Unicode form and extra white space don't count.

    Letters are decomposed before and after full case folding, as folding can
    both need and make decomposed ones. Text without anything else is None.
    """
    if text is None:
        return None
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())
    return _WHITE_SPACE.sub(" ", folded).strip(" ") or None


def master_keys(keyed: DataFrame) -> DataFrame:
    """For each key: its master, the number of keys that share it, and its sale rows.

    Of the keys whose identity parts compare equal, the one with most sale rows
    is the master, or the smallest of several. A missing part equals a missing part only.
    """

    def compare(parts: pd.Series) -> pd.Series:
        return parts.map(lambda held: [comparison_text(part) for part in held])

    texts = T.ArrayType(T.StringType())
    entities = [
        F.struct(
            F.lit(e.name).alias("entity"),
            F.col(e.key).alias("entity_key"),
            F.array(*[F.col(c).cast("string") for c in e.identity_columns]).alias("parts"),
        )
        for e in ENTITIES_WITH_MASTERS
    ]
    rows = keyed.select(F.inline(F.array(*entities)))
    # Counting needs no sort, so a task holds each key once and not all its sales. Few keys have several lists of parts.
    counted = rows.groupBy("entity", "entity_key", "parts").agg(F.count("*").alias("sale_rows"))
    keys = counted.groupBy("entity", "entity_key").agg(F.sum("sale_rows").alias("sale_rows"), F.min("parts").alias("parts"))
    # A digest of the parts stands for them; JSON keeps a missing part apart from any text.
    spelling = F.sha2(F.to_json(F.pandas_udf(compare, texts)("parts")), 256)
    keys = materialize(keys.select("entity", "entity_key", "sale_rows", spelling.alias("spelling")))
    groups = keys.groupBy("entity", "spelling").agg(
        F.min(F.struct(-F.col("sale_rows"), F.col("entity_key"))).getField("entity_key").alias("master_key"),
        F.count("*").alias("variant_count"),
    )
    return keys.join(groups, ["entity", "spelling"]).select("entity", "entity_key", "master_key", "variant_count", "sale_rows")


def spelling_variant_keys(spark: SparkSession, folder: str) -> DataFrame:
    return master_keys(LazyStar(spark, folder).keyed)
