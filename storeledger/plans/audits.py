"""Data-quality audits of the landed wide table and its keys.

All audits are aggregates over the whole table; wide rows are compared
null-safely and byte for byte (no cleaning) where the raw table is audited.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.operators.relational import mark_copies
from storeledger.plans.inputs import LazyStar
from storeledger.schemas import ENTITIES, WIDE_NAMES
from storeledger.session import scratch_path
from storeledger.sources.publish import Output, TableStore
from storeledger.sources.tables import read_sales_wide

# ------------------------------------------------------------- profiling


def data_quality_profile_from(wide: DataFrame) -> DataFrame:
    """One row per column: NULLs, blanks, padded values and exact distinct values.

    Counts for all columns come from one pass; distinct counts from one
    aggregate over (column, value) pairs, so no per-column job runs.
    """
    fields = wide.schema.fields
    counts = []
    for f in fields:
        c = F.col(f.name)
        counts.append(F.count(F.when(c.isNull(), 1)).alias(f"n__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            blank = F.trim(c) == F.lit("")
            counts.append(F.count(F.when(blank, 1)).alias(f"b__{f.name}"))
            padded = ~blank & (c.startswith(" ") | c.endswith(" "))
            counts.append(F.count(F.when(padded, 1)).alias(f"p__{f.name}"))
    counts.append(F.count(F.lit(1)).alias("__rows"))
    totals = wide.agg(*counts)
    stacked = totals.select(
        "__rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.lit(i + 1).alias("column_position"),
                        F.col(f"n__{f.name}").alias("null_count"),
                        (F.col(f"b__{f.name}") if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint")).alias("blank_count"),
                        (F.col(f"p__{f.name}") if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint")).alias("padded_count"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("c"),
    ).select("c.*", F.col("__rows").alias("row_count"))
    # Values as text keyed by column: distinct text equals distinct value for these types.
    pairs = wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value")) for f in fields])
        ).alias("p")
    ).select("p.*").where(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    profile = stacked.join(distinct, "column_name", "left")
    return profile.select(
        "column_name",
        F.col("column_position").cast("int"),
        F.col("row_count").cast("bigint"),
        F.col("null_count").cast("bigint"),
        F.col("blank_count").cast("bigint"),
        F.col("padded_count").cast("bigint"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
    )


def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return data_quality_profile_from(read_sales_wide(spark, folder))


# ----------------------------------------------------------- duplicates


def duplicate_sale_rows_from(wide: DataFrame) -> DataFrame:
    """Rows occurring more than once (all 50 columns equal, NULL equal to NULL), with their count.

    Only rows that may have a copy are grouped.
    """
    marked = mark_copies(wide.select(*WIDE_NAMES), "copied")
    grouped = marked.where("copied").groupBy(*WIDE_NAMES).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") > 1)


def duplicate_sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_sale_rows_from(read_sales_wide(spark, folder))


def deduplicate_sales_wide_from(wide: DataFrame) -> DataFrame:
    """One row per distinct wide row. Rows that surely have no copy stay where they are."""
    marked = mark_copies(wide.select(*WIDE_NAMES), "copied")
    single, copied = (marked.where(kind).drop("copied") for kind in ("not copied", "copied"))
    return single.unionByName(copied.distinct())


def publish_deduplicated(store: TableStore, wide: DataFrame) -> DataFrame:
    """Write the de-duplicated wide table and return it as written."""
    store.publish("landed", {"sales_wide_deduplicated": Output(deduplicate_sales_wide_from(wide))})
    return store.read("landed", "sales_wide_deduplicated")


def deduplicate_sales_wide(spark: SparkSession, folder: str) -> DataFrame:
    return publish_deduplicated(TableStore(spark, scratch_path(spark, "store")), read_sales_wide(spark, folder))


# ------------------------------------------------------------ key audits

CUSTOMER_DRIFT = ["customer_age"]
PRODUCT_DRIFT = [
    "product_price", "product_quantity", "product_weight", "product_description", "product_rating",
    "product_reviews", "product_release_date", "product_expiry_date",
]


def dimension_drift_audit_from(keyed: DataFrame) -> DataFrame:
    """Per attribute outside an identity: keys holding several values, and the most values of one key."""

    def unpivot(entity: str, key: str, attributes: list[str]) -> DataFrame:
        return keyed.select(
            F.lit(entity).alias("entity"),
            F.col(key).alias("entity_key"),
            F.explode(
                F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes])
            ).alias("a"),
        ).select("entity", "entity_key", "a.attribute", "a.value")

    values = unpivot("customer", "customer_key", CUSTOMER_DRIFT).unionByName(
        unpivot("product", "product_key", PRODUCT_DRIFT)
    )
    per_key = values.distinct().groupBy("entity", "attribute", "entity_key").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("entity", "attribute").agg(
        F.count(F.when(F.col("n") > 1, 1)).alias("keys_with_drift"),
        F.max("n").cast("bigint").alias("max_values"),
    )


def dimension_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_drift_audit_from(LazyStar(spark, folder).keyed)


def source_id_key_conflicts_from(keyed: DataFrame) -> DataFrame:
    """Source customer and product ids that map to two or more content keys."""

    def conflicts(entity: str, source: str, key: str) -> DataFrame:
        return (
            keyed.where(F.col(source).isNotNull())
            .groupBy(F.col(source).cast("bigint").alias("source_id"))
            .agg(F.count_distinct(key).alias("key_count"), F.count(F.lit(1)).alias("row_count"))
            .where(F.col("key_count") >= 2)
            .select(F.lit(entity).alias("entity"), "source_id", "key_count", "row_count")
        )

    return conflicts("customer", "sale_customer_id", "customer_key").unionByName(
        conflicts("product", "sale_product_id", "product_key")
    )


def source_id_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return source_id_key_conflicts_from(LazyStar(spark, folder).keyed)


def key_collision_audit_from(keyed: DataFrame) -> DataFrame:
    """Entity keys produced by more than one distinct list of identity values."""

    def collisions(entity) -> DataFrame:
        parts = F.struct(*[F.col(c) for c in entity.identity_columns]).alias("parts")
        lists = keyed.select(F.col(entity.key).alias("entity_key"), parts).distinct()
        return (
            lists.groupBy("entity_key")
            .agg(F.count(F.lit(1)).alias("part_lists"))
            .where(F.col("part_lists") > 1)
            .select(F.lit(entity.name).alias("entity"), "entity_key", "part_lists")
        )

    return reduce(DataFrame.unionByName, [collisions(e) for e in ENTITIES])


def key_collision_audit(spark: SparkSession, folder: str) -> DataFrame:
    return key_collision_audit_from(LazyStar(spark, folder).keyed)
