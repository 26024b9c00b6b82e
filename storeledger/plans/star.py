"""The star schema: five content-keyed entity dimensions, a date dimension and the sales fact.

Everything starts from :func:`keyed_sales`, a narrow projection of the wide
table (clean text, hash keys, date key), so each dimension reads and hashes
only the columns it needs after Catalyst prunes the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.dates import date_key, weekday_name
from storeledger.functions.keys import content_key, key_text, packed_key
from storeledger.functions.text import clean_text
from storeledger.operators.numbering import materialize, number_sales
from storeledger.operators.relational import first_by_order
from storeledger.schemas import (
    CUSTOMER,
    DATE_COLUMNS,
    ENTITIES,
    PRODUCT,
    SALE_ORDER,
    SELLER,
    STORE,
    SUPPLIER,
    Entity,
)


def keyed_sales(wide: DataFrame) -> DataFrame:
    """Cleaned wide rows with the five entity keys and the date key added."""
    cleaned = clean_text(wide)
    return cleaned.select(
        "*",
        *[content_key(*e.identity_columns).alias(e.key) for e in ENTITIES],
        date_key(F.col("sale_date")).alias("date_key"),
    )


def pack_keys(keyed: DataFrame) -> DataFrame:
    """Keyed sales with the entity keys as bytes, for sorting and storing."""
    return keyed.withColumns({e.key: packed_key(e.key) for e in ENTITIES})


def unpack_keys(packed: DataFrame) -> DataFrame:
    """Undo :func:`pack_keys`."""
    return packed.withColumns({e.key: key_text(e.key) for e in ENTITIES})


#: Bytes of each entity key that put sales in order which agree in all source columns before the keys.
#: Of two different keys, fewer than one pair in 10^19 begins alike.
KEY_START = 8


def first_sales(keyed: DataFrame, entity: Entity, values: Sequence[tuple[str, str]]) -> DataFrame:
    """``values`` (source, alias) of each entity key's first sale in :data:`SALE_ORDER`.

    The other entities' keys decide only between sales that agree in all source
    columns before them, so their beginnings are compared, side by side.
    """
    keys = [e.key for e in ENTITIES]
    starts = F.concat(*[packed_key(F.substring(k, 1, 2 * KEY_START)) for k in keys if k != entity.key])
    at = SALE_ORDER.index(keys[0])
    order = [*SALE_ORDER[:at], "__keys", *SALE_ORDER[at + len(keys) :]]
    sales = keyed.withColumns({"__keys": starts, entity.key: packed_key(entity.key)})
    return first_by_order(sales, entity.key, order, values).withColumn(entity.key, key_text(entity.key))


def sales_facts(keyed: DataFrame) -> DataFrame:
    """Fact rows without the sale number: what every report aggregates.

    ``sale_date`` is kept for date arithmetic; ``date_key`` carries the same day.
    """
    return keyed.select(
        F.col("id").alias("source_row_id"),
        "date_key",
        "sale_date",
        "customer_key",
        "seller_key",
        "product_key",
        "store_key",
        "supplier_key",
        F.col("sale_customer_id").cast("bigint").alias("sale_customer_id"),
        F.col("sale_seller_id").cast("bigint").alias("sale_seller_id"),
        F.col("sale_product_id").cast("bigint").alias("sale_product_id"),
        F.col("sale_quantity").cast("int").alias("sale_quantity"),
        F.col("sale_total_price").cast("decimal(12,2)").alias("sale_total_price"),
        F.col("product_price").cast("decimal(12,2)").alias("product_price"),
    )


def fact_values() -> list[Column | str]:
    """The columns of the sales fact but its number, from keyed sales."""
    return [
        F.col("id").alias("source_row_id"),
        date_key(F.col("sale_date")).alias("date_key"),
        "customer_key",
        "seller_key",
        "product_key",
        "store_key",
        "supplier_key",
        F.col("sale_customer_id").cast("bigint").alias("sale_customer_id"),
        F.col("sale_seller_id").cast("bigint").alias("sale_seller_id"),
        F.col("sale_product_id").cast("bigint").alias("sale_product_id"),
        F.col("sale_quantity").cast("int").alias("sale_quantity"),
        F.col("sale_total_price").cast("decimal(12,2)").alias("sale_total_price"),
        F.col("product_price").cast("decimal(12,2)").alias("product_price"),
    ]


def fact_sales(keyed: DataFrame) -> DataFrame:
    """The sales fact: one row per wide row, numbered 1..n in :data:`SALE_ORDER`.

    Every fact column is a function of the ordering columns, so rows tied on
    the whole order are identical and any numbering among them gives the same
    table.
    """
    ordered = pack_keys(keyed.select(*SALE_ORDER))
    numbered = number_sales(ordered, SALE_ORDER, "sale_key")
    return unpack_keys(numbered).select("sale_key", *fact_values())


def identities(keyed: DataFrame, entity: Entity) -> DataFrame:
    """The entity's dimension without the attributes that differ from sale to sale.

    A key nearly always stands for one list of identity parts. The distinct
    lists are found by a plain aggregate that reads no other column; only keys
    with several lists take that of their first sale in :data:`SALE_ORDER`.
    """
    columns = [F.col(wide).alias(dim) for wide, dim in entity.identity]
    found = materialize(keyed.select(packed_key(entity.key).alias(entity.key), *columns).distinct())
    shared = materialize(found.groupBy(entity.key).count().where(F.col("count") > 1).select(entity.key))
    if not shared.isEmpty():
        sales = keyed.join(shared.withColumn(entity.key, key_text(entity.key)), entity.key, "left_semi")
        first = first_sales(sales, entity, entity.identity).withColumn(entity.key, packed_key(entity.key))
        found = found.join(shared, entity.key, "left_anti").unionByName(first)
    found = found.withColumn(entity.key, key_text(entity.key))
    types = dict(entity.types)
    return found.select(*[F.col(c).cast(types[c]).alias(c) if c in types else c for c in entity.columns if c in found.columns])


def entity_dimension(keyed: DataFrame, entity: Entity) -> DataFrame:
    """One row per entity key from its first sale in :data:`SALE_ORDER`.

    Ties in that order go to the non-identity attributes in output order and
    then the identity parts, ascending with NULLs first.
    """
    if not entity.attributes:
        return identities(keyed, entity)
    values = [(wide, dim) for wide, dim, _ in entity.attributes] + list(entity.identity)
    survivors = first_sales(keyed, entity, values)
    types = dict(entity.types)
    types.update({dim: type_ for _, dim, type_ in entity.attributes})
    return survivors.select(
        *[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in entity.columns]
    )


def dim_customers(keyed: DataFrame) -> DataFrame:
    return entity_dimension(keyed, CUSTOMER)


def dim_sellers(keyed: DataFrame) -> DataFrame:
    return entity_dimension(keyed, SELLER)


def dim_products(keyed: DataFrame) -> DataFrame:
    return entity_dimension(keyed, PRODUCT)


def dim_stores(keyed: DataFrame) -> DataFrame:
    return entity_dimension(keyed, STORE)


def dim_suppliers(keyed: DataFrame) -> DataFrame:
    return entity_dimension(keyed, SUPPLIER)


def dim_dates(wide: DataFrame) -> DataFrame:
    """One row per distinct non-NULL sale date, with calendar parts."""
    days = wide.select("sale_date").where(F.col("sale_date").isNotNull()).distinct()
    d = F.col("sale_date")
    cols = {
        "date_key": date_key(d),
        "date": d,
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "weekday": weekday_name(d),
    }
    return days.select(*[cols[name].cast(type_).alias(name) for name, type_ in DATE_COLUMNS])


def star_tables(wide: DataFrame, keyed: DataFrame | None = None) -> dict[str, DataFrame]:
    """All seven star tables from one wide table, keyed by published name.

    ``keyed`` may be a stored copy of :func:`keyed_sales` of ``wide`` so that
    the seven tables read it instead of cleaning and hashing again.
    """
    keyed = keyed_sales(wide) if keyed is None else keyed
    return dimensions(keyed) | {"fact_sales": fact_sales(keyed)}


def dimensions(keyed: DataFrame) -> dict[str, DataFrame]:
    """The six dimensions, keyed by published name."""
    return {
        "dim_customers": dim_customers(keyed),
        "dim_sellers": dim_sellers(keyed),
        "dim_products": dim_products(keyed),
        "dim_stores": dim_stores(keyed),
        "dim_suppliers": dim_suppliers(keyed),
        "dim_dates": dim_dates(keyed),
    }
