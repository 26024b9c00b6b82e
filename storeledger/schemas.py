"""Schemas and entity declarations of the sales star.

The wide sales table is the landing format: one row per sale line with 50
nullable columns in a fixed order (CSV deliveries bind fields by position).
Entities are declared as data so that one builder produces every dimension.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The landed wide table, in delivery (positional) order.
WIDE_COLUMNS: list[tuple[str, str]] = [
    ("id", "int"),
    ("customer_first_name", "string"),
    ("customer_last_name", "string"),
    ("customer_age", "int"),
    ("customer_email", "string"),
    ("customer_country", "string"),
    ("customer_postal_code", "string"),
    ("customer_pet_type", "string"),
    ("customer_pet_name", "string"),
    ("customer_pet_breed", "string"),
    ("seller_first_name", "string"),
    ("seller_last_name", "string"),
    ("seller_email", "string"),
    ("seller_country", "string"),
    ("seller_postal_code", "string"),
    ("product_name", "string"),
    ("product_category", "string"),
    ("product_price", "decimal(10,2)"),
    ("product_quantity", "int"),
    ("sale_date", "date"),
    ("sale_customer_id", "int"),
    ("sale_seller_id", "int"),
    ("sale_product_id", "int"),
    ("sale_quantity", "int"),
    ("sale_total_price", "decimal(10,2)"),
    ("store_name", "string"),
    ("store_location", "string"),
    ("store_city", "string"),
    ("store_state", "string"),
    ("store_country", "string"),
    ("store_phone", "string"),
    ("store_email", "string"),
    ("pet_category", "string"),
    ("product_weight", "decimal(10,2)"),
    ("product_color", "string"),
    ("product_size", "string"),
    ("product_brand", "string"),
    ("product_material", "string"),
    ("product_description", "string"),
    ("product_rating", "decimal(3,2)"),
    ("product_reviews", "int"),
    ("product_release_date", "date"),
    ("product_expiry_date", "date"),
    ("supplier_name", "string"),
    ("supplier_contact", "string"),
    ("supplier_email", "string"),
    ("supplier_phone", "string"),
    ("supplier_address", "string"),
    ("supplier_city", "string"),
    ("supplier_country", "string"),
]

WIDE_NAMES: list[str] = [name for name, _ in WIDE_COLUMNS]


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"{name} {type_}" for name, type_ in columns)


_SIMPLE_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
}


def spark_type(name: str) -> T.DataType:
    """Spark type of a simple type name such as ``int`` or ``decimal(10,2)``."""
    if name.startswith("decimal("):
        precision, scale = name[len("decimal(") : -1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(name, spark_type(type_), True) for name, type_ in columns])


WIDE_SCHEMA: T.StructType = struct_of(WIDE_COLUMNS)


@dataclass(frozen=True)
class Entity:
    """An entity dimension keyed by the hash of its identity parts.

    ``identity`` lists (wide column, dimension column) in hash order.
    ``attributes`` lists (wide column, dimension column, type) of values that
    sit outside the identity and are taken from one surviving sale.
    ``columns`` is the dimension's output order.
    """

    name: str
    key: str
    identity: tuple[tuple[str, str], ...]
    attributes: tuple[tuple[str, str, str], ...]
    columns: tuple[str, ...]
    types: tuple[tuple[str, str], ...] = ()

    @property
    def identity_columns(self) -> list[str]:
        return [wide for wide, _ in self.identity]


CUSTOMER = Entity(
    name="customer",
    key="customer_key",
    identity=(
        ("sale_customer_id", "source_customer_id"),
        ("customer_first_name", "first_name"),
        ("customer_last_name", "last_name"),
        ("customer_email", "email"),
        ("customer_country", "country"),
        ("customer_postal_code", "postal_code"),
        ("customer_pet_type", "pet_type"),
        ("customer_pet_name", "pet_name"),
        ("customer_pet_breed", "pet_breed"),
        ("pet_category", "pet_category"),
    ),
    attributes=(("customer_age", "age", "int"),),
    columns=(
        "customer_key", "source_customer_id", "first_name", "last_name", "age", "email",
        "country", "postal_code", "pet_type", "pet_name", "pet_breed", "pet_category",
    ),
    types=(("source_customer_id", "bigint"),),
)

SELLER = Entity(
    name="seller",
    key="seller_key",
    identity=(
        ("sale_seller_id", "source_seller_id"),
        ("seller_first_name", "first_name"),
        ("seller_last_name", "last_name"),
        ("seller_email", "email"),
        ("seller_country", "country"),
        ("seller_postal_code", "postal_code"),
    ),
    attributes=(),
    columns=("seller_key", "source_seller_id", "first_name", "last_name", "email", "country", "postal_code"),
    types=(("source_seller_id", "bigint"),),
)

PRODUCT = Entity(
    name="product",
    key="product_key",
    identity=(
        ("sale_product_id", "source_product_id"),
        ("product_name", "name"),
        ("product_category", "category"),
        ("product_brand", "brand"),
        ("product_material", "material"),
        ("product_color", "color"),
        ("product_size", "size"),
        ("pet_category", "pet_category"),
    ),
    attributes=(
        ("product_price", "price", "decimal(12,2)"),
        ("product_quantity", "stock_quantity", "int"),
        ("product_weight", "weight", "decimal(12,2)"),
        ("product_description", "description", "string"),
        ("product_rating", "rating", "decimal(3,2)"),
        ("product_reviews", "reviews", "int"),
        ("product_release_date", "release_date", "date"),
        ("product_expiry_date", "expiry_date", "date"),
    ),
    columns=(
        "product_key", "source_product_id", "name", "category", "pet_category", "price",
        "stock_quantity", "weight", "color", "size", "brand", "material", "description",
        "rating", "reviews", "release_date", "expiry_date",
    ),
    types=(("source_product_id", "bigint"),),
)

STORE = Entity(
    name="store",
    key="store_key",
    identity=(
        ("store_name", "name"),
        ("store_location", "location"),
        ("store_city", "city"),
        ("store_state", "state"),
        ("store_country", "country"),
        ("store_phone", "phone"),
        ("store_email", "email"),
    ),
    attributes=(),
    columns=("store_key", "name", "location", "city", "state", "country", "phone", "email"),
)

SUPPLIER = Entity(
    name="supplier",
    key="supplier_key",
    identity=(
        ("supplier_name", "name"),
        ("supplier_contact", "contact"),
        ("supplier_email", "email"),
        ("supplier_phone", "phone"),
        ("supplier_address", "address"),
        ("supplier_city", "city"),
        ("supplier_country", "country"),
    ),
    attributes=(),
    columns=("supplier_key", "name", "contact", "email", "phone", "address", "city", "country"),
)

ENTITIES: tuple[Entity, ...] = (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER)

# Total order of sale rows that numbers the fact (ascending, NULLs first):
# the source columns first, then the five entity keys and the unit price.
SALE_ORDER: list[str] = [
    "id", "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id",
    "sale_quantity", "sale_total_price",
    "customer_key", "seller_key", "product_key", "store_key", "supplier_key",
    "product_price",
]

FACT_COLUMNS: list[tuple[str, str]] = [
    ("sale_key", "bigint"),
    ("source_row_id", "int"),
    ("date_key", "int"),
    ("customer_key", "string"),
    ("seller_key", "string"),
    ("product_key", "string"),
    ("store_key", "string"),
    ("supplier_key", "string"),
    ("sale_customer_id", "bigint"),
    ("sale_seller_id", "bigint"),
    ("sale_product_id", "bigint"),
    ("sale_quantity", "int"),
    ("sale_total_price", "decimal(12,2)"),
    ("product_price", "decimal(12,2)"),
]

DATE_COLUMNS: list[tuple[str, str]] = [
    ("date_key", "int"),
    ("date", "date"),
    ("year", "int"),
    ("quarter", "int"),
    ("month", "int"),
    ("day", "int"),
    ("weekday", "string"),
]

STAR_TABLES: tuple[str, ...] = (
    "dim_customers", "dim_sellers", "dim_products", "dim_stores", "dim_suppliers",
    "dim_dates", "fact_sales",
)

# Report schemas (column, type, nullable) and their stored sort keys.
REPORT_SCHEMAS: dict[str, list[tuple[str, str, bool]]] = {
    "report_product_sales": [
        ("product_key", "string", False),
        ("source_product_id", "bigint", True),
        ("product_name", "string", True),
        ("product_category", "string", True),
        ("pet_category", "string", True),
        ("product_brand", "string", True),
        ("total_quantity_sold", "bigint", False),
        ("total_revenue", "double", False),
        ("avg_rating", "double", True),
        ("reviews_count", "bigint", True),
        ("product_sales_rank", "bigint", False),
        ("category_total_revenue", "double", False),
    ],
    "report_customer_sales": [
        ("customer_key", "string", False),
        ("source_customer_id", "bigint", True),
        ("customer_full_name", "string", False),
        ("customer_country", "string", True),
        ("total_purchase_amount", "double", False),
        ("orders_count", "bigint", False),
        ("average_order_value", "double", True),
        ("customer_sales_rank", "bigint", False),
        ("country_customer_count", "bigint", False),
    ],
    "report_time_sales": [
        ("period_start", "date", False),
        ("year", "int", False),
        ("month", "int", False),
        ("total_revenue", "double", False),
        ("total_quantity_sold", "bigint", False),
        ("orders_count", "bigint", False),
        ("average_order_value", "double", True),
        ("previous_month_revenue", "double", True),
        ("revenue_delta", "double", True),
        ("yearly_total_revenue", "double", False),
    ],
    "report_store_sales": [
        ("store_key", "string", False),
        ("store_name", "string", True),
        ("store_city", "string", True),
        ("store_state", "string", True),
        ("store_country", "string", True),
        ("total_revenue", "double", False),
        ("orders_count", "bigint", False),
        ("average_order_value", "double", True),
        ("store_sales_rank", "bigint", False),
        ("city_revenue", "double", False),
        ("country_revenue", "double", False),
    ],
    "report_supplier_sales": [
        ("supplier_key", "string", False),
        ("supplier_name", "string", True),
        ("supplier_city", "string", True),
        ("supplier_country", "string", True),
        ("total_revenue", "double", False),
        ("total_quantity_sold", "bigint", False),
        ("average_product_price", "double", True),
        ("supplier_sales_rank", "bigint", False),
        ("country_revenue", "double", False),
    ],
    "report_product_quality": [
        ("product_key", "string", False),
        ("source_product_id", "bigint", True),
        ("product_name", "string", True),
        ("product_category", "string", True),
        ("rating", "double", True),
        ("reviews_count", "bigint", True),
        ("total_quantity_sold", "bigint", False),
        ("total_revenue", "double", False),
        ("highest_rating_rank", "bigint", False),
        ("lowest_rating_rank", "bigint", False),
        ("reviews_rank", "bigint", False),
        ("rating_sales_correlation", "double", True),
    ],
}

REPORT_SORT_KEYS: dict[str, list[str]] = {
    "report_product_sales": ["product_sales_rank", "product_key"],
    "report_customer_sales": ["customer_sales_rank", "customer_key"],
    "report_time_sales": ["year", "month"],
    "report_store_sales": ["store_sales_rank", "store_key"],
    "report_supplier_sales": ["supplier_sales_rank", "supplier_key"],
    "report_product_quality": ["highest_rating_rank", "product_key"],
}

REPORT_TABLES: tuple[str, ...] = tuple(REPORT_SCHEMAS)
