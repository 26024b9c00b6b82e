"""A star assembled lazily from a folder holding the landed wide table.

Reports only need the fact's keys and measures, so the lazy fact leaves out
the sale number and its global sort; Catalyst prunes every column a report
does not read all the way down to the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from storeledger.plans import star
from storeledger.schemas import CUSTOMER, PRODUCT
from storeledger.sources.tables import read_sales_wide, spread


class LazyStar:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def wide(self) -> DataFrame:
        return spread(read_sales_wide(self.spark, self.folder))

    @cached_property
    def keyed(self) -> DataFrame:
        return star.keyed_sales(self.wide)

    @cached_property
    def facts(self) -> DataFrame:
        return star.sales_facts(self.keyed)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return star.dim_customers(self.keyed)

    @cached_property
    def customer_identities(self) -> DataFrame:
        """The customer dimension without age."""
        return star.identities(self.keyed, CUSTOMER)

    @cached_property
    def product_identities(self) -> DataFrame:
        """The product dimension without what drifts from sale to sale."""
        return star.identities(self.keyed, PRODUCT)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return star.dim_sellers(self.keyed)

    @cached_property
    def dim_products(self) -> DataFrame:
        return star.dim_products(self.keyed)

    @cached_property
    def dim_stores(self) -> DataFrame:
        return star.dim_stores(self.keyed)

    @cached_property
    def dim_suppliers(self) -> DataFrame:
        return star.dim_suppliers(self.keyed)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return star.dim_dates(self.wide)
