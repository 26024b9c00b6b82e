"""Reading the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.schemas import WIDE_COLUMNS

#: How long tables are written: keys that return often are stored once for each row group, and hex text takes half its length.
COMPACT_PARQUET = {"compression": "zstd", "parquet.dictionary.page.size": str(4 << 20)}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def conform_wide(df: DataFrame) -> DataFrame:
    """The 50 wide columns in landing order and types."""
    return df.select(*[F.col(name).cast(type_).alias(name) for name, type_ in WIDE_COLUMNS])


def read_sales_wide(spark: SparkSession, folder: str) -> DataFrame:
    return conform_wide(read_table(spark, folder, "sales_wide"))


def fills_cores(df: DataFrame) -> bool:
    """Whether a scan yields a partition for each core of the cluster at least."""
    return df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A large table already scans in many splits and is returned as is; a file
    with one huge row group scans in one task, and the per-row cleaning and
    hashing after it would run on one core without this.
    """
    return df if fills_cores(df) else df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def read_sale_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sale_files")


def read_product_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_snapshot")
