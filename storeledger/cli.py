"""Command line: land new deliveries, rebuild the star and the reports, print the audit.

    spark-submit storeledger/cli.py --landed /data/landed --store /warehouse/sales

``--landed`` holds ``sales_wide.parquet`` (the wide table landed so far) and
``sale_files.parquet`` (deliveries); ``--store`` is a shared folder where
the published sets live. Running it again after a stop finishes the same
outputs without landing any delivery twice.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from storeledger.plans import refresh
from storeledger.sources.publish import TableStore
from storeledger.sources.tables import read_sale_files, read_sales_wide


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--landed", required=True, help="folder with sales_wide.parquet and sale_files.parquet")
    parser.add_argument("--store", required=True, help="shared folder for the published tables")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("storeledger-refresh").getOrCreate()
    store = TableStore(spark, args.store, catalog="")
    audit = refresh.refresh(store, read_sales_wide(spark, args.landed), read_sale_files(spark, args.landed))
    audit.show(truncate=False)


if __name__ == "__main__":
    main()
