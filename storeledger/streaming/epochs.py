"""Exactly-once micro-batch output: per-epoch folders made visible by a ledger.

``foreachBatch`` may run a batch again after a restart. Every batch therefore
overwrites its own epoch folders and then its own ledger entry, so a replay
replaces rather than duplicates. Readers take only epochs present in the
ledger, so a batch's rows appear together or not at all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.session import path_exists


class EpochSink:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, table: str, epoch: int) -> str:
        return f"{self.root}/{table}/epoch={epoch}"

    def write(self, epoch: int, tables: dict[str, DataFrame]) -> None:
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(self.folder(name, epoch))
        entry = self.spark.createDataFrame([(int(epoch), sorted(tables))], "epoch bigint, tables array<string>")
        entry.coalesce(1).write.mode("overwrite").parquet(self.folder("_ledger", epoch))

    def committed(self) -> DataFrame:
        path = f"{self.root}/_ledger"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], "epoch bigint, tables array<string>")
        return self.spark.read.parquet(path).select(F.col("epoch").cast("bigint"), "tables")

    def read(self, table: str, schema: str) -> DataFrame:
        """Rows of ``table`` from committed epochs, with the epoch number."""
        path = f"{self.root}/{table}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], f"{schema}, epoch bigint")
        rows = self.spark.read.schema(f"{schema}, epoch bigint").parquet(path)
        return rows.join(self.committed().select("epoch"), "epoch").select(
            *[c for c in rows.columns if c != "epoch"], "epoch"
        )


def batch_writer(sink: EpochSink, build: Callable[[DataFrame, int], dict[str, DataFrame]]):
    """A ``foreachBatch`` function writing the tables ``build`` makes from each batch."""

    def write(batch: DataFrame, epoch: int) -> None:
        sink.write(epoch, build(batch, epoch))

    return write
