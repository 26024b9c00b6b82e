"""Streaming jobs: monthly revenue, continuous landing and daily store revenue.

Each job reads its source with Structured Streaming, keeps progress in a
checkpoint folder, and writes through :class:`storeledger.streaming.epochs.EpochSink`.
Started again with the same folders, a job resumes where it stopped; the
final tables equal those of one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.functions.keys import content_key
from storeledger.functions.text import clean_text
from storeledger.operators.numbering import materialize, write_compressed
from storeledger.operators.relational import attach_scalar, first_by_order
from storeledger.schemas import STORE, WIDE_COLUMNS, WIDE_NAMES, WIDE_SCHEMA, ddl
from storeledger.session import scratch_path
from storeledger.sources import csv_files
from storeledger.streaming.epochs import EpochSink, batch_writer

SALE_FILES_DDL = "path string, arrived_at timestamp, content string"
GOOD_DDL = ddl(WIDE_COLUMNS) + ", source_path string, record_number int"
BAD_DDL = "source_path string, record_number int, record string, reason string"
MONTHLY_DDL = "year int, month int, revenue decimal(22,2), quantity bigint, orders bigint"
DAILY_DDL = "store_key string, sale_date date, revenue decimal(22,2), orders bigint"
LATE_DDL = "batch_id bigint, dropped_late bigint"
# A record is dropped when its day is more than this many days before the latest day seen earlier.
CLOSE_AFTER_DAYS = 7
# A batch costs seconds whatever it holds, so waiting deliveries are taken together.
FILES_PER_BATCH = 1000


def _run(stream_writer, checkpoint: str) -> None:
    """Process everything available now, keeping progress in ``checkpoint``."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- monthly


def monthly_revenue_stream(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Monthly revenue, units and orders kept up to date as wide-table files arrive.

    ``source`` is a folder of Parquet files, or a pattern for folders and files. A
    streaming aggregate in complete mode: its state (one row per month)
    lives in the checkpoint, so a restart continues the counts without
    counting a row twice. Returns the latest committed result.
    """
    rows = spark.readStream.schema(WIDE_SCHEMA).parquet(source)
    dated = rows.where(F.col("sale_date").isNotNull())
    months = dated.groupBy(
        F.year("sale_date").cast("int").alias("year"), F.month("sale_date").cast("int").alias("month")
    ).agg(
        F.sum("sale_total_price").cast("decimal(22,2)").alias("revenue"),
        F.sum(F.col("sale_quantity").cast("bigint")).alias("quantity"),
        F.count(F.lit(1)).alias("orders"),
    )
    sink = EpochSink(spark, out)
    writer = months.writeStream.outputMode("complete").foreachBatch(
        batch_writer(sink, lambda batch, epoch: {"monthly": batch})
    )
    _run(writer, checkpoint)
    return monthly_result(sink)


def monthly_result(sink: EpochSink) -> DataFrame:
    result = sink.read("monthly", MONTHLY_DDL)
    latest = result.agg(F.max("epoch").alias("epoch"))
    return result.join(F.broadcast(latest), "epoch").select(
        "year",
        "month",
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("quantity").alias("total_quantity_sold"),
        F.col("orders").alias("orders_count"),
    )


# ---------------------------------------------------------------- landing


def delivery_stream(spark: SparkSession, deliveries: str) -> DataFrame:
    """Deliveries (path, arrived_at, content) as files appear in ``deliveries``, oldest first."""
    return (
        spark.readStream.schema(SALE_FILES_DDL)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .option("latestFirst", "false")
        .parquet(deliveries)
    )


def landing_stream(spark: SparkSession, deliveries: str, out: str, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Land arriving CSV deliveries into good and quarantined records, each path exactly once.

    Paths already landed by an earlier committed epoch are skipped, so a
    delivery repeated under the same path does not land twice; identical
    content under a new path lands again. Records are parsed once. Returns (good, quarantined).
    """
    sink = EpochSink(spark, out)

    def build(batch: DataFrame, epoch: int) -> dict[str, DataFrame]:
        earlier = sink.read("files", "source_path string").where(F.col("epoch") < epoch).select(
            F.col("source_path").alias("path")
        )
        fresh = csv_files.csv_deliveries(batch).join(earlier, "path", "left_anti")
        fresh = first_by_order(fresh, "path", ["arrived_at"], [(c, c) for c in ("arrived_at", "content")])
        good, bad = csv_files.split_parsed(write_compressed(csv_files.parse_files(fresh)))
        return {"good": good, "quarantine": bad, "files": fresh.select(F.col("path").alias("source_path"))}

    _run(delivery_stream(spark, deliveries).writeStream.foreachBatch(batch_writer(sink, build)), checkpoint)
    return landed_result(sink)


def landed_result(sink: EpochSink) -> tuple[DataFrame, DataFrame]:
    good = sink.read("good", GOOD_DDL).drop("epoch")
    bad = sink.read("quarantine", BAD_DDL).drop("epoch")
    return good, bad


# ------------------------------------------------------------- daily store


def daily_store_revenue_stream(
    spark: SparkSession, deliveries: str, out: str, checkpoint: str, close_after_days: int = CLOSE_AFTER_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Daily revenue per store from arriving deliveries, closing days a week behind.

    A record is late, and dropped, when its sale day is more than
    ``close_after_days`` before the latest sale day of the files that arrived
    earlier, be it in the same batch; days that far behind are closed. The
    latest day seen is kept per epoch in the exactly-once sink, so the rule
    holds across restarts. (Spark's own watermark judges late rows one batch
    later than this rule and is only guaranteed in one direction, so it is
    not used here.) Returns (daily revenue, dropped-late counts per batch).
    """
    sink = EpochSink(spark, out)

    def build(batch: DataFrame, epoch: int) -> dict[str, DataFrame]:
        file = F.struct("arrived_at", "source_path").alias("file")
        good = csv_files.parse_files(batch).where(F.col("problem").isNull() & F.col("sale_date").isNotNull())
        events = materialize(
            clean_text(good.select(*WIDE_NAMES, file)).select(
                "file", content_key(*STORE.identity_columns).alias("store_key"), "sale_date", "sale_total_price"
            )
        )
        earlier = sink.read("days_seen", "latest_day date").where(F.col("epoch") < epoch)
        # A row for each file of the batch.
        files = events.groupBy("file").agg(F.max("sale_date").alias("latest_day"))
        before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
        files = attach_scalar(files, earlier.agg(F.max("latest_day").alias("seen"))).select(
            F.col("file").alias("__file"),
            F.date_sub(F.greatest("seen", F.max("latest_day").over(before)), close_after_days).alias("horizon"),
        )
        judged = events.join(F.broadcast(files), F.col("file").eqNullSafe(F.col("__file"))).withColumn(
            "late", F.coalesce(F.col("sale_date") < F.col("horizon"), F.lit(False))
        )
        kept = judged.where(~F.col("late")).groupBy("store_key", "sale_date").agg(
            F.sum("sale_total_price").cast("decimal(22,2)").alias("revenue"), F.count(F.lit(1)).alias("orders")
        )
        dropped = judged.agg(
            F.lit(epoch).cast("bigint").alias("batch_id"), F.count(F.when(F.col("late"), 1)).alias("dropped_late")
        )
        seen = events.agg(F.max("sale_date").alias("latest_day")).where(F.col("latest_day").isNotNull())
        return {"daily": kept, "late": dropped, "days_seen": seen}

    _run(delivery_stream(spark, deliveries).writeStream.foreachBatch(batch_writer(sink, build)), checkpoint)
    return daily_result(sink), sink.read("late", LATE_DDL).drop("epoch")


def daily_result(sink: EpochSink) -> DataFrame:
    """Revenue and kept records per (store, day), summed over committed epochs."""
    updates = sink.read("daily", DAILY_DDL)
    return updates.groupBy("store_key", "sale_date").agg(
        F.sum("revenue").cast("double").alias("total_revenue"), F.sum("orders").cast("bigint").alias("orders_count")
    )


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals streamed from the landed wide table of ``folder``."""
    # A stream takes a plain path for a folder. As a pattern, it may name a single file as well.
    table = f"{folder.rstrip('/')}/{{sales_wide}}.parquet"
    return monthly_revenue_stream(
        spark, table, scratch_path(spark, "monthly"), scratch_path(spark, "monthly-checkpoint")
    )
