"""Plan properties: built-in expressions only, pruned scans, and no one-task sort of sale rows."""

import pytest

from storeledger.plans import questions, reports, sales_analytics, star
from storeledger.plans.inputs import LazyStar
from storeledger.sources.tables import read_sales_wide


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [questions.report_product_sales, questions.report_store_sales, questions.top_customers, sales_analytics.weekday_sales],
)
def test_no_python_evaluation(spark, data_dir, query):
    plan = executed(query(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = executed(sales_analytics.weekday_sales(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "sale_date" in scan and "sale_total_price" in scan and "product_description" not in scan


def test_distributed_fact_numbering_has_no_single_partition_sort(spark, data_dir):
    fact = star.fact_sales(LazyStar(spark, f"{data_dir}/sf0.001").keyed)
    plan = executed(fact)
    # The only single-partition exchange allowed is the per-partition offsets table (one row per partition).
    single = [line for line in plan.splitlines() if "SinglePartition" in line]
    assert len(single) <= 1
    assert fact.count() == fact.select("sale_key").distinct().count()


@pytest.mark.parametrize(
    "build",
    [
        lambda s: reports.report_product_sales(s.facts, s.dim_products),
        lambda s: reports.report_customer_sales(s.facts, s.customer_identities),
        lambda s: reports.report_store_sales(s.facts, s.dim_stores),
        lambda s: reports.report_supplier_sales(s.facts, s.dim_suppliers, top=5),
        lambda s: reports.report_product_quality(s.facts, s.dim_products),
    ],
)
def test_reports_read_the_wide_table_twice_at_most(spark, data_dir, build):
    wide = read_sales_wide(spark, f"{data_dir}/sf0.001")
    rows_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    source = LazyStar(spark, "")
    source.wide = wide.mapInArrow(counted, wide.schema)
    assert build(source).count() > 0
    assert rows_read.value <= 2 * wide.count()


@pytest.mark.parametrize("query", ["pet_category_sales", "revenue_cube", "category_month_pivot"])
def test_category_reports_dont_read_what_drifts_from_sale_to_sale(spark, data_dir, query):
    plan = getattr(sales_analytics, query)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "product_description" not in plan
    assert "product_rating" not in plan
