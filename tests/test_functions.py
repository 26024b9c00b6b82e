import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from storeledger.functions.dates import date_key, parse_date_text, weekday_name, weekday_number
from storeledger.functions.keys import content_key
from storeledger.functions.measures import mean, pearson
from storeledger.functions.text import clean_text


def test_clean_text_strips_spaces_only(spark):
    df = spark.createDataFrame([(" a ",), ("",), ("  ",), ("\t",), ("b\t ",), (None,)], "s string")
    assert [r.s for r in clean_text(df).collect()] == ["a", None, None, "\t", "b\t", None]


def test_clean_text_keeps_other_columns_and_order(spark):
    df = spark.createDataFrame([(1, " x ", Decimal("1.50"))], "n int, s string, d decimal(10,2)")
    out = clean_text(df)
    assert out.columns == ["n", "s", "d"]
    assert out.schema == df.schema
    assert out.collect()[0] == (1, "x", Decimal("1.50"))


def test_clean_text_twice_changes_nothing(spark):
    df = spark.createDataFrame([(" a  b ",), ("  ",), (" é ",)], "s string")
    once = clean_text(df).collect()
    assert clean_text(clean_text(df)).collect() == once


def test_content_key_matches_known_hash(spark):
    df = spark.createDataFrame([(1, "Ann", None)], "a int, b string, c string")
    key = df.select(content_key("a", "b", "c").alias("k")).collect()[0].k
    assert key == "2f7d3ff96c6d280e05cdaf961b4fff7600452625dfe1f5e6e5d7d2d40b448d76"


def test_content_key_is_never_null(spark):
    df = spark.createDataFrame([(None, None)], "a int, b string")
    key = df.select(content_key("a", "b").alias("k")).collect()[0].k
    assert key is not None and len(key) == 64


def test_date_parts(spark):
    df = spark.createDataFrame([(datetime.date(2021, 5, 14),), (None,)], "d date")
    rows = df.select(
        date_key(F.col("d")).alias("k"), weekday_name(F.col("d")).alias("w"), weekday_number(F.col("d")).alias("n")
    ).collect()
    assert rows[0] == (20210514, "Fri", 5)
    assert rows[1] == (None, None, None)


def test_parse_date_text(spark):
    df = spark.createDataFrame([("2021-05-14",), ("5/14/2021",), ("2/30/2021",), ("2021-5-14",), ("x",)], "t string")
    got = [r.d for r in df.select(parse_date_text(F.col("t")).alias("d")).collect()]
    assert got == [datetime.date(2021, 5, 14), datetime.date(2021, 5, 14), None, None, None]


def test_pearson_example_and_degenerate_cases(spark):
    pairs = spark.createDataFrame([(1.0, 1.0), (2.0, 5.0), (4.0, 6.0), (None, 9.0)], "x double, y double")
    value = pairs.agg(pearson("x", "y").alias("r")).collect()[0].r
    assert abs(value - 0.8660254037844386) < 1e-12
    flat = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0)], "x double, y double")
    assert flat.agg(pearson("x", "y").alias("r")).collect()[0].r is None
    single = spark.createDataFrame([(1.0, 3.0)], "x double, y double")
    assert single.agg(pearson("x", "y").alias("r")).collect()[0].r is None


def test_mean_skips_nulls(spark):
    df = spark.createDataFrame([(Decimal("2.00"),), (None,), (Decimal("4.00"),)], "v decimal(12,2)")
    assert df.agg(mean("v").alias("m")).collect()[0].m == 3.0
    empty = spark.createDataFrame([(None,)], "v decimal(12,2)")
    assert empty.agg(mean("v").alias("m")).collect()[0].m is None


def test_constant_values_have_no_correlation(spark):
    from pyspark.sql import functions as F

    from storeledger.functions.measures import pearson

    rows = spark.range(0, 1000, 1, 7).select(F.lit(3.7).alias("x"), F.col("id").cast("double").alias("y"))
    assert rows.agg(pearson("x", "y"), pearson("y", "x")).first() == (None, None)
