import random

from pyspark.sql import functions as F

from storeledger.operators.components import connected_components, linked_components
from storeledger.plans import approximate
from storeledger.plans.inputs import LazyStar


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for node, link in links:
        by_link.setdefault(link, []).append(node)
    for members in by_link.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(120)]
    links = [(rng.choice(nodes), f"l{rng.randrange(60)}") for _ in range(90)]
    # A chain that needs several rounds.
    links += [(f"n{i:03d}", f"chain{i}") for i in range(100, 110)] + [(f"n{i + 1:03d}", f"chain{i}") for i in range(100, 109)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(links, "node string, link string"),
        "node",
        "link",
        "label",
    )
    assert {r.node: r.label for r in got.collect()} == union_find(nodes, links)


def test_approximations_within_their_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    s = LazyStar(spark, folder)
    fact = s.facts
    approx = {r.store_country: r.approx_customers for r in approximate.approx_distinct_customers_by_country(spark, folder).collect()}
    exact_rows = fact.join(s.dim_stores.select("store_key", F.col("country").alias("store_country")), "store_key", "left")
    exact = {
        r.store_country: r.n
        for r in exact_rows.groupBy("store_country").agg(F.count_distinct("customer_key").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    heavy = {r.product_key: r.approx_rows for r in approximate.approx_top_products(spark, folder).collect()}
    n = fact.count()
    counts = {r.product_key: r["count"] for r in fact.groupBy("product_key").count().collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(heavy)
    assert all(counts[k] >= 0.009 * n and abs(heavy[k] - counts[k]) <= 0.001 * n for k in heavy)

    quantiles = approximate.approx_sale_value_quantiles_by_store(spark, folder).collect()
    amounts = {}
    for r in fact.where(F.col("sale_total_price").isNotNull()).select("store_key", "sale_total_price").collect():
        amounts.setdefault(r.store_key, []).append(float(r.sale_total_price))
    for r in quantiles:
        values = amounts[r.store_key]
        assert r.sale_rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * len(values)
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * len(values)


def test_chain_of_many_links_is_one_component(spark):
    links = spark.range(1, 500).selectExpr("id as a", "id - 1 as b")
    found = linked_components(links).collect()
    assert len(found) == 500 and {r.component for r in found} == {0}
