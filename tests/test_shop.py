"""Shop models: seed-sized golden values, the edge rules, and the SQL statement of each query."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from compare import assert_same, multiset
from ordermart.operators import checks, marts, public, staging
from ordermart.plans import shop, shop_queries
from ordermart.sources.tables import RAW_SCHEMAS

d = dt.date


def _raw(spark, customers, orders, payments):
    ts = dt.datetime(2020, 1, 1)
    return {
        "raw_customers": spark.createDataFrame(customers, RAW_SCHEMAS["raw_customers"]),
        "raw_orders": spark.createDataFrame([o + (ts,) for o in orders], RAW_SCHEMAS["raw_orders"]),
        "raw_payments": spark.createDataFrame([p + (ts,) for p in payments], RAW_SCHEMAS["raw_payments"]),
    }


# Made-up seed-sized shop rows for the test: five customers, eight orders, eight payments.
SEED_CUSTOMERS = [(1, "Michael", "P."), (2, "Shawn", "M."), (3, "Kathleen", "P."), (4, "Jimmy", "C."), (5, "Katherine", "R.")]
SEED_ORDERS = [
    (1, 1, d(2018, 1, 1), "returned"), (2, 3, d(2018, 1, 2), "completed"), (3, 94, d(2018, 1, 4), "completed"),
    (4, 50, d(2018, 1, 5), "completed"), (5, 64, d(2018, 1, 5), "completed"), (6, 54, d(2018, 1, 7), "completed"),
    (7, 88, d(2018, 1, 9), "completed"), (8, 2, d(2018, 1, 11), "returned"),
]
SEED_PAYMENTS = [
    (1, 1, "credit_card", "success", 1000, d(2018, 1, 1)), (2, 2, "coupon", "success", 2500, d(2018, 1, 2)),
    (3, 3, "credit_card", "success", 3000, d(2018, 1, 4)), (4, 4, "gift_card", "success", 1500, d(2018, 1, 5)),
    (5, 5, "bank_transfer", "success", 3200, d(2018, 1, 5)), (6, 6, "credit_card", "success", 2800, d(2018, 1, 7)),
    (7, 7, "credit_card", "success", 4100, d(2018, 1, 9)), (8, 8, "coupon", "success", 500, d(2018, 1, 11)),
]


@pytest.fixture(scope="module")
def seed_models(spark):
    return shop.shop_models(_raw(spark, SEED_CUSTOMERS, SEED_ORDERS, SEED_PAYMENTS))


def test_seed_orders_and_customers(seed_models):
    orders = {r.order_id: r for r in seed_models["orders"].collect()}
    assert orders[2].amount == D("25.00") and orders[2].coupon_amount == D("25.00")
    assert orders[2].credit_card_amount == D("0.00")
    assert sum(r.amount for r in orders.values()) == D("186.00")
    customers = {r.customer_id: r for r in seed_models["customers"].collect()}
    assert customers[1].lifetime_value == D("10.00") and customers[1].number_of_orders == 1
    assert customers[4].lifetime_value == D("0.00") and customers[4].first_order_date is None
    assert sum(r.lifetime_value for r in customers.values()) == D("40.00")


def test_seed_daily_status_and_rollup(seed_models):
    daily = {r.order_date: r for r in seed_models["daily_revenue"].collect()}
    assert len(daily) == 7
    assert tuple(daily[d(2018, 1, 5)])[1:] == (2, 2, D("47.00"), 23.5)
    status = {r.status: tuple(r)[1:] for r in seed_models["order_status_summary"].collect()}
    assert status == {"completed": (6, 6, D("171.00"), 28.5), "returned": (2, 2, D("15.00"), 7.5)}
    rollup = [tuple(r) for r in seed_models["public_customer_rollup"].collect()]
    assert rollup == [("new", 5, 8.0, 0.6, 1)]


def test_seed_checks_pass(seed_models):
    result = checks.run_checks(seed_models).collect()
    assert len(result) == 25 and all(r.passed for r in result)


def test_method_sums_and_nulls(spark):
    orders = [(1, 1, d(2020, 1, 1), "placed"), (2, 1, d(2020, 1, 1), "placed"), (3, 1, d(2020, 1, 2), "placed"),
              (4, None, None, None)]
    payments = [
        (1, 1, "coupon", "success", 100, None), (2, 1, "coupon", "fail", 250, None),
        (3, 1, "credit_card", "success", 400, None), (4, 2, "coupon", "success", None, None),
        (5, 3, "store_credit", "success", 1000, None), (6, 3, "Coupon", "success", 7, None),
        (7, 3, None, "success", 3, None), (8, 99, "coupon", "success", 5, None),
    ]
    models = shop.shop_models(_raw(spark, [(1, "a", "b")], orders, payments))
    rows = {r.order_id: r for r in models["orders"].collect()}
    assert (rows[1].coupon_amount, rows[1].credit_card_amount, rows[1].gift_card_amount, rows[1].amount) == (
        D("3.50"), D("4.00"), D("0.00"), D("7.50"))
    assert rows[2].coupon_amount is None and rows[2].credit_card_amount == D("0.00") and rows[2].amount == D("0.00")
    assert rows[3].amount == D("10.10") and rows[3].coupon_amount == D("0.00")
    assert rows[4].amount == D("0.00") and rows[4].coupon_amount is None
    daily = {r.order_date: r for r in models["daily_revenue"].collect()}
    assert daily[None].orders_count == 1 and daily[None].customers_count == 0
    assert daily[d(2020, 1, 1)].avg_order_value == 3.75


def test_tier_bounds_are_exact(spark):
    values = [D("-1"), D("39.99"), D("40.00"), D("99.99"), D("100.00"), None]
    df = spark.createDataFrame(
        [(i, v, 1) for i, v in enumerate(values)], "customer_id BIGINT, lifetime_value DECIMAL(28,2), number_of_orders BIGINT"
    )
    tiers = [r.customer_tier for r in public.customer_tiers(df).orderBy("customer_id").collect()]
    assert tiers == ["new", "new", "regular", "regular", "vip", "new"]


def test_thousand_dimes_make_a_vip(spark):
    payments = [(i, 1, "credit_card", "success", 10, None) for i in range(1000)]
    models = shop.shop_models(_raw(spark, [(1, "a", "b")], [(1, 1, d(2020, 1, 1), "placed")], payments))
    [row] = models["public_customer_tiers"].collect()
    assert row.lifetime_value == D("100.00") and row.customer_tier == "vip"


def test_repeated_order_gets_full_total_twice(spark):
    orders = [(1, 1, d(2020, 1, 1), "placed"), (1, 1, d(2020, 1, 1), "shipped")]
    models = shop.shop_models(_raw(spark, [(1, "a", "b")], orders, [(1, 1, "coupon", "success", 500, None)]))
    assert [r.amount for r in models["orders"].collect()] == [D("5.00"), D("5.00")]
    dup = checks.check_unique(models["stg_orders"], "order_id").collect()
    assert [(r.order_id, r.occurrences) for r in dup] == [(1, 2)]


def test_stage_payments_is_exact(spark):
    raw = _raw(spark, [], [], [(1, 1, "x", None, 1234, None), (2, 1, "x", None, -5, None), (3, 1, "x", None, None, None)])
    got = [r.amount for r in staging.stage_payments(raw["raw_payments"]).orderBy("payment_id").collect()]
    assert got == [D("12.34"), D("-0.05"), None]


def test_partitioning_does_not_change_results(spark, sf001):
    base = shop_queries.daily_revenue(spark, sf001)
    raw = shop.read_tables(spark, sf001, shop.SHOP_TABLES)
    raw = {k: v.repartition(13) for k, v in raw.items()}
    again = shop.shop_models(raw)["daily_revenue"]
    assert multiset(base.collect()) == multiset(again.collect())


QUERIES = [
    ("stage_customers", shop_queries.STAGE_CUSTOMERS_SQL), ("stage_orders", shop_queries.STAGE_ORDERS_SQL),
    ("stage_payments", shop_queries.STAGE_PAYMENTS_SQL), ("payments_by_method", shop_queries.PAYMENTS_BY_METHOD_SQL),
    ("order_facts", shop_queries.ORDER_FACTS_SQL), ("customer_order_history", shop_queries.CUSTOMER_ORDER_HISTORY_SQL),
    ("customer_facts", shop_queries.CUSTOMER_FACTS_SQL), ("daily_revenue", shop_queries.DAILY_REVENUE_SQL),
    ("order_status_summary", shop_queries.ORDER_STATUS_SUMMARY_SQL), ("public_customers", shop_queries.CUSTOMER_FACTS_SQL),
    ("public_orders", shop_queries.PUBLIC_ORDERS_SQL), ("customer_tiers", shop_queries.CUSTOMER_TIERS_SQL),
    ("customer_tier_rollup", shop_queries.CUSTOMER_TIER_ROLLUP_SQL), ("check_unique", shop_queries.CHECK_UNIQUE_SQL),
    ("check_not_null", shop_queries.CHECK_NOT_NULL_SQL), ("shop_checks", shop_queries.SHOP_CHECKS_SQL),
    ("shop_build", shop_queries.SHOP_BUILD_SQL), ("shop_deploy", shop_queries.SHOP_CHECKS_SQL),
]


@pytest.mark.parametrize("name,sql", QUERIES, ids=[q[0] for q in QUERIES])
def test_matches_sql_on_odd_tables(spark, odd, name, sql):
    assert_same(getattr(shop_queries, name)(spark, odd), sql, odd)


def test_build_twice_gives_same_rows(spark, sf001, scratch):
    first = {tuple(r) for r in shop.shop_build(spark, sf001, scratch).collect()}
    second = {tuple(r) for r in shop.shop_build(spark, sf001, scratch).collect()}
    assert first == second and len(first) == 13


def test_invariants(spark, sf001):
    models = shop.shop_models(shop.read_tables(spark, sf001, shop.SHOP_TABLES))
    n_orders = models["stg_orders"].count()
    assert models["orders"].count() == n_orders
    total = models["orders"].agg(F.sum("amount")).first()[0]
    assert models["daily_revenue"].agg(F.sum("gross_revenue")).first()[0] == total
    assert models["order_status_summary"].agg(F.sum("total_amount")).first()[0] == total
    assert models["public_customer_rollup"].agg(F.sum("customer_count")).first()[0] == models["customers"].count()
