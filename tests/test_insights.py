"""Reports that cut across layers, against reference SQL and rows made up for the test."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from compare import assert_same

from ordermart.operators.restatements import revenue_restatements
from ordermart.plans import insight_queries as iq
from ordermart.plans import shop_queries


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_restatements_match_pairs(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    assert_same(iq.revenue_restatements(spark, tables_dir), iq.REVENUE_RESTATEMENTS_SQL, tables_dir)


def test_restatements_end_at_reported_revenue(spark, odd):
    """The last figure of each order month is what the daily revenue mart reports for its dates."""
    last = {}
    for r in iq.revenue_restatements(spark, odd).orderBy("known_month").collect():
        last[r.order_month] = r.known_revenue
    reported = defaultdict(Decimal)
    for r in shop_queries.daily_revenue(spark, odd).collect():
        reported[r.order_date and r.order_date.replace(day=1)] += r.gross_revenue
    assert {m: v for m, v in last.items() if v} == {m: v for m, v in reported.items() if v}


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_restatements_of_one_order(spark, zone):
    """Two versions and three payments of one order, landing around the turn of a month in UTC."""
    kept = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        orders = spark.sql("""
            SELECT * FROM VALUES (1, DATE'2024-01-05', TIMESTAMP'2024-01-31 23:30:00Z'), (1, DATE'2024-01-05', TIMESTAMP'2024-03-01 00:00:00Z'),
              (2, NULL, TIMESTAMP'2024-01-01 00:00:00Z') AS t(id, order_date, loaded_at)""")
        payments = spark.sql("""
            SELECT * FROM VALUES (1, 100, TIMESTAMP'2024-01-10 00:00:00Z'), (1, 250, TIMESTAMP'2024-02-01 00:30:00Z'),
              (1, NULL, TIMESTAMP'2024-05-01 00:00:00Z'), (2, 30, TIMESTAMP'2024-02-02 00:00:00Z'), (2, -30, TIMESTAMP'2024-02-03 00:00:00Z'),
              (3, 5, TIMESTAMP'2024-02-03 00:00:00Z'), (NULL, 5, TIMESTAMP'2024-02-03 00:00:00Z') AS t(orderid, amount, loaded_at)""")
        found = {tuple(r) for r in revenue_restatements(orders, payments).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", kept)
    january, february, march = (dt.date(2024, m, 1) for m in (1, 2, 3))
    assert found == {
        (january, january, Decimal("1.00"), Decimal("1.00")), (january, february, Decimal("2.50"), Decimal("3.50")),
        (january, march, Decimal("3.50"), Decimal("7.00")), (None, february, Decimal("0.00"), Decimal("0.00")),
    }
