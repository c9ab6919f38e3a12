"""Integrity rules, reports and master files on a few rows made up for the tests, with results worked out by hand."""

import re
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest

from retailstar.functions.calendar import SATURDAY_SUNDAY
from retailstar.plans import analysis, reports
from retailstar.sources.masters import read_customer_csv, read_product_csv

FACT = "order_id long, order_date timestamp_ntz, time_id long, product_id long, customer_id long, quantity int, sale decimal(15,2)"
PRODUCT = ("product_id long, product_name string, product_price decimal(10,2), supplier_id long, supplier_name string, "
           "store_id long, store_name string")
TIME = "time_id long, order_date timestamp_ntz, day int, month int, quarter int, year int, week int, day_of_week int"


def fact(order_id, time_id, product_id, quantity, sale, customer_id=1, when=datetime(2019, 1, 4)):
    return order_id, when, time_id, product_id, customer_id, quantity, Decimal(sale)


def day(time_id, when, week):
    return time_id, when, when.day, when.month, (when.month + 2) // 3, when.year, week, when.isoweekday() % 7 + 1


@pytest.fixture(scope="module")
def star(spark):
    products = [(1, "Tea", Decimal("2.00"), 10, "Leaf", 100, "North"), (2, "Mug", Decimal("5.00"), 20, "Clay", 200, "South")]
    # A Friday in winter, a Sunday in summer, and a Monday of another year in autumn.
    days = [day(1, datetime(2019, 1, 4), 1), day(2, datetime(2019, 7, 7), 27), day(3, datetime(2018, 10, 1), 40)]
    facts = [fact(1, 1, 1, 3, "6.00"), fact(2, 2, 1, 1, "2.50"), fact(3, 2, 2, 2, "10.00"), fact(4, 3, 2, -1, "-5.00")]
    return SimpleNamespace(fact_sales=spark.createDataFrame(facts, FACT), dim_product=spark.createDataFrame(products, PRODUCT),
                           dim_time=spark.createDataFrame(days, TIME),
                           dim_customer=spark.createDataFrame([(1, "Ada", "F")], "customer_id long, customer_name string, gender string"))


def rows(df):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()]


def test_reports(star):
    sales = reports.star_join(star.fact_sales, star.dim_product, star.dim_time)
    # Friday and Saturday are the weekend unless told otherwise.
    assert rows(reports.top_product_months(sales)) == [("Mug", 7, 10.0, 0.0, 10.0), ("Tea", 1, 0.0, 6.0, 6.0), ("Tea", 7, 2.5, 0.0, 2.5)]
    assert rows(reports.top_product_months(sales, k=2, weekend_days=SATURDAY_SUNDAY)) == [
        ("Mug", 7, 0.0, 10.0, 10.0), ("Tea", 1, 6.0, 0.0, 6.0)]
    assert rows(reports.store_quarter(sales)) == [("North", 1, 6.0), ("North", 3, 2.5), ("South", 3, 10.0)]
    assert rows(reports.supplier_contribution(star.fact_sales, star.dim_product)) == [
        (100, "North", 10, "Leaf", "Tea", 8.0), (200, "South", 20, "Clay", "Mug", 5.0)]
    assert rows(reports.seasonal(sales)) == [("Mug", "Fall", -5.0), ("Mug", "Summer", 10.0), ("Tea", "Summer", 2.5), ("Tea", "Winter", 6.0)]
    assert rows(reports.half_year(sales)) == [("Mug", 0.0, 0, 5.0, 1, 5.0, 1), ("Tea", 6.0, 3, 2.5, 1, 8.5, 4)]
    assert rows(reports.revenue_rollup(sales)) == [
        (None, None, None, None, 13.5), ("North", None, None, None, 8.5), ("North", "Leaf", None, None, 8.5),
        ("North", "Leaf", "Tea", None, 8.5), ("North", "Leaf", "Tea", 2019, 8.5), ("South", None, None, None, 5.0),
        ("South", "Clay", None, None, 5.0), ("South", "Clay", "Mug", None, 5.0), ("South", "Clay", "Mug", 2018, -5.0),
        ("South", "Clay", "Mug", 2019, 10.0)]


def shuffle_keys(df):
    """The columns by which a query's rows are dealt to tasks."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {name for keys in re.findall(r"hashpartitioning\(([^)]*)\)", plan) for name in re.findall(r"(\w+)#", keys)}


def test_daily_revenue_shuffles_only_its_own_sums(star):
    daily = reports.daily_store_revenue(star.fact_sales, star.dim_product)
    assert sorted((r.store_id, r.facts, r.units, float(r.revenue)) for r in daily.collect()) == [(100, 2, 4, 8.5), (200, 2, 1, 5.0)]
    assert shuffle_keys(daily) and "product_id" not in shuffle_keys(daily)


def test_cohorts_shuffle_no_single_days(star):
    cohorts = analysis.customer_cohorts(star.fact_sales, star.dim_time)
    assert sorted((r.months_since, r.customers, float(r.revenue)) for r in cohorts.collect()) == [(0, 1, 6.0), (6, 1, 12.5)]
    assert shuffle_keys(cohorts) and "time_id" not in shuffle_keys(cohorts)


def test_returns_never_borrow_from_later_purchases(spark):
    moves = [(1, 2), (1, -3), (1, 4), (2, -1), (2, -4), (4, 5), (4, -5), (5, -2)]  # month and quantity
    facts = [fact(i, 1, 1, quantity, "0.00", when=datetime(2019, month, i + 1)) for i, (month, quantity) in enumerate(moves)]
    facts.append(fact(90, 1, 2, -1, "0.00"))
    found = analysis.returns_without_purchase(spark.createDataFrame(facts, FACT))
    assert sorted((r.order_id, r.returned, r.held, r.unbacked) for r in found.collect()) == [
        (1, 3, 2, 1), (4, 4, 3, 1), (7, 2, 0, 2), (90, 1, 0, 1)]


def test_only_sales_of_returned_products_are_put_in_order(spark, star):
    returns = analysis.returns_without_purchase(star.fact_sales.union(spark.createDataFrame([fact(5, 1, 1, -9, "-18.00")], FACT)))
    assert [(r.order_id, r.held, r.unbacked) for r in returns.collect()] == [(5, 4, 5)]
    assert "returned_product" in returns._jdf.queryExecution().executedPlan().toString()


def test_master_files(spark, tmp_path):
    (tmp_path / "products.csv").write_text(
        'product_id,product_name,product_price,supplier_id,supplier_name,store_id,store_name\n7,"Tea, green",$2.50,x,Leaf,100,North\n')
    (tmp_path / "customers.csv").write_text('customer_id,customer_name,gender\n1,"Lovelace, Ada",F\n2,,M\n')
    when = datetime(2019, 1, 1)
    assert rows(read_product_csv(spark, str(tmp_path / "products.csv"), str(when))) == [
        (7, "Tea, green", "$2.50", None, "Leaf", 100, "North", when)]
    assert rows(read_customer_csv(spark, str(tmp_path / "customers.csv"))) == [(1, "Lovelace, Ada", "F"), (2, None, "M")]
