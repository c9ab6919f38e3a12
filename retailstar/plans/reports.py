"""Reports over the star.

Every report takes the star's tables as DataFrames, whether they were just
derived or read back from a warehouse.  Dates always come from ``dim_time``
(so re-using a time key re-dates earlier sales) and stores, suppliers and
names from the current ``dim_product`` (so moving a product to another store
moves its whole history).  Names are compared exactly: products, suppliers or
stores that share a text merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.functions.calendar import (DEFAULT_WEEKEND_DAYS, half_of_year, is_weekend,
                                           season)
from retailstar.operators.joins import lookup_join

REVENUE = "decimal(25,2)"
VALUED = "decimal(31,2)"


def star_join(fact: DataFrame, dim_product: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Each fact with its product row and its time row; every report starts here.

    The dimensions are looked up where the facts lie, unless they are too large to
    broadcast. So a report shuffles no facts, only its own sums.
    """
    p = dim_product.select("product_id", "product_name", "product_price", "supplier_id",
                           "supplier_name", "store_id", "store_name")
    t = dim_time.select("time_id", "year", "quarter", "month", "day_of_week")
    facts = fact.select("order_id", "quantity", "sale", "product_id", "time_id", "customer_id")
    return (lookup_join(lookup_join(facts, t, "time_id", "inner"), p, "product_id", "inner")
            .select("order_id", "quantity", "sale", "product_name", "product_price",
                    "supplier_id", "supplier_name", "store_id", "store_name", "year",
                    "quarter", "month", "day_of_week", "customer_id"))


def _sum(expr, dtype: str = REVENUE):
    return F.sum(expr).cast(dtype)


def top_product_months(sj: DataFrame, year: int = 2019, k: int = 50,
                       weekend_days=DEFAULT_WEEKEND_DAYS) -> DataFrame:
    """The k (product name, month) pairs of a year with the most revenue.

    Revenue is split into weekday and weekend; an empty bucket is 0.  A single
    top k over all pairs, ties broken by product name then month.
    """
    weekend = is_weekend("day_of_week", weekend_days)
    agg = (sj.where(F.col("year") == year)
           .groupBy("product_name", "month")
           .agg(_sum(F.when(~weekend, F.col("sale")).otherwise(F.lit(0))).alias("total_weekday_revenue"),
                _sum(F.when(weekend, F.col("sale")).otherwise(F.lit(0))).alias("total_weekend_revenue"),
                _sum(F.col("sale")).alias("total_revenue")))
    return agg.orderBy(F.desc("total_revenue"), "product_name", "month").limit(k)


def store_quarter(sj: DataFrame, year: int = 2019) -> DataFrame:
    """Revenue per store name and quarter of one year."""
    return (sj.where(F.col("year") == year)
            .groupBy("store_name", "quarter")
            .agg(_sum(F.col("sale")).alias("total_revenue"))
            .orderBy("store_name", "quarter"))


def supplier_contribution(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """What each supplier's products brought in per store, at today's dimension price."""
    units = fact.groupBy("product_id").agg(F.sum("quantity").alias("quantity"))
    joined = units.join(dim_product, "product_id")
    return (joined.groupBy("store_id", "store_name", "supplier_id", "supplier_name",
                           "product_name")
            .agg(_sum(F.col("quantity") * F.col("product_price"), VALUED)
                 .alias("total_sales_contributed"))
            .orderBy("store_id", "supplier_id", "product_name"))


def seasonal(sj: DataFrame) -> DataFrame:
    """Sales per product name and season, all years pooled."""
    return (sj.groupBy("product_name", season("month").alias("season"))
            .agg(_sum(F.col("sale")).alias("total_sales"))
            .orderBy("product_name", "season"))


def revenue_rollup(sj: DataFrame) -> DataFrame:
    """Revenue by store, supplier, product and year with every subtotal and a grand total.

    A null key marks a subtotal (the keys themselves are never null); nulls
    sort first so each total precedes its detail. Facts are summed per detail row
    first, so only those sums are copied to each level.
    """
    keys = ["store_name", "supplier_name", "product_name", "year"]
    detail = sj.groupBy(*keys).agg(_sum(F.col("sale")).alias("sale"))
    return (detail.rollup(*keys).agg(_sum(F.col("sale")).alias("total_revenue"))
            .orderBy(*[F.asc_nulls_first(k) for k in keys]))


def half_year(sj: DataFrame) -> DataFrame:
    """Revenue and units per product name per half-year and in total, all years pooled."""
    h = half_of_year("month")

    def part(col: str, which: int, dtype: str):
        return _sum(F.when(h == which, F.col(col)).otherwise(F.lit(0)), dtype)

    return (sj.groupBy("product_name")
            .agg(part("sale", 1, REVENUE).alias("h1_revenue"),
                 part("quantity", 1, "bigint").alias("h1_quantity"),
                 part("sale", 2, REVENUE).alias("h2_revenue"),
                 part("quantity", 2, "bigint").alias("h2_quantity"),
                 _sum(F.col("sale")).alias("yearly_revenue"),
                 _sum(F.col("quantity"), "bigint").alias("yearly_quantity"))
            .orderBy("product_name"))


def store_quarterly(sj: DataFrame) -> DataFrame:
    """Sales per store and calendar quarter across all years."""
    return (sj.groupBy("store_id", "store_name", "year", "quarter")
            .agg(_sum(F.col("sale")).alias("total_sales"))
            .orderBy("store_name", "year", "quarter"))


STORE_QUARTERLY_VIEW = "store_quarterly_sales"


def register_store_quarterly_view(spark: SparkSession, fact_table: str, dim_product_table: str,
                                  dim_time_table: str, name: str = STORE_QUARTERLY_VIEW) -> str:
    """Define the quarterly store sales as a named view over the star's tables.

    The view is a stored query, not a copy: reading it after a further load
    shows the new facts.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {name} AS
        SELECT p.store_id, p.store_name, t.year, t.quarter,
               CAST(SUM(f.sale) AS {REVENUE}) AS total_sales
        FROM (SELECT product_id, time_id, SUM(sale) AS sale FROM {fact_table} GROUP BY product_id, time_id) f
        JOIN {dim_product_table} p ON f.product_id = p.product_id
        JOIN {dim_time_table} t ON f.time_id = t.time_id
        GROUP BY p.store_id, p.store_name, t.year, t.quarter""")
    return name


def read_view(spark: SparkSession, name: str = STORE_QUARTERLY_VIEW) -> DataFrame:
    return spark.table(name).orderBy("store_name", "year", "quarter")


def revaluation_gap(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product: stored sales against the same units at today's dimension price."""
    sums = fact.groupBy("product_id").agg(_sum(F.col("sale")).alias("stored_sales"), _sum(F.col("quantity"), "bigint").alias("units"))
    agg = sums.join(dim_product.select("product_id", "product_price"), "product_id").select(
        "product_id", "stored_sales", (F.col("units") * F.col("product_price")).cast(VALUED).alias("revalued_sales"))
    return (agg.withColumn("gap", (F.col("revalued_sales") - F.col("stored_sales"))
                           .cast("decimal(32,2)"))
            .where(F.col("gap") != 0))


def daily_store_revenue(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Facts, units and revenue per store and day of the sale's own order date."""
    placed = lookup_join(fact.select("product_id", "order_date", "quantity", "sale"), dim_product.select("product_id", "store_id"),
                         "product_id", "inner")
    return placed.groupBy("store_id", F.to_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("facts"), _sum(F.col("quantity"), "bigint").alias("units"), _sum(F.col("sale")).alias("revenue"))


def approx_distinct_customers_per_store(sj: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per store and quarter (HyperLogLog++).

    ``rsd`` is the relative standard deviation of the sketch; at 1% nearly all
    estimates fall within 5% of the exact count while the per-group state
    stays a few kilobytes however many sales a store has.
    """
    return (sj.groupBy("store_id", "year", "quarter")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("est_customers")))
