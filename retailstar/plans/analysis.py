"""Analyses of loaded sales: customer cohorts, products bought together, late tills, and returns without a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.operators.joins import lookup_join


def customer_cohorts(facts: DataFrame, dim_time: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy in later months, and for how much.

    Returns do not count. Months are looked up where the sales lie, which are then summed
    per customer and month, so what is shuffled grows with customers times months.
    """
    months = dim_time.select("time_id", F.make_date("year", "month", F.lit(1)).alias("month"))
    sales = facts.where("quantity > 0").select("customer_id", "time_id", "sale")
    bought = lookup_join(sales, months, "time_id", "inner").groupBy("customer_id", "month").agg(F.sum("sale").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return (bought.withColumn("cohort_month", first)
            .groupBy("cohort_month", since.cast("int").alias("months_since"))
            .agg(F.count("*").alias("customers"), F.sum("revenue").cast("decimal(25,2)").alias("revenue")))


def products_bought_together(facts: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Pairs of products that a customer bought on one day, with their lift over chance.

    Returns do not count. A basket is what one customer bought on one day; only
    pairs that share a basket are formed.
    """
    days = dim_time.select("time_id", F.to_date("order_date").alias("day"))
    sales = facts.where("quantity > 0").select("customer_id", "time_id", "product_id")
    items = lookup_join(sales, days, "time_id", "inner").select("customer_id", "day", "product_id").distinct().checkpoint()
    total = items.select("customer_id", "day").distinct().count()
    each = items.groupBy("product_id").agg(F.count("*").cast("double").alias("baskets"))
    left, right = (items.withColumnRenamed("product_id", name) for name in ("product_a", "product_b"))
    pairs = (left.join(right, ["customer_id", "day"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets")))
    return (pairs.join(each.toDF("product_a", "with_a"), "product_a").join(each.toDF("product_b", "with_b"), "product_b")
            .select("product_a", "product_b", "baskets",
                    (F.col("baskets") * F.lit(float(total)) / (F.col("with_a") * F.col("with_b"))).alias("lift")))


def late_lines_by_store(facts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Lines loaded more than 30 days after their order, per store and arrival month.

    `facts` carry the `arrived_at` of their line. They are counted per product
    before the join, so a best-selling product is no hot key in it.
    """
    late = F.col("arrived_at") > F.col("order_date") + F.expr("INTERVAL 30 DAYS")
    counts = facts.groupBy("product_id", F.trunc("arrived_at", "month").alias("arrival_month")).agg(
        F.count_if(late).alias("late_lines"), F.count("*").alias("lines"))
    return (counts.join(dim_product.select("product_id", "store_id"), "product_id").groupBy("store_id", "arrival_month")
            .agg(F.sum("late_lines").alias("late_lines"), F.sum("lines").alias("lines")).where("late_lines > 0"))


def returns_without_purchase(facts: DataFrame) -> DataFrame:
    """Returns of more units than the customer had bought and kept of the product, in order of sale.

    The units held never fall below 0, so they are the running total of quantities less the
    lowest running total so far. Both are taken within each month and then over the months,
    so a customer number and product with very many sales are spread over several tasks.
    Sales of products that the customer never returned take no part.
    """
    returned = facts.where("quantity < 0").select("customer_id", F.col("product_id").alias("returned_product")).distinct()
    facts = lookup_join(facts, returned, "customer_id", "inner",
                        condition=lambda: F.col("product_id") == F.col("returned_product")).drop("returned_product")
    key, month = ["customer_id", "product_id"], ["customer_id", "product_id", "month"]
    order = Window.partitionBy(*month).orderBy("order_date", "order_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    lines = (facts.withColumn("month", F.trunc("order_date", "month"))
             .withColumn("total", F.sum("quantity").over(order)).withColumn("low", F.min("total").over(earlier)))
    before = Window.partitionBy(*key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = (lines.groupBy(*month).agg(F.sum("quantity").alias("month_total"), F.min("total").alias("month_low"))
              .withColumn("start", F.coalesce(F.sum("month_total").over(before), F.lit(0)))
              .withColumn("start_low", F.min(F.col("start") + F.col("month_low")).over(before))
              .select(*month, "start", "start_low"))
    lowest = F.least(F.lit(0), "start_low", F.col("start") + F.col("low"))  # nulls, where nothing came before, do not count
    held = F.col("start") + F.col("total") - F.col("quantity") - lowest
    return (lines.where("quantity < 0").join(months, month)
            .select("order_id", *key, "order_date", (-F.col("quantity").cast("bigint")).alias("returned"), held.alias("held"), "sale")
            .withColumn("unbacked", F.col("returned") - F.col("held")).where("unbacked > 0")
            .select("order_id", *key, "order_date", "returned", "held", "unbacked", "sale"))
