"""Master data as lookup tables, and the problems that make a record unusable.

A product *delivery* is the set of a product's records delivered at one
``delivered_at``.  It can enrich a sale only when it holds exactly one
distinct record, no column of it is null and its price is a number.  The
same holds for a customer's records.  Identical copies are no problem.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.parsing import stored_price
from retailstar.sources.masters import customer_records, product_records

_PRODUCT_VALUE_COLUMNS = ("product_name", "price_text", "supplier_id", "supplier_name",
                          "store_id", "store_name")
_CUSTOMER_VALUE_COLUMNS = ("customer_name", "gender")


def _any_null(cols) -> Column:
    c = F.lit(False)
    for name in cols:
        c = c | F.col(name).isNull()
    return c


def product_deliveries(product_master: DataFrame) -> DataFrame:
    """One row per product delivery with its problem flags and its record.

    Columns: ``product_id``, ``delivered_at``, ``valid_to`` (the product's next
    delivery, null for the latest), ``records``, ``null_field``, ``bad_price``,
    ``usable`` and the record's ``product_name``, ``price``, ``stored_price``,
    ``supplier_id``, ``supplier_name``, ``store_id``, ``store_name``.  The
    record columns are meaningful only when the delivery is usable.
    """
    recs = product_records(product_master)
    per_delivery = recs.groupBy("product_id", "delivered_at").agg(
        F.count(F.lit(1)).alias("records"),
        F.max(_any_null(_PRODUCT_VALUE_COLUMNS)).alias("null_field"),
        F.max(F.col("price_text").isNotNull() & F.col("price").isNull()).alias("bad_price"),
        F.min(F.struct("product_name", "price", "supplier_id", "supplier_name", "store_id",
                       "store_name")).alias("rec"),
    )
    w = Window.partitionBy("product_id").orderBy("delivered_at")
    return per_delivery.select(
        "product_id", "delivered_at",
        F.lead("delivered_at").over(w).alias("valid_to"),
        "records", "null_field", "bad_price",
        ((F.col("records") == 1) & ~F.col("null_field") & ~F.col("bad_price")).alias("usable"),
        F.col("rec.product_name").alias("product_name"),
        F.col("rec.price").alias("price"),
        stored_price(F.col("rec.price")).alias("stored_price"),
        F.col("rec.supplier_id").alias("supplier_id"),
        F.col("rec.supplier_name").alias("supplier_name"),
        F.col("rec.store_id").alias("store_id"),
        F.col("rec.store_name").alias("store_name"),
    )


def customer_lookup(customer_master: DataFrame) -> DataFrame:
    """One row per customer id with its problem flags and its record."""
    recs = customer_records(customer_master)
    per_id = recs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.max(_any_null(_CUSTOMER_VALUE_COLUMNS)).alias("null_field"),
        F.min(F.struct("customer_name", "gender")).alias("rec"),
    )
    return per_id.select(
        "customer_id", "records", "null_field",
        ((F.col("records") == 1) & ~F.col("null_field")).alias("usable"),
        F.col("rec.customer_name").alias("customer_name"),
        F.col("rec.gender").alias("gender"),
    )


def master_problems(product_master: DataFrame, customer_master: DataFrame) -> DataFrame:
    """One row per problem found in either master.

    ``problem`` is ``conflicting_records`` (differing records of one id; for
    products, of one delivery), ``null_field`` (a record with a null column) or
    ``bad_price`` (a product price that is not a number).
    """
    d = product_deliveries(product_master)
    prod = d.select(
        F.lit("product").alias("master"), F.col("product_id").alias("id"), "delivered_at",
        F.explode(F.array_compact(F.array(
            F.when(F.col("records") > 1, F.lit("conflicting_records")),
            F.when(F.col("null_field"), F.lit("null_field")),
            F.when(F.col("bad_price"), F.lit("bad_price")),
        ))).alias("problem"))
    c = customer_lookup(customer_master)
    cust = c.select(
        F.lit("customer").alias("master"), F.col("customer_id").alias("id"),
        F.lit(None).cast("timestamp_ntz").alias("delivered_at"),
        F.explode(F.array_compact(F.array(
            F.when(F.col("records") > 1, F.lit("conflicting_records")),
            F.when(F.col("null_field"), F.lit("null_field")),
        ))).alias("problem"))
    return prod.unionByName(cust)


def current_products(product_master: DataFrame) -> DataFrame:
    """The latest delivered record of each product whose latest delivery is usable.

    ``product_price`` is the stored cent price (null when too large to store).
    A product whose latest delivery has a problem has no row.
    """
    d = product_deliveries(product_master)
    return (d.where(F.col("valid_to").isNull() & F.col("usable"))
            .select("product_id", "product_name",
                    F.col("stored_price").alias("product_price"),
                    "supplier_id", "supplier_name", "store_id", "store_name", "delivered_at"))


def product_versions(product_master: DataFrame) -> DataFrame:
    """Every version of each product with the time it was valid.

    A version is a run of successive usable deliveries with equal values. It ends
    at the product's next delivery, even one that is not usable and has no version.
    """
    values = ["product_name", "price", "supplier_id", "supplier_name", "store_id", "store_name"]
    order = Window.partitionBy("product_id").orderBy("delivered_at")
    state = F.struct("usable", *values)
    d = product_deliveries(product_master).withColumn("starts", ~F.lag(state).over(order).eqNullSafe(state))
    d = d.withColumn("version", F.sum(F.col("starts").cast("long")).over(order)).where("usable")
    runs = d.groupBy("product_id", "version", *values).agg(
        F.min("delivered_at").alias("valid_from"), F.max_by("valid_to", "delivered_at").alias("valid_to"))
    return runs.select("product_id", "valid_from", "valid_to", "product_name", F.col("price").alias("product_price"),
                       "supplier_id", "supplier_name", "store_id", "store_name")
