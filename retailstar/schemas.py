"""Explicit schemas of the landed inputs and of the star.

Inputs are read with these schemas, never inferred.  Transaction fields land
as text and are converted by the functions in :mod:`retailstar.functions`.
"""

from pyspark.sql import types as T

# The six data fields of a landed transaction line, in file order.
FEED_FIELDS = ("order_id", "order_date", "product_id", "quantity", "customer_id", "time_id")

FEED_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in FEED_FIELDS]
    + [
        T.StructField("extra", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

PRODUCT_MASTER_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_price", T.StringType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
])

CUSTOMER_MASTER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("gender", T.StringType()),
])

# Star tables: declared columns, in order.  Every column is declared NOT NULL.
DIM_PRODUCT_COLUMNS = ("product_id", "product_name", "product_price", "supplier_id",
                       "supplier_name", "store_id", "store_name")
DIM_CUSTOMER_COLUMNS = ("customer_id", "customer_name", "gender")
DIM_TIME_COLUMNS = ("time_id", "order_date", "day", "month", "quarter", "year", "week",
                    "day_of_week")
FACT_COLUMNS = ("order_id", "order_date", "time_id", "product_id", "customer_id", "quantity",
                "sale")

STAR_COLUMNS = {
    "dim_customer": DIM_CUSTOMER_COLUMNS,
    "dim_product": DIM_PRODUCT_COLUMNS,
    "dim_time": DIM_TIME_COLUMNS,
    "fact_sales": FACT_COLUMNS,
}

STAR_KEYS = {
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_time": "time_id",
    "fact_sales": "order_id",
}

# Declared widths of the warehouse: VARCHAR(n) lengths in characters.
TEXT_LIMITS = {
    "dim_product": {"product_name": 255, "supplier_name": 255, "store_name": 255},
    "dim_customer": {"customer_name": 50, "gender": 10},
}
# Money columns: DECIMAL(precision, scale) of the warehouse.
MONEY_LIMITS = {
    "dim_product": {"product_price": (10, 2)},
    "fact_sales": {"sale": (15, 2)},
}

# Reject reasons in the order they are tested; a line gets the first that applies.
REJECT_REASONS = ("malformed_row", "bad_number", "bad_timestamp", "unknown_product",
                  "unknown_customer", "bad_master", "constraint", "duplicate_order_id")
