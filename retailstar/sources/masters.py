"""Product and customer master extracts.

The product master is a series of deliveries: the first lists every product,
later ones only the products whose record changed.  The records *in force*
for a product at time t are its rows of the latest delivery not after t.
The customer master is a single extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.functions.parsing import clean_price, parse_long, stored_price
from retailstar.schemas import CUSTOMER_MASTER_SCHEMA, PRODUCT_MASTER_SCHEMA

PRODUCT_RECORD_COLUMNS = ("product_id", "product_name", "price_text", "price", "supplier_id",
                          "supplier_name", "store_id", "store_name", "delivered_at")


def read_product_master(spark: SparkSession, path: str) -> DataFrame:
    """Read product master deliveries with the explicit schema."""
    return spark.read.schema(PRODUCT_MASTER_SCHEMA).parquet(path)


def read_customer_master(spark: SparkSession, path: str) -> DataFrame:
    """Read the customer master with the explicit schema."""
    return spark.read.schema(CUSTOMER_MASTER_SCHEMA).parquet(path)


def product_records(product_master: DataFrame) -> DataFrame:
    """Distinct product records as stored, with the raw and the cleaned price.

    Records equal in all columns count once; nothing is trimmed or dropped.
    """
    return (product_master.distinct()
            .select("product_id", "product_name",
                    F.col("product_price").alias("price_text"),
                    clean_price("product_price").alias("price"),
                    "supplier_id", "supplier_name", "store_id", "store_name",
                    "delivered_at"))


def customer_records(customer_master: DataFrame) -> DataFrame:
    """Distinct customer records as stored; differing copies both stay."""
    return customer_master.select("customer_id", "customer_name", "gender").distinct()


def price_table(product_master: DataFrame) -> DataFrame:
    """Each distinct price text with its working price and stored cent price."""
    texts = (product_master.select(F.col("product_price").alias("price_text"))
             .where(F.col("price_text").isNotNull()).distinct())
    return texts.select("price_text",
                        clean_price("price_text").alias("price"),
                        stored_price(clean_price("price_text")).alias("stored_price"))


# CSV extracts, for masters delivered as files with a header line.
_PRODUCT_CSV = T.StructType([T.StructField(n, T.StringType()) for n in (
    "product_id", "product_name", "product_price", "supplier_id", "supplier_name",
    "store_id", "store_name")])
_CUSTOMER_CSV = T.StructType([T.StructField(n, T.StringType()) for n in (
    "customer_id", "customer_name", "gender")])


def read_product_csv(spark: SparkSession, path: str, delivered_at: str) -> DataFrame:
    """Read one product master CSV delivery into the master's shape.

    Ids are parsed as integers; the price stays text and is cleaned later.
    Quoted fields may contain commas.
    """
    raw = spark.read.schema(_PRODUCT_CSV).option("header", "true").csv(path)
    return raw.select(
        parse_long("product_id").alias("product_id"), "product_name", "product_price",
        parse_long("supplier_id").alias("supplier_id"), "supplier_name",
        parse_long("store_id").alias("store_id"), "store_name",
        F.lit(delivered_at).cast("timestamp_ntz").alias("delivered_at"))


def read_customer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a customer master CSV into the master's shape."""
    raw = spark.read.schema(_CUSTOMER_CSV).option("header", "true").csv(path)
    return raw.select(parse_long("customer_id").alias("customer_id"), "customer_name", "gender")
