"""The star schema derived from validated lines.

``validated`` holds one row per distinct data line with its parsed fields,
enrichment, sale and ``reason`` (null when the line loads).  From it:

* ``fact_sales``: one row per loaded line (an order), with its line identity
  kept alongside for lineage;
* ``dim_product``: per product of a loaded fact, the record in force when its
  last loaded fact landed, priced at the stored cent price;
* ``dim_customer``: per customer of a loaded fact, its master record as stored;
* ``dim_time``: per time key of a loaded fact, the order date of its last
  loaded fact and the calendar parts of that date;
* ``rejects``: one row per rejected line with its reason and raw text.

"Last" always means arrival order: ``(arrived_at, src_file, src_line)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.functions.calendar import calendar_parts
from retailstar.operators.joins import DEFAULT_BROADCAST_BYTES
from retailstar.operators.latest import latest_candidates, latest_per_key
from retailstar.operators.validate import Lookups, validate_lines, with_customer, with_product
from retailstar.schemas import (DIM_CUSTOMER_COLUMNS, DIM_PRODUCT_COLUMNS, DIM_TIME_COLUMNS,
                                FACT_COLUMNS)
from retailstar.sources.feed import ARRIVAL_ORDER, raw_data_lines, read_feed
from retailstar.sources.masters import read_customer_master, read_product_master

LINEAGE = list(ARRIVAL_ORDER)


def loaded(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull())


def fact_rows(validated: DataFrame) -> DataFrame:
    """Facts with their line identity: the declared columns, then lineage."""
    return loaded(validated).select(
        "order_id", "order_date", "time_id", "product_id", "customer_id", "quantity",
        "sale", *LINEAGE)


def last_sales(sales: DataFrame, key: str) -> DataFrame:
    """The arrival key of the last sale per `key`; nothing wider than that is sorted or shuffled."""
    last = latest_candidates(sales, key, LINEAGE).groupBy(key).agg(F.max(F.struct(*LINEAGE)).alias("last"))
    return last.select(key, "last.*")


def product_rows(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Per product of `sales`, the record in force when its last sale landed, with its arrival key."""
    return with_product(last_sales(sales, "product_id"), lookups).withColumn("product_price", F.col("stored_price")).select(
        *DIM_PRODUCT_COLUMNS, *LINEAGE)


def customer_rows(sales: DataFrame, lookups: Lookups) -> DataFrame:
    return with_customer(last_sales(sales, "customer_id"), lookups).select(*DIM_CUSTOMER_COLUMNS, *LINEAGE)


def time_rows(sales: DataFrame) -> DataFrame:
    """Order date of the last sale per time key, with its arrival key."""
    return latest_per_key(latest_candidates(sales, "time_id", LINEAGE), "time_id", LINEAGE, ["order_date"] + LINEAGE)


def with_calendar(times: DataFrame) -> DataFrame:
    parts = calendar_parts("order_date")
    return times.select("time_id", "order_date", *[v.alias(k) for k, v in parts.items()])


def reject_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select(
        "src_file", "src_line", "arrived_at", F.col("reason").alias("reject_reason"),
        "raw_record")


@dataclass
class Star:
    """The four star tables and the rejects of one validated set of lines, none of them stored."""

    validated: DataFrame
    lookups: Lookups

    @property
    def fact_sales(self) -> DataFrame:
        return fact_rows(self.validated).select(*FACT_COLUMNS)

    @property
    def dim_product(self) -> DataFrame:
        return product_rows(fact_rows(self.validated), self.lookups).select(*DIM_PRODUCT_COLUMNS)

    @property
    def dim_customer(self) -> DataFrame:
        return customer_rows(fact_rows(self.validated), self.lookups).select(*DIM_CUSTOMER_COLUMNS)

    @property
    def dim_time(self) -> DataFrame:
        return with_calendar(time_rows(fact_rows(self.validated))).select(*DIM_TIME_COLUMNS)

    @property
    def rejects(self) -> DataFrame:
        return reject_rows(self.validated)

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_customer": self.dim_customer, "dim_product": self.dim_product,
                "dim_time": self.dim_time, "fact_sales": self.fact_sales}


def star_from_inputs(feed: DataFrame, product_master: DataFrame, customer_master: DataFrame,
                     broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> Star:
    """Validate the distinct data lines of ``feed``.

    The lines are derived anew by whatever reads them: one result needs them once, and
    a stored copy of every line would take far more room than the feed.
    """
    lookups = Lookups.of(product_master, customer_master)
    return Star(validate_lines(raw_data_lines(feed), lookups, broadcast_bytes=broadcast_bytes), lookups)


@dataclass
class Inputs:
    """The three landed inputs, read with explicit schemas."""

    feed: DataFrame
    product_master: DataFrame
    customer_master: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, feed_path: str, product_path: str,
             customer_path: str) -> "Inputs":
        return cls(read_feed(spark, feed_path), read_product_master(spark, product_path),
                   read_customer_master(spark, customer_path))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Inputs":
        """Inputs stored as ``txn_feed``, ``product_master`` and ``customer_master`` Parquet."""
        return cls.read(spark, f"{folder}/txn_feed.parquet", f"{folder}/product_master.parquet",
                        f"{folder}/customer_master.parquet")

    def star(self) -> Star:
        return star_from_inputs(self.feed, self.product_master, self.customer_master)
