"""Validation and enrichment of landed transaction lines.

Each distinct data line is parsed, joined to the product record in force when
it landed and to its customer record, and given the first reject reason that
applies, in this order:

``malformed_row``  a field is missing or there are surplus fields;
``bad_number``     an id, the time key or the quantity is not an integer;
``bad_timestamp``  the order date is not a real date-time;
``unknown_product`` no product record was delivered by the time the line landed;
``unknown_customer`` the customer is in no master record;
``bad_master``     the records in force conflict, have a null field or a bad price;
``constraint``     a text or money value does not fit the warehouse's widths;
``duplicate_order_id`` an earlier line (in arrival order), or a stored fact,
                   already holds the order.

Lines with no reason become facts.  Lines are checked where they lie, by joins
with lookups; only the ids of orders are shuffled, to find those that repeat.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.functions.parsing import integer_digits, parse_long, raw_record, sale_amount, wide_sale_amount
from retailstar.operators.joins import DEFAULT_BROADCAST_BYTES, byte_size, lookup_join
from retailstar.operators.masters import customer_lookup, product_deliveries
from retailstar.schemas import FEED_FIELDS, MONEY_LIMITS, TEXT_LIMITS
from retailstar.sources.feed import typed_fields

# Reasons that stop a line before it is enriched; see enriched_lines.
PRE_ENRICH_REASONS = ("malformed_row", "bad_number", "bad_timestamp", "unknown_product",
                      "unknown_customer", "bad_master")

_TEXT_WIDTHS = {**TEXT_LIMITS["dim_product"], **TEXT_LIMITS["dim_customer"]}
_MAX_SALE = 10 ** (MONEY_LIMITS["fact_sales"]["sale"][0] - MONEY_LIMITS["fact_sales"]["sale"][1])


def _bad_number() -> Column:
    c = F.lit(False)
    for name in ("order_id", "product_id", "quantity", "customer_id", "time_id"):
        c = c | F.col(name).isNull()
    return c


@dataclass(frozen=True)
class Lookups:
    """Both masters grouped into lookup tables, and their sizes; made once, used by many batches."""

    products: DataFrame
    customers: DataFrame
    product_bytes: int
    customer_bytes: int

    @classmethod
    def of(cls, product_master: DataFrame, customer_master: DataFrame) -> Lookups:
        deliveries = product_deliveries(product_master).select(
            "product_id", F.col("delivered_at").alias("valid_from"), "valid_to",
            F.lit(True).alias("product_found"), F.col("usable").alias("product_usable"),
            "product_name", "price", "stored_price", "supplier_id", "supplier_name", "store_id",
            "store_name")
        customers = customer_lookup(customer_master).select(
            "customer_id", F.lit(True).alias("customer_found"),
            F.col("usable").alias("customer_usable"), "customer_name", "gender")
        # The lookups are no larger than the raw masters.
        return cls(deliveries, customers, byte_size(product_master), byte_size(customer_master))

    def stored(self, folder: str) -> Lookups:
        """The same lookups, written to `folder` once so that no later batch groups the masters again."""
        def store(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{folder}/{name}")
            return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
        return Lookups(store(self.products, "products"), store(self.customers, "customers"),
                       self.product_bytes, self.customer_bytes)

    def latest(self) -> Lookups:
        """Only each product's last delivery, in force at all times."""
        last = self.products.where(F.col("valid_to").isNull()).withColumn(
            "valid_from", F.lit("0001-01-01 00:00:00").cast("timestamp_ntz"))
        return Lookups(last, self.customers, self.product_bytes, self.customer_bytes)


def enrich(lines: DataFrame, lookups: Lookups, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Attach the product delivery in force at ``arrived_at`` and the customer.

    ``lines`` are typed data lines (see :func:`retailstar.sources.feed.data_lines`).
    Adds the product and customer attributes, ``price`` (working, six places),
    ``stored_price`` and the flags ``product_found``, ``product_usable``,
    ``customer_found`` and ``customer_usable``.  Keys match by integer value.
    """
    return with_customer(with_product(lines, lookups, broadcast_bytes), lookups, broadcast_bytes)


def with_product(lines: DataFrame, lookups: Lookups, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Attach the product delivery in force at ``arrived_at``."""
    def in_force() -> Column:
        return ((F.col("arrived_at") >= F.col("valid_from"))
                & (F.col("valid_to").isNull() | (F.col("arrived_at") < F.col("valid_to"))))

    return lookup_join(lines, lookups.products, "product_id", "left", condition=in_force, salt_on=["src_file", "src_line"],
                       broadcast_bytes=broadcast_bytes, right_bytes=lookups.product_bytes).drop("valid_from", "valid_to")


def with_customer(lines: DataFrame, lookups: Lookups, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    return lookup_join(lines, lookups.customers, "customer_id", "left", salt_on=["src_file", "src_line"],
                       broadcast_bytes=broadcast_bytes, right_bytes=lookups.customer_bytes)


def _widths() -> list[tuple[str, Column, Column]]:
    """Each column with a declared width, whether a line breaks it, and the line's length there.

    Text widths count Unicode characters, spaces included.  The price breaks
    its width when its cent value is 100,000,000 or more, the sale when its
    absolute value is 10,000,000,000,000 or more; their length is the number
    of digits before the point.
    """
    return [*[(name, F.length(name) > width, F.length(name)) for name, width in _TEXT_WIDTHS.items()],
            ("product_price", F.col("price").isNotNull() & F.col("stored_price").isNull(),
             integer_digits(F.col("price").try_cast("decimal(20,2)"))),
            ("sale", F.abs(F.col("sale_wide")) >= F.lit(_MAX_SALE), integer_digits("sale_wide"))]


def limit_breaks() -> Column:
    """Array of (column_name, length) for each declared width a line breaks."""
    return F.array_compact(F.array(*[
        F.when(broken, F.struct(F.lit(name).alias("column_name"), length.alias("length"))) for name, broken, length in _widths()]))


def with_reasons(enriched: DataFrame) -> DataFrame:
    """Add ``sale``, ``sale_wide``, ``limit_breaks`` and ``reason`` (all but duplicates)."""
    df = enriched.withColumn("sale_wide", wide_sale_amount("price", "quantity")) \
                 .withColumn("sale", sale_amount("price", "quantity"))
    df = df.withColumn("limit_breaks", limit_breaks())
    reason = (F.when(F.col("malformed"), F.lit("malformed_row"))
              .when(_bad_number(), F.lit("bad_number"))
              .when(F.col("order_date").isNull(), F.lit("bad_timestamp"))
              .when(F.col("product_found").isNull(), F.lit("unknown_product"))
              .when(F.col("customer_found").isNull(), F.lit("unknown_customer"))
              .when(~F.col("product_usable") | ~F.col("customer_usable"), F.lit("bad_master"))
              .when(reduce(Column.__or__, [broken for _, broken, _ in _widths()]), F.lit("constraint")))
    return df.withColumn("reason", reason)


def check_lines(lines: DataFrame, lookups: Lookups,
                broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Typed data lines, enriched, with every reason but ``duplicate_order_id``.

    Adds ``raw_record``: the line's non-null fields joined with commas.
    """
    checked = with_reasons(enrich(lines, lookups, broadcast_bytes))
    raw = raw_record(*[f"raw_{n}" for n in FEED_FIELDS], "raw_extra")
    return checked.withColumn("raw_record", raw)


def repeated_orders(lines: DataFrame, stored_orders: DataFrame | None = None) -> DataFrame:
    """Order ids that occur more than once among the lines and ``stored_orders(order_id)``; only ids are shuffled."""
    ids = lines.select("order_id").where("order_id is not null")
    if stored_orders is not None:
        ids = ids.unionByName(stored_orders.select("order_id"))
    return ids.groupBy("order_id").count().where("count > 1").select("order_id")


def contested_orders(candidates: DataFrame, stored_orders: DataFrame | None = None) -> DataFrame:
    """Orders that more than one line holds, and the line that keeps each: the first in arrival order.

    ``stored_orders`` (a column ``order_id``) are orders already in the fact
    table; they come before any new line, so no new line keeps them and their ``kept_*`` columns are null.
    """
    line = F.struct("arrived_at", "src_file", "src_line")
    new = candidates.select("order_id", line.alias("line"), F.lit(False).alias("stored"))
    if stored_orders is not None:
        none = F.lit(None).cast(new.schema["line"].dataType)
        new = new.unionByName(stored_orders.select("order_id", none.alias("line"), F.lit(True).alias("stored")))
    orders = new.groupBy("order_id").agg(
        F.min("line").alias("line"), F.max("stored").alias("stored"), F.count(F.lit(1)).alias("holders"))
    return orders.where("holders > 1").select(
        "order_id", *[F.when(~F.col("stored"), F.col(f"line.{c}")).alias(f"kept_{c}") for c in ("arrived_at", "src_file", "src_line")],
        F.lit(True).alias("contested"))


def validate_lines(lines: DataFrame, lookups: Lookups, stored_orders: DataFrame | None = None,
                   broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Landed data lines (still text), typed and enriched, with every reason.

    Every loadable line but the first of its order is a ``duplicate_order_id``. Orders
    that occur once are told by their ids alone. Only lines of the others are checked
    ahead, to find the line that keeps each order; that short list is stored. The
    lines themselves are neither stored nor moved for it.
    """
    ids = lines.select("*", parse_long("order_id").alias("order_number"))
    repeated = repeated_orders(ids.select(F.col("order_number").alias("order_id")), stored_orders).checkpoint()
    known = repeated.withColumn("repeated", F.lit(True))
    size = byte_size(repeated)

    def among(rows: DataFrame, key: str) -> DataFrame:
        return lookup_join(rows, known.withColumnRenamed("order_id", key), key, "inner", broadcast_bytes=broadcast_bytes,
                           right_bytes=size).drop("repeated")

    candidates = check_lines(typed_fields(among(ids, "order_number")), lookups, broadcast_bytes).where("reason is null")
    contested = contested_orders(candidates, None if stored_orders is None else among(stored_orders.select("order_id"), "order_id"))
    return _without_duplicates(check_lines(typed_fields(lines), lookups, broadcast_bytes), contested.checkpoint(), broadcast_bytes)


def resolve_duplicates(checked: DataFrame, stored_orders: DataFrame | None = None,
                       broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Reject every loadable line but the first of its order as ``duplicate_order_id``, among few, stored lines."""
    contested = contested_orders(checked.where("reason is null"), stored_orders)
    return _without_duplicates(checked, contested.checkpoint(), broadcast_bytes)


def _without_duplicates(checked: DataFrame, contested: DataFrame, broadcast_bytes: int) -> DataFrame:
    line = [F.col(c).eqNullSafe(F.col(f"kept_{c}")) for c in ("arrived_at", "src_file", "src_line")]
    lost = F.col("contested") & ~(line[0] & line[1] & line[2])
    joined = lookup_join(checked, contested, "order_id", "left", salt_on=["src_file", "src_line"], broadcast_bytes=broadcast_bytes)
    reason = F.coalesce("reason", F.when(lost, F.lit("duplicate_order_id")))
    return joined.withColumn("reason", reason).select(*checked.columns)
