"""Load audits: what happened to each landed line, and checks over loaded facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions.calendar import calendar_parts, half_of_year, is_weekend, season
from retailstar.functions.parsing import parse_int, parse_long, parse_order_date
from retailstar.sources.feed import ARRIVAL_ORDER, LINE_KEY, counted_lines, files_with_repeats, is_blank, is_header
from retailstar.schemas import FEED_FIELDS

REVENUE = "decimal(25,2)"
ENRICHED_REASONS = ("constraint", "duplicate_order_id")


def repeated_lines(feed: DataFrame) -> DataFrame:
    """Landed lines that occur more than once, with their number of copies."""
    again = feed.join(F.broadcast(files_with_repeats(feed)), "src_file", "left_semi")
    return (again.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def parsed_integer_fields(feed: DataFrame) -> DataFrame:
    """Every distinct text of the numeric fields with its integer value, or null."""
    fields = ["order_id", "product_id", "quantity", "customer_id", "time_id"]
    texts = (feed.where(~is_header()).select(*fields)
             .unpivot([], fields, "field", "text")
             .where(F.col("text").isNotNull()).distinct())
    value = F.when(F.col("field") == "quantity", parse_int("text").cast("bigint")) \
        .otherwise(parse_long("text"))
    return texts.select("field", "text", value.alias("value"))


def parsed_order_dates(feed: DataFrame) -> DataFrame:
    """Every distinct order date text with its parsed timestamp, or null."""
    texts = (feed.where(~is_header()).select(F.col("order_date").alias("order_date_text"))
             .where(F.col("order_date_text").isNotNull()).distinct())
    return texts.select("order_date_text", parse_order_date("order_date_text").alias("order_date"))


def rejects(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select(
        "src_file", "src_line", F.col("reason").alias("reject_reason"), "raw_record")


def enriched_lines(validated: DataFrame) -> DataFrame:
    """Lines that met both masters: loaded ones and those rejected only afterwards."""
    return validated.where(F.col("reason").isNull()
                           | F.col("reason").isin(*ENRICHED_REASONS))


def enrich_output(validated: DataFrame) -> DataFrame:
    return enriched_lines(validated).select(
        "src_file", "src_line", "order_id", "order_date", "product_id", "quantity",
        "customer_id", "time_id", "product_name", F.col("price").alias("product_price"),
        "supplier_id", "supplier_name", "store_id", "store_name", "customer_name", "gender")


def column_limit_breaks(validated: DataFrame) -> DataFrame:
    """One row per enriched line and declared width it breaks."""
    return (enriched_lines(validated)
            .select("src_file", "src_line", F.explode("limit_breaks").alias("b"))
            .select("src_file", "src_line", F.col("b.column_name").alias("column_name"),
                    F.col("b.length").cast("int").alias("length")))


def unmatched(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isin("unknown_product", "unknown_customer")).select(
        "src_file", "src_line", "order_id", "product_id", "customer_id",
        F.col("reason").alias("reason"))


def reject_summary(validated: DataFrame) -> DataFrame:
    return (validated.where(F.col("reason").isNotNull())
            .groupBy(F.col("reason").alias("reject_reason"))
            .agg(F.count(F.lit(1)).alias("lines")))


def duplicate_orders(validated: DataFrame) -> DataFrame:
    """Orders held by two or more otherwise loadable lines, and the line kept.

    The kept line is the first in arrival order; ``differs`` tells whether the
    repeats carry other values than the kept line.
    """
    cands = validated.where(F.col("reason").isNull()
                            | (F.col("reason") == "duplicate_order_id"))
    values = F.struct("order_date", "product_id", "quantity", "customer_id", "time_id")
    g = cands.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
        (F.min(values) != F.max(values)).alias("differs"))
    return g.where(F.col("lines") >= 2).select(
        "order_id", "lines", F.col("first.src_file").alias("kept_file"),
        F.col("first.src_line").alias("kept_line"), "differs")


def sale_amounts(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).select(
        "order_id", F.col("price").alias("unit_price"), "quantity", "sale")


def calendar_attributes(facts: DataFrame) -> DataFrame:
    """Calendar parts, week, season, half-year and weekend flag of each sales day."""
    days = facts.select(F.to_date("order_date").alias("order_day")).distinct()
    parts = calendar_parts(F.col("order_day").cast("timestamp_ntz"))
    cols = [v.cast("int").alias(k) for k, v in parts.items()]
    out = days.select("order_day", *cols)
    return out.select("*", season("month").alias("season"),
                      half_of_year("month").alias("half"),
                      is_weekend("day_of_week").alias("is_weekend"))


def time_id_conflicts(facts: DataFrame) -> DataFrame:
    """Time keys whose facts fall on more than one calendar day.

    Two partial aggregates (per key and day, then per key) instead of a
    distinct count, so a busy time key is reduced before it is shuffled.
    """
    per_day = facts.groupBy("time_id", F.to_date("order_date").alias("d")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by("order_date", F.struct(*ARRIVAL_ORDER)).alias("last_date"),
        F.max(F.struct(*ARRIVAL_ORDER)).alias("last_key"))
    per_key = per_day.groupBy("time_id").agg(
        F.count(F.lit(1)).alias("days"), F.sum("n").alias("facts"),
        F.max_by("last_date", "last_key").alias("kept_date"))
    return per_key.where(F.col("days") >= 2).select(
        "time_id", "days", F.col("facts").cast("bigint").alias("facts"), "kept_date")


def arrival_lateness(facts: DataFrame) -> DataFrame:
    """How late loaded sales landed after they happened, per arrival month."""
    lag_us = F.unix_micros(F.col("arrived_at").cast("timestamp")) - \
        F.unix_micros(F.col("order_date").cast("timestamp"))
    return (facts.groupBy(F.trunc("arrived_at", "month").alias("arrival_month"))
            .agg(F.count(F.lit(1)).alias("facts"),
                 F.sum(F.when(F.col("arrived_at") > F.col("order_date") + F.expr("INTERVAL 1 DAY"),
                              1).otherwise(0)).cast("bigint").alias("late_1d"),
                 F.sum(F.when(F.col("arrived_at") > F.col("order_date") + F.expr("INTERVAL 30 DAYS"),
                              1).otherwise(0)).cast("bigint").alias("late_30d"),
                 F.max(F.floor(lag_us / F.lit(1_000_000))).cast("bigint").alias("max_lag_seconds")))


def file_outcomes(feed: DataFrame, validated: DataFrame) -> DataFrame:
    """Per landed file, what became of its lines; both sides are summed per file before they meet.

    Includes ``raw_rows``, the landed rows with all copies. A line that validation lost
    is neither rejected nor loaded, and leaves the audit unbalanced.
    """
    landed = counted_lines(feed).groupBy("src_file").agg(
        F.sum("copies").alias("raw_rows"), F.count(F.lit(1)).alias("lines"),
        F.count_if(is_header() | is_blank()).alias("ignored"))
    loads = F.col("reason").isNull()
    outcome = validated.groupBy(F.col("src_file").alias("file")).agg(
        F.count_if(~loads).alias("rejected"), F.count_if(loads).alias("loaded"),
        F.sum(F.when(loads, F.col("quantity"))).cast("bigint").alias("loaded_quantity"),
        F.sum(F.when(loads, F.col("sale"))).cast(REVENUE).alias("loaded_sale"))
    zero = {c: F.coalesce(c, F.lit(0).cast(t)).alias(c) for c, t in outcome.drop("file").dtypes}
    return landed.join(outcome, F.col("src_file").eqNullSafe(F.col("file")), "left").select(*landed.columns, *zero.values())


def load_audit_by_file(feed: DataFrame, validated: DataFrame) -> DataFrame:
    """Per landed file: lines, and how many were ignored, rejected and loaded."""
    return file_outcomes(feed, validated).drop("raw_rows")


def load_reconciliation(feed: DataFrame, validated: DataFrame, rollup: DataFrame) -> DataFrame:
    """One control row: every landed line accounted for, star totals matching facts.

    ``rollup`` is the revenue rollup report; its grand-total row is compared
    with the fact total.  The two one-row summaries are combined by a union
    and an aggregate.
    """
    lines = file_outcomes(feed, validated).agg(
        F.sum("raw_rows").alias("raw_rows"), F.sum("lines").alias("distinct_lines"),
        *[F.sum(c).alias(c) for c in ("ignored", "rejected", "loaded")],
        F.sum("loaded_quantity").alias("total_quantity"), F.sum("loaded_sale").cast(REVENUE).alias("total_sale"))
    grand = rollup.where(F.col("store_name").isNull() & F.col("supplier_name").isNull()
                         & F.col("product_name").isNull() & F.col("year").isNull()) \
        .select(F.col("total_revenue").cast(REVENUE).alias("rollup_total"))
    both = lines.unionByName(grand, allowMissingColumns=True)
    names = ["raw_rows", "distinct_lines", "ignored", "rejected", "loaded", "total_quantity",
             "total_sale", "rollup_total"]
    row = both.agg(*[F.max(n).alias(n) for n in names])
    return row.select(
        *[F.coalesce(F.col(n), F.lit(0)).cast(row.schema[n].dataType).alias(n) for n in names],
        (F.col("distinct_lines") == F.col("ignored") + F.col("rejected") + F.col("loaded"))
        .alias("balanced"))
