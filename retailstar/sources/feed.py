"""The landed transaction feed: batch and streaming reads, and typed lines.

A landed file holds one row per line of the original CSV delivery: the six
raw fields as text, any surplus fields joined into ``extra``, and the line's
identity ``(src_file, src_line)`` with the file's ``arrived_at``.  Files
delivered twice repeat their lines exactly, so a line is identified by
``(src_file, src_line)`` alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.functions.parsing import parse_int, parse_long, parse_order_date
from retailstar.schemas import FEED_FIELDS, FEED_SCHEMA
from retailstar.session import work_dir

LINE_KEY = ("src_file", "src_line")
# Arrival order of lines; every "first" and "last" in the warehouse uses it.
ARRIVAL_ORDER = ("arrived_at", "src_file", "src_line")

TYPED_LINE_COLUMNS = ("src_file", "src_line", "arrived_at", "order_id", "order_date",
                      "product_id", "quantity", "customer_id", "time_id", "malformed")


# Longer than any delivery can be late; by default Spark skips files a week older than the newest.
ANY_AGE = "36500d"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read landed transaction lines with the explicit all-text schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def stream_feed(spark: SparkSession, landing_dir: str,
                files_per_batch: int | None = None, archive_dir: str | None = None) -> DataFrame:
    """Read a landing folder as a stream of whole files, oldest file first.

    Each micro-batch takes at most ``files_per_batch`` new files, so its size is
    bounded; a file is never split across micro-batches, which keeps the
    copies of a line (same file) in one batch. Files of any age are read, so a
    late delivery is never skipped; for that the stream remembers every file
    name. With ``archive_dir``, processed files move there and listings stay short.
    """
    reader = (spark.readStream.schema(FEED_SCHEMA)
              .option("recursiveFileLookup", "true")
              .option("latestFirst", "false")
              .option("maxFileAge", ANY_AGE))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(landing_dir)


def files_with_repeats(feed: DataFrame) -> DataFrame:
    """Names of the files of which a line number occurs more than once.

    64 line numbers share one row: a bit for each that was seen, and the number of
    rows. So next to nothing is shuffled, however many lines there are.
    """
    bit = F.expr("shiftleft(1L, cast(pmod(src_line, 64) AS int))")
    seen = feed.groupBy("src_file", F.floor(F.col("src_line") / 64).alias("block")).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.bit_count(F.bit_or(bit)), F.lit(0)).alias("numbers"))
    return seen.where("rows > numbers").select("src_file").distinct()


def counted_lines(feed: DataFrame) -> DataFrame:
    """One row per landed line, with its number of ``copies``.

    Repeats of ``(src_file, src_line)`` are exact copies, and come from files that were
    delivered again. Only lines of such files are grouped, and stored, so that what reads
    the lines several times groups them once; all others stay where they are. The names of
    those files, one for thousands of lines, are found once and broadcast.
    """
    again = files_with_repeats(feed).select(F.col("src_file").alias("repeated_file")).checkpoint()
    lines = feed.join(F.broadcast(again), F.col("src_file") == F.col("repeated_file"), "left")
    grouped = F.col("repeated_file").isNotNull() | F.col("src_file").isNull()
    once = lines.where(~grouped).select(*feed.columns, F.lit(1).cast("long").alias("copies"))
    copied = lines.where(grouped).groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies"))
    path = work_dir(feed.sparkSession, "repeated-lines")
    copied.write.parquet(path)
    return once.unionByName(feed.sparkSession.read.schema(copied.schema).parquet(path))


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per landed line."""
    return counted_lines(feed).drop("copies")


def is_header(prefix: str = "") -> Column:
    """A line whose six fields, trimmed, are the column names in any case."""
    cond = F.col(f"{prefix}extra").isNull()
    for name in FEED_FIELDS:
        cond = cond & (F.lower(F.trim(F.col(f"{prefix}{name}"))) == F.lit(name))
    return F.coalesce(cond, F.lit(False))


def is_blank(prefix: str = "") -> Column:
    """A line whose six fields are all null or blank and that has no extra fields."""
    cond = F.col(f"{prefix}extra").isNull()
    for name in FEED_FIELDS:
        c = F.col(f"{prefix}{name}")
        cond = cond & (c.isNull() | (F.trim(c) == F.lit("")))
    return cond


def is_malformed() -> Column:
    """A data line with a missing field or surplus fields."""
    cond = F.col("extra").isNotNull()
    for name in FEED_FIELDS:
        cond = cond | F.col(name).isNull()
    return cond


def with_line_kind(lines: DataFrame) -> DataFrame:
    """Add ``line_kind``: 'header', 'blank' or 'data'."""
    return lines.withColumn(
        "line_kind",
        F.when(is_header(), F.lit("header")).when(is_blank(), F.lit("blank"))
        .otherwise(F.lit("data")))


def typed_fields(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the six text fields; keep the raw text for reporting rejects, and the columns `keep`.

    Adds ``order_id``, ``product_id``, ``customer_id``, ``time_id`` (64-bit),
    ``quantity`` (32-bit), ``order_date`` (timestamp) and ``malformed``; the
    raw fields are kept with a ``raw_`` prefix.
    """
    raw = {name: F.col(name).alias(f"raw_{name}") for name in FEED_FIELDS}
    return lines.select(
        "src_file", "src_line", "arrived_at", *keep,
        *raw.values(), F.col("extra").alias("raw_extra"),
        parse_long("order_id").alias("order_id"),
        parse_order_date("order_date").alias("order_date"),
        parse_long("product_id").alias("product_id"),
        parse_int("quantity").alias("quantity"),
        parse_long("customer_id").alias("customer_id"),
        parse_long("time_id").alias("time_id"),
        is_malformed().alias("malformed"),
    )


def raw_data_lines(feed: DataFrame) -> DataFrame:
    """Distinct lines that are neither headers nor blank, as landed."""
    return distinct_lines(feed).where(~is_header() & ~is_blank())


def data_lines(feed: DataFrame) -> DataFrame:
    """Distinct lines that are neither headers nor blank, with parsed fields."""
    return typed_fields(raw_data_lines(feed))


def transaction_lines(feed: DataFrame) -> DataFrame:
    """Typed landed lines: one row per distinct data line, malformed ones flagged."""
    return data_lines(feed).select(*TYPED_LINE_COLUMNS)
