"""The stored star: create, reset, load batches, correct them and read tables back.

Layout under a warehouse location::

    _generations/                 append-only log of resets (generation, created_at)
    gen=<g>/_manifest/            which parts are live, a small file per change
    gen=<g>/<table>/part=<p>/     rows of fact_sales, dim_product, dim_customer,
                                  dim_time, rejects or load_audit
    gen=<g>/_staging/             intermediates of running loads
    gen=<g>/_checkpoint/          progress of the streaming load

A change writes new parts and then switches the manifest, so it shows in all
tables at once or not at all, and running it again after a failure starts from
the old state.  An upsert writes the batch's dimension rows to a part of their
own; a dimension is read as the latest row per key over its parts, "latest"
being the arrival order of the fact that wrote it, until `compact` leaves one
part.  A batch that runs again replaces its own rows.  Lines that an earlier
batch already processed (same ``src_file``, ``src_line``) are skipped, so
re-delivering a file adds nothing and rejects nothing.

A reset starts a new generation with empty tables and a new stream checkpoint,
and readers follow the newest generation.  Parts and generations that nothing
uses any more are removed only on request, and only if this process made them.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.functions.parsing import parse_long
from retailstar.manifest import Manifest, Part, hadoop_path, overlaps
from retailstar.operators.joins import DEFAULT_BROADCAST_BYTES
from retailstar.operators.latest import latest_per_key
from retailstar.operators.validate import Lookups, check_lines, enrich, resolve_duplicates, validate_lines
from retailstar.plans.star import (LINEAGE, customer_rows, fact_rows, product_rows,
                                   reject_rows, time_rows, with_calendar)
from retailstar.schemas import (DIM_CUSTOMER_COLUMNS, DIM_PRODUCT_COLUMNS, DIM_TIME_COLUMNS,
                                FACT_COLUMNS, FEED_FIELDS, STAR_KEYS)
from retailstar.sources.feed import LINE_KEY, counted_lines, is_blank, is_header, typed_fields

_LINEAGE_FIELDS = [T.StructField("arrived_at", T.TimestampNTZType()),
                   T.StructField("src_file", T.StringType()),
                   T.StructField("src_line", T.IntegerType())]
_BATCH = T.StructField("batch_id", T.LongType())

TABLE_SCHEMAS = {
    "fact_sales": T.StructType([
        T.StructField("order_id", T.LongType()), T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("time_id", T.LongType()), T.StructField("product_id", T.LongType()),
        T.StructField("customer_id", T.LongType()), T.StructField("quantity", T.IntegerType()),
        T.StructField("sale", T.DecimalType(15, 2)), *_LINEAGE_FIELDS, _BATCH]),
    "dim_product": T.StructType([
        T.StructField("product_id", T.LongType()), T.StructField("product_name", T.StringType()),
        T.StructField("product_price", T.DecimalType(10, 2)),
        T.StructField("supplier_id", T.LongType()), T.StructField("supplier_name", T.StringType()),
        T.StructField("store_id", T.LongType()), T.StructField("store_name", T.StringType()),
        *_LINEAGE_FIELDS, _BATCH]),
    "dim_customer": T.StructType([
        T.StructField("customer_id", T.LongType()), T.StructField("customer_name", T.StringType()),
        T.StructField("gender", T.StringType()), *_LINEAGE_FIELDS, _BATCH]),
    "dim_time": T.StructType([
        T.StructField("time_id", T.LongType()), T.StructField("order_date", T.TimestampNTZType()),
        *_LINEAGE_FIELDS, _BATCH]),
    "rejects": T.StructType([
        T.StructField("src_file", T.StringType()), T.StructField("src_line", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("reject_reason", T.StringType()), T.StructField("raw_record", T.StringType()),
        _BATCH]),
    "load_audit": T.StructType([
        T.StructField("rows_read", T.LongType()), T.StructField("lines", T.LongType()),
        T.StructField("skipped", T.LongType()), T.StructField("ignored", T.LongType()),
        T.StructField("rejected", T.LongType()), T.StructField("loaded", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()), _BATCH]),
}
STAR_TABLES = ("dim_customer", "dim_product", "dim_time", "fact_sales")
DIMENSIONS = STAR_TABLES[:3]

# Reasons that a later master delivery can lift.
RETRIED_REASONS = ("unknown_product", "unknown_customer", "bad_master")
# Ranges of order ids in which a batch looks for stored orders.
ORDER_RANGES = 64
# Facts take a third less room than with Spark's default, for little more time.
COMPRESSION = "zstd"

_GENERATIONS = T.StructType([T.StructField("generation", T.StringType()),
                             T.StructField("created_at", T.TimestampNTZType())])


def write_batch(df: DataFrame, path: str) -> None:
    """Replace the partitions of the batches in `df` and leave all others alone, whatever the session's settings."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def order_ranges(ids: DataFrame, lowest: int, highest: int, most: int = ORDER_RANGES) -> list[tuple[int, int]]:
    """At most `most` ranges that hold all order ids, with the widest gaps between them left out.

    Ids are counted in 4,096 cells first, so the driver sees no more rows than that.
    """
    width = max(1.0, (highest - lowest) / 4095)
    cell = F.floor((F.col("order_id").cast("double") - float(lowest)) / width)
    cells = sorted((r.lo, r.hi) for r in ids.groupBy(cell.alias("cell")).agg(
        F.min("order_id").alias("lo"), F.max("order_id").alias("hi")).collect())
    gaps = sorted(range(1, len(cells)), key=lambda i: cells[i - 1][1] - cells[i][0])[:most - 1]
    cuts = [0, *sorted(gaps), len(cells)]
    return [(cells[a][0], cells[b - 1][1]) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if a < b]


def raw_fields(rejects: DataFrame) -> DataFrame:
    """Rejected lines in the feed's shape, for reasons that only lines of six readable fields get.

    No readable number or date has a comma, so the raw text splits into its fields.
    """
    fields = F.split("raw_record", ",")
    return rejects.select(*LINE_KEY, "arrived_at", *[fields[i].alias(name) for i, name in enumerate(FEED_FIELDS)],
                          F.lit(None).cast("string").alias("extra"))


def _text(at: _dt.datetime | None) -> str | None:
    return None if at is None else at.isoformat()


class Warehouse:
    """A star schema stored as immutable Parquet parts under a manifest."""

    #: Views over each stored star, which later loads by this process renew.
    _views: dict[str, dict[str, str]] = {}
    #: Folders that this process made, the only ones it may remove.
    _made: set[str] = set()

    def __init__(self, spark: SparkSession, location: str, generation: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.generation = generation
        self.root = f"{self.location}/gen={generation}"
        self.manifest = Manifest(spark, f"{self.root}/_manifest")

    # -- creation and reset -------------------------------------------------
    @classmethod
    def open(cls, spark: SparkSession, location: str, reset: bool = False, free: bool = False) -> "Warehouse":
        """Open the warehouse at ``location``, creating it if it does not exist.

        ``reset=True`` drops the star and the stream progress by starting a new,
        empty generation.  With ``free=True`` the old generation is removed from
        disk if this process made it; no reader or stream may use it any more.
        """
        location = location.rstrip("/")
        old = cls._current_generation(spark, location)
        if old is not None and not reset:
            return cls(spark, location, old)
        gen = uuid.uuid4().hex[:16]
        row = [(gen, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))]
        (spark.createDataFrame(row, _GENERATIONS).coalesce(1)
         .write.mode("append").parquet(f"{location}/_generations"))
        wh = cls(spark, location, gen)
        cls._made.add(wh.root)
        if free and old is not None:
            wh._remove(f"{location}/gen={old}")
        return wh

    @staticmethod
    def _current_generation(spark: SparkSession, location: str) -> str | None:
        """The newest generation, or None where there is no warehouse yet; read errors are raised."""
        path = f"{location}/_generations"
        fs, p = hadoop_path(spark, path)
        if not fs.exists(p):
            return None
        gens = spark.read.schema(_GENERATIONS).parquet(path)
        row = gens.orderBy(F.desc("created_at"), F.desc("generation")).limit(1).collect()
        return row[0]["generation"] if row else None

    def _exists(self, path: str) -> bool:
        fs, p = hadoop_path(self.spark, path)
        return fs.exists(p)

    def _remove(self, path: str) -> bool:
        """Remove a folder if this process made it."""
        if path not in self._made:
            return False
        fs, p = hadoop_path(self.spark, path)
        fs.delete(p, True)
        self._made.discard(path)
        return True

    def free_superseded(self) -> int:
        """Remove parts that later changes replaced, if this process wrote them; returns how many.

        Call it when no query that began before those changes is still running.
        """
        live = {self._folder(p) for p in self.parts()}
        return sum(self._remove(path) for path in [m for m in self._made if m.startswith(f"{self.root}/") and m not in live])

    @property
    def checkpoint_location(self) -> str:
        return f"{self.root}/_checkpoint/load"

    # -- reading ------------------------------------------------------------
    def parts(self) -> list[Part]:
        """The live parts of all tables at this moment."""
        return self.manifest.read()[1]

    def _folder(self, part: Part) -> str:
        return f"{self.root}/{part.table}/part={part.name}"

    def raw(self, name: str, parts: list[Part] | None = None, batch_id: int | None = None) -> DataFrame:
        """A table with its ``batch_id`` and lineage columns: all live rows, those of `parts`, or one batch's."""
        live = [p for p in (self.parts() if parts is None else parts) if p.table == name]
        if batch_id is not None:
            live = [p for p in live if p.may_hold(int(batch_id))]
        if not live:
            return self.spark.createDataFrame([], TABLE_SCHEMAS[name])
        rows = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(*[self._folder(p) for p in live])
        return rows if batch_id is None else rows.where(F.col("batch_id") == F.lit(int(batch_id)))

    def _dimension(self, name: str, parts: list[Part] | None) -> DataFrame:
        """The latest row per key, with its lineage and batch; a single part has one row per key already."""
        if sum(p.table == name for p in (self.parts() if parts is None else parts)) == 1:
            return self.raw(name, parts)
        values = [f.name for f in TABLE_SCHEMAS[name].fields if f.name != STAR_KEYS[name]]
        return latest_per_key(self.raw(name, parts), STAR_KEYS[name], LINEAGE, values)

    def fact_sales(self, lineage: bool = False, parts: list[Part] | None = None) -> DataFrame:
        f = self.raw("fact_sales", parts)
        return f if lineage else f.select(*FACT_COLUMNS)

    def dim_product(self, parts: list[Part] | None = None) -> DataFrame:
        return self._dimension("dim_product", parts).select(*DIM_PRODUCT_COLUMNS)

    def dim_customer(self, parts: list[Part] | None = None) -> DataFrame:
        return self._dimension("dim_customer", parts).select(*DIM_CUSTOMER_COLUMNS)

    def dim_time(self, parts: list[Part] | None = None) -> DataFrame:
        return with_calendar(self._dimension("dim_time", parts)).select(*DIM_TIME_COLUMNS)

    def rejects(self, parts: list[Part] | None = None) -> DataFrame:
        return self.raw("rejects", parts)

    def line_outcomes(self) -> DataFrame:
        """Every stored line with its reason, null for sales, and what it sold."""
        parts = self.parts()
        sales = self.raw("fact_sales", parts).select(*LINE_KEY, F.lit(None).cast("string").alias("reason"), "quantity", "sale")
        refused = self.rejects(parts).select(*LINE_KEY, F.col("reject_reason").alias("reason"))
        return sales.unionByName(refused, allowMissingColumns=True)

    def load_audit(self, parts: list[Part] | None = None) -> DataFrame:
        return self.raw("load_audit", parts)

    def table(self, name: str, parts: list[Part] | None = None) -> DataFrame:
        return {"fact_sales": self.fact_sales, "dim_product": self.dim_product,
                "dim_customer": self.dim_customer, "dim_time": self.dim_time,
                "rejects": self.rejects, "load_audit": self.load_audit}[name](parts=parts)

    def stored_dimension_rows(self) -> DataFrame:
        """Every row in the dimensions' folders, superseded ones included, in one shape: what storage holds, not what readers see."""
        names = ("gender", "product_price", "supplier_id", "supplier_name", "store_id", "store_name", "order_date")
        types = {f.name: f.dataType for t in DIMENSIONS for f in TABLE_SCHEMAS[t].fields}

        def rows(table: str) -> DataFrame:
            schema = TABLE_SCHEMAS[table]
            own = self.spark.read.schema(schema).parquet(f"{self.root}/{table}")
            name = {"dim_product": "product_name", "dim_customer": "customer_name"}.get(table)
            return own.select(F.lit(table).alias("table_name"), F.col(STAR_KEYS[table]).alias("key_value"),
                              (F.col(name) if name else F.lit(None).cast("string")).alias("name"),
                              *[F.col(c) if c in schema.fieldNames() else F.lit(None).cast(types[c]).alias(c) for c in names])

        return reduce(DataFrame.unionByName, [rows(t) for t in DIMENSIONS if any(p.table == t for p in self.parts())])

    def register_tables(self, prefix: str = "") -> dict[str, str]:
        """Expose the star tables as temporary views for SQL; returns their names."""
        names = {name: f"{prefix}{name}" for name in (*STAR_TABLES, "rejects")}
        self._views.setdefault(self.root, {}).update({view: name for name, view in names.items()})
        self._renew_views(self.parts())
        return names

    def refresh_views(self) -> None:
        """Show loads by other applications in this process's views too; its own loads do so themselves."""
        self._renew_views(self.parts())

    def _renew_views(self, parts: list[Part]) -> None:
        """Point this process's views at the live parts, all of one state."""
        for view, name in self._views.get(self.root, {}).items():
            self.table(name, parts).createOrReplaceTempView(view)

    def batch_ids(self) -> list[int]:
        rows = self.load_audit().select("batch_id").distinct().collect()
        return sorted(r[0] for r in rows)

    def next_backfill_batch_id(self) -> int:
        """Batch loads take negative ids, apart from the stream's micro-batch ids."""
        return min([0, *(p.batches[0] for p in self.parts())]) - 1

    # -- changing -----------------------------------------------------------
    def _write(self, df: DataFrame, table: str, rows: int, batches: tuple[int, int],
               arrived: tuple | None = None, orders: tuple | None = None) -> Part:
        """Store rows as a new part, which nobody reads before the manifest names it."""
        part = Part(table, uuid.uuid4().hex[:16], batches, rows, arrived, orders)
        self._made.add(self._folder(part))
        df = df.select(*TABLE_SCHEMAS[table].fieldNames())
        writer = df.write
        if table == "fact_sales":
            # Facts stay in the order of their files, where neighbouring lines hold near orders: a search
            # for single orders skips pages by their ranges, and the rest by a Bloom filter.
            writer = (writer.option("parquet.bloom.filter.enabled#order_id", "true")
                      .option("parquet.bloom.filter.adaptive.enabled", "true"))
        writer.parquet(self._folder(part), compression=COMPRESSION)
        return part

    def _write_all(self, tables: list[tuple]) -> list[Part]:
        """Write several parts at the same time; small ones would leave most of a cluster idle."""
        with ThreadPoolExecutor(len(tables) or 1) as pool:
            return [f.result() for f in [pool.submit(inheritable_thread_target(self.spark)(self._write), *t) for t in tables]]

    def _audit(self, counts: dict, batch_id: int) -> tuple:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        row = [(*[int(counts.get(k, 0)) for k in ("rows_read", "lines", "skipped", "ignored", "rejected", "loaded")], now, batch_id)]
        return self.spark.createDataFrame(row, TABLE_SCHEMAS["load_audit"]).coalesce(1), "load_audit", 1, (batch_id, batch_id)

    def _switch(self, version: int, parts: list[Part]) -> None:
        self.manifest.switch(version, parts)
        self._renew_views(parts)

    def _stage(self, df: DataFrame, folder: str, name: str) -> DataFrame:
        """Write an intermediate once and read it back, cutting its lineage."""
        self._made.add(folder)
        df.write.parquet(f"{folder}/{name}", compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def _staging(self) -> str:
        return f"{self.root}/_staging/{uuid.uuid4().hex}"

    def _rewrite(self, parts: list[Part], gone: DataFrame) -> tuple[list[Part], list[Part]]:
        """Split parts into those to drop and new ones without the lines `gone(src_file, src_line)`."""
        jobs = []
        for p in parts:
            left = self.raw(p.table, [p]).join(gone, list(LINE_KEY), "left_anti")
            jobs.append((left, p.table, p.rows, p.batches, p.arrived, p.orders))
        return parts, self._write_all(jobs)

    def _without_batch(self, parts: list[Part], batch_id: int) -> list[Part]:
        """The live parts without a batch's own rows, which its next run replaces.

        A compacted dimension stays: the batch writes the same keys again, and later.
        """
        kept = []
        for p in parts:
            if not p.may_hold(batch_id):
                kept.append(p)
            elif p.batches[0] < p.batches[1]:
                if p.table not in DIMENSIONS and not self.raw(p.table, [p], batch_id).isEmpty():
                    rest = self.raw(p.table, [p]).where(F.col("batch_id") != F.lit(batch_id))
                    p = self._write(rest, p.table, p.rows, p.batches, p.arrived, p.orders)
                kept.append(p)
        return kept

    def _stored_orders(self, parts: list[Part], ids: DataFrame, span: tuple[int, int] | None) -> DataFrame | None:
        """Stored order ids near those of `ids(order_id)`, read from few parts, files and pages."""
        if span is None:
            return None
        parts = [p for p in parts if p.table == "fact_sales" and overlaps(p.orders, span)]
        if not parts:
            return None
        ranges = order_ranges(ids, *span)
        parts = [p for p in parts if any(overlaps(p.orders, r) for r in ranges)]
        near = [F.col("order_id") == lo if lo == hi else F.col("order_id").between(lo, hi) for lo, hi in ranges]
        return self.raw("fact_sales", parts).where(reduce(Column.__or__, near)).select("order_id")

    def _new_rows(self, final: DataFrame, batch_id: int, lookups: Lookups) -> tuple[list[tuple], dict]:
        """What to write for checked lines, leaving out empty tables, and how many lines load."""
        loads = F.col("reason").isNull()
        c = final.agg(
            F.count_if(loads).alias("loaded"), F.count_if(~loads).alias("rejected"),
            F.min(F.when(loads, F.col("order_id"))).alias("lo"), F.max(F.when(loads, F.col("order_id"))).alias("hi"),
            *[fn(F.when(which, F.col("arrived_at"))).alias(name) for name, which, fn in (
                ("first", loads, F.min), ("last", loads, F.max), ("first_bad", ~loads, F.min), ("last_bad", ~loads, F.max))]).first()
        own, arrived = (batch_id, batch_id), (_text(c["first"]), _text(c["last"]))
        jobs = []
        if c["rejected"]:
            jobs.append((reject_rows(final), "rejects", c["rejected"], own, (_text(c["first_bad"]), _text(c["last_bad"]))))
        if c["loaded"]:
            sales = fact_rows(final)
            jobs += [(rows, name, c["loaded"], own, arrived) for rows, name in (
                (customer_rows(sales, lookups), "dim_customer"), (product_rows(sales, lookups), "dim_product"), (time_rows(sales), "dim_time"))]
            jobs.append((sales, "fact_sales", c["loaded"], own, arrived, (c["lo"], c["hi"])))
        batch = F.lit(batch_id).cast("long").alias("batch_id")
        return [(df.select("*", batch), *rest) for df, *rest in jobs], {"loaded": c["loaded"], "rejected": c["rejected"]}

    def load_batch(self, feed: DataFrame, product_master: DataFrame | None, customer_master: DataFrame | None,
                   batch_id: int, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                   lookups: Lookups | None = None) -> dict:
        """Validate and load one batch of landed lines; returns its counts.

        Steps: collapse copies of a line; mark lines that earlier batches
        already processed (they are skipped) and header or blank lines (they
        are ignored); validate the rest against the masters; resolve duplicate
        orders against stored facts of other batches; write the rejects, the
        three dimensions, the facts and the counts; switch the manifest.
        ``lookups`` are the masters prepared once for many batches.
        """
        batch_id = int(batch_id)
        lookups = lookups or Lookups.of(product_master, customer_master)
        version, parts = self.manifest.read()
        others = self._without_batch(parts, batch_id)

        staging = self._staging()
        lines = counted_lines(feed)
        state = F.when(is_header() | is_blank(), F.lit("ignored")).otherwise(F.lit("new"))
        if others:
            # Copies of a line landed at the same instant, so only parts of the feed's arrival range matter.
            span = feed.agg(F.min("arrived_at").alias("lo"), F.max("arrived_at").alias("hi")).first()
            span = None if span.lo is None else (_text(span.lo), _text(span.hi))
            seen = [self.raw(name, near) for name in ("fact_sales", "rejects")
                    if (near := [p for p in others if p.table == name and overlaps(p.arrived, span)])]
            if seen:
                done = reduce(DataFrame.unionByName, [
                    t.where(F.col("arrived_at").between(*[F.lit(at).cast("timestamp_ntz") for at in span or (None, None)]))
                    .select(*LINE_KEY) for t in seen]).distinct().withColumn("done", F.lit(True))
                lines = self._stage(lines.join(done, list(LINE_KEY), "left"), staging, "seen-lines")
                state = F.when(F.col("done"), F.lit("skipped")).otherwise(state)
        lines = lines.withColumn("state", state)
        c = lines.agg(
            F.sum("copies").alias("rows_read"), F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("state") == "skipped").alias("skipped"), F.count_if(F.col("state") == "ignored").alias("ignored")).first().asDict()
        new, stored = lines.where("state = 'new'").select(*feed.columns), None
        if any(p.table == "fact_sales" for p in others):
            ids = new.select(parse_long("order_id").alias("order_id")).where("order_id is not null")
            span = ids.agg(F.min("order_id"), F.max("order_id")).first()
            stored = self._stored_orders(others, ids, None if span[0] is None else tuple(span))
        # What facts, dimensions and rejects need, and nothing that the masters can give again.
        final = self._stage(validate_lines(new, lookups, stored, broadcast_bytes).select(
            *FACT_COLUMNS, *LINEAGE, "reason", F.when(F.col("reason").isNotNull(), F.col("raw_record")).alias("raw_record")),
            staging, "final")

        jobs, counts = self._new_rows(final, batch_id, lookups)
        audit = {k: int(v or 0) for k, v in {**c, **counts}.items()}
        self._switch(version, others + self._write_all([*jobs, self._audit(audit, batch_id)]))
        self._remove(staging)
        return {"batch_id": batch_id, **audit}

    def compact(self) -> int:
        """Leave one part with one row per key of each dimension; returns how many parts that replaced.

        What readers see stays the same, and compacting again changes nothing.
        """
        version, parts = self.manifest.read()
        old = {name: own for name in DIMENSIONS if len(own := [p for p in parts if p.table == name]) > 1}
        new = self._write_all([
            (self._dimension(name, own), name, sum(p.rows for p in own), (min(p.batches[0] for p in own), max(p.batches[1] for p in own)))
            for name, own in old.items()])
        replaced = [p for own in old.values() for p in own]
        if replaced:
            self._switch(version, [p for p in parts if p not in replaced] + new)
        return len(replaced)

    def retry_rejected(self, product_master: DataFrame, customer_master: DataFrame) -> dict:
        """Load rejected lines whose product or customer record has since been delivered or corrected.

        They are checked against each product's latest delivery.  An order that is
        already stored stays as it is; of several lines of one order the first in
        arrival order loads.  Recovered lines form a batch of their own and leave
        the rejects; all others stay there with their reason.
        """
        version, parts = self.manifest.read()
        staging, batch_id = self._staging(), self.next_backfill_batch_id()
        waiting = self.raw("rejects", parts).where(F.col("reject_reason").isin(*RETRIED_REASONS))
        lookups = Lookups.of(product_master, customer_master).latest()
        checked = self._stage(check_lines(typed_fields(raw_fields(waiting)), lookups).where("reason is null"), staging, "checked")
        span = checked.agg(F.min("order_id"), F.max("order_id")).first()
        stored = self._stored_orders(parts, checked, None if span[0] is None else tuple(span))
        final = self._stage(resolve_duplicates(checked, stored).where("reason is null"), staging, "final")
        jobs, counts = self._new_rows(final, batch_id, lookups)
        if counts["loaded"]:
            arrived = jobs[0][4]
            old, new = self._rewrite([p for p in parts if p.table == "rejects" and overlaps(p.arrived, arrived)], final.select(*LINE_KEY))
            audit = self._audit({"loaded": counts["loaded"], "rejected": -counts["loaded"]}, batch_id)
            self._switch(version, [p for p in parts if p not in old] + new + self._write_all([*jobs, audit]))
        self._remove(staging)
        return {"batch_id": batch_id, "loaded": counts["loaded"]}

    def withdraw(self, product_master: DataFrame, customer_master: DataFrame, arrived_from: str,
                 arrived_before: str, files: list[str] | None = None) -> dict:
        """Take lines that landed in a period, of all files or some, out of the star as if they had never landed.

        The first line in arrival order that was rejected as a duplicate of a
        withdrawn order takes its place.  Dimension rows of the orders' products,
        customers and time keys go back to what the last remaining sale gives, or
        go away.  Only batches with lines of the period are written anew.  The lines
        may be delivered and loaded again later.  Sums kept by live reports are
        not corrected.
        """
        version, parts = self.manifest.read()
        staging, batch_id = self._staging(), self.next_backfill_batch_id()
        at = F.col("arrived_at")
        gone = (at >= F.lit(arrived_from).cast("timestamp_ntz")) & (at < F.lit(arrived_before).cast("timestamp_ntz"))
        if files is not None:
            gone &= F.col("src_file").isin(files)
        period = tuple(_dt.datetime.fromisoformat(t).isoformat() for t in (arrived_from, arrived_before))
        facts, rejects = ([p for p in parts if p.table == name and overlaps(p.arrived, period)] for name in ("fact_sales", "rejects"))
        sold = self._stage(self.raw("fact_sales", facts).where(gone), staging, "withdrawn-facts")
        refused = self._stage(self.raw("rejects", rejects).where(gone).select(*LINE_KEY), staging, "withdrawn-rejects")
        n_sold, n_refused = sold.count(), refused.count()
        if not n_sold + n_refused:
            self._remove(staging)
            return {"batch_id": batch_id, "withdrawn": 0, "rejects_withdrawn": 0, "loaded": 0}

        lookups = Lookups.of(product_master, customer_master)
        others = self.raw("rejects", parts).where((F.col("reject_reason") == "duplicate_order_id") & ~gone)
        heirs = typed_fields(raw_fields(others)).join(sold.select("order_id"), "order_id", "left_semi")
        final = self._stage(resolve_duplicates(check_lines(heirs, lookups)).where("reason is null"), staging, "heirs")
        jobs, counts = self._new_rows(final, batch_id, lookups)
        heir_facts = [job for job in jobs if job[1] == "fact_sales"]
        if heir_facts:
            rejects = [p for p in parts if p.table == "rejects" and (p in rejects or overlaps(p.arrived, heir_facts[0][4]))]
        old, new = self._rewrite(facts, sold.select(*LINE_KEY))
        for dropped, written in [self._rewrite(rejects, refused.union(final.select(*LINE_KEY)))]:
            old, new = old + dropped, new + written
        new += self._write_all(heir_facts)

        changed = sold.select("product_id", "customer_id", "time_id").union(final.select("product_id", "customer_id", "time_id"))
        left = self.raw("fact_sales", [p for p in parts if p not in old] + new)
        dimensions = [p for p in parts if p.table in DIMENSIONS]
        span = (min(p.batches[0] for p in parts), max(p.batches[1] for p in parts))
        audit = {"lines": -n_sold - n_refused, "rejected": -n_refused - counts["loaded"], "loaded": counts["loaded"] - n_sold}
        new += self._write_all([*((self._corrected(name, dimensions, left, changed, lookups), name, n_sold, (batch_id, span[1]))
                                  for name in DIMENSIONS), self._audit(audit, batch_id)])
        self._switch(version, [p for p in parts if p not in old and p not in dimensions] + new)
        self._remove(staging)
        return {"batch_id": batch_id, "withdrawn": n_sold, "rejects_withdrawn": n_refused, "loaded": counts["loaded"]}

    def _corrected(self, name: str, parts: list[Part], facts: DataFrame, changed: DataFrame, lookups: Lookups) -> DataFrame:
        """A dimension in which the rows of changed keys are derived again from their last sale in `facts`."""
        key = STAR_KEYS[name]
        keys = changed.select(key).distinct()
        last = latest_per_key(facts.join(keys, key, "left_semi"), key, LINEAGE)
        if name != "dim_time":
            # A sale that loaded only after a later delivery has its record from there.
            usable = F.col("product_usable" if name == "dim_product" else "customer_usable")
            found = enrich(last, lookups)
            late = found.where(~F.coalesce(usable, F.lit(False))).select(*last.columns)
            last = found.where(usable).unionByName(enrich(late, lookups.latest())).withColumn("product_price", F.col("stored_price"))
        columns = TABLE_SCHEMAS[name].fieldNames()
        return self._dimension(name, parts).join(keys, key, "left_anti").select(*columns).unionByName(last.select(*columns))
