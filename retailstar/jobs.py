"""Ready-to-run jobs over a folder of inputs.

Each job takes a session and a folder holding ``txn_feed.parquet``,
``product_master.parquet`` and ``customer_master.parquet`` and returns a
DataFrame.  Jobs that keep a stored star create their warehouse in a new
folder under the shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.operators.masters import current_products, master_problems, product_versions
from retailstar.operators.quality import (column_limit_violations, foreign_key_violations,
                                          integrity_summary, not_null_violations,
                                          primary_key_violations)
from retailstar.operators.validate import Lookups, check_lines
from retailstar.plans import analysis, audits, reports
from retailstar.plans.star import Inputs, Star
from retailstar.schemas import FACT_COLUMNS
from retailstar.session import prepare_session, work_dir
from retailstar.sources.feed import data_lines, transaction_lines
from retailstar.sources.masters import customer_records, price_table, product_records
from retailstar.warehouse import Warehouse

# The year the year-bound reports cover.
REPORT_YEAR = 2019
# Lines landing before this instant form the first load of the incremental jobs.
FIRST_LOAD_CUTOFF = "2019-01-01 00:00:00"
# The deliveries that the withdrawal job takes back landed from the first instant until before the second.
WITHDRAWN_PERIOD = ("2019-03-01 00:00:00", "2019-04-01 00:00:00")


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    prepare_session(spark)
    return Inputs.from_folder(spark, folder)


def _star(spark: SparkSession, folder: str) -> Star:
    return _inputs(spark, folder).star()


def _checked(spark: SparkSession, folder: str) -> DataFrame:
    """All data lines, enriched and checked, without looking for orders that repeat."""
    i = _inputs(spark, folder)
    return check_lines(data_lines(i.feed), Lookups.of(i.product_master, i.customer_master))


def _sj(star: Star) -> DataFrame:
    return reports.star_join(star.fact_sales, star.dim_product, star.dim_time)


# -- sources and cleaning ----------------------------------------------------
def read_transaction_lines(spark: SparkSession, folder: str) -> DataFrame:
    return transaction_lines(_inputs(spark, folder).feed)


def read_product_master(spark: SparkSession, folder: str) -> DataFrame:
    return product_records(_inputs(spark, folder).product_master)


def read_customer_master(spark: SparkSession, folder: str) -> DataFrame:
    return customer_records(_inputs(spark, folder).customer_master)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.repeated_lines(_inputs(spark, folder).feed)


def parse_integer_fields(spark: SparkSession, folder: str) -> DataFrame:
    return audits.parsed_integer_fields(_inputs(spark, folder).feed)


def clean_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    return audits.parsed_order_dates(_inputs(spark, folder).feed)


def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    return price_table(_inputs(spark, folder).product_master)


def master_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return master_problems(i.product_master, i.customer_master)


def current_product_records(spark: SparkSession, folder: str) -> DataFrame:
    return current_products(_inputs(spark, folder).product_master)


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    return product_versions(_inputs(spark, folder).product_master)


# -- validation and enrichment -------------------------------------------------
def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.rejects(_star(spark, folder).validated)


def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.enrich_output(_checked(spark, folder))


def unmatched_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unmatched(_checked(spark, folder))


def check_column_limits(spark: SparkSession, folder: str) -> DataFrame:
    return audits.column_limit_breaks(_checked(spark, folder))


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_orders(_checked(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audits.reject_summary(_star(spark, folder).validated)


def sale_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.sale_amounts(_star(spark, folder).validated)


# -- the star ---------------------------------------------------------------------
def star_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table of a full load, derived without storing it."""
    return _star(spark, folder).fact_sales


def load_star_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed line into a new warehouse in one batch; return its facts."""
    i = _inputs(spark, folder)
    wh = Warehouse.open(spark, work_dir(spark, "warehouse"))
    wh.load_batch(i.feed, i.product_master, i.customer_master,
                  batch_id=wh.next_backfill_batch_id())
    return wh.fact_sales()


def _loaded_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    i = _inputs(spark, folder)
    wh = Warehouse.open(spark, work_dir(spark, "warehouse"))
    wh.load_batch(i.feed, i.product_master, i.customer_master,
                  batch_id=wh.next_backfill_batch_id())
    return wh


_STORED: dict[tuple, Warehouse] = {}


def _input_signature(spark: SparkSession, folder: str) -> tuple:
    """Length and modification time of each input file, to notice changed inputs."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    sig = [spark.sparkContext.applicationId, folder]
    for name in ("txn_feed", "product_master", "customer_master"):
        p = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
        st = p.getFileSystem(conf).getContentSummary(p)
        mt = p.getFileSystem(conf).getFileStatus(p).getModificationTime()
        sig += [st.getLength(), mt]
    return tuple(sig)


def stored_star(spark: SparkSession, folder: str) -> "_StoredStar":
    """The star of ``folder`` loaded into a warehouse once per session and input state.

    Reports and integrity checks read the stored tables, as they would in a
    running warehouse, instead of re-validating the feed on every call.
    """
    key = _input_signature(spark, folder)
    wh = _STORED.get(key)
    if wh is None:
        wh = _STORED[key] = _loaded_warehouse(spark, folder)
    return _StoredStar(wh)


def _two_step_warehouse(spark: SparkSession, folder: str, repeat_last: bool = False) -> Warehouse:
    """Load lines landing before the cutoff, then the rest as a second batch, which may run twice."""
    i = _inputs(spark, folder)
    wh = Warehouse.open(spark, work_dir(spark, "warehouse"))
    cutoff = F.lit(FIRST_LOAD_CUTOFF).cast("timestamp_ntz")
    wh.load_batch(i.feed.where(F.col("arrived_at") < cutoff), i.product_master,
                  i.customer_master, batch_id=wh.next_backfill_batch_id())
    second = wh.next_backfill_batch_id()
    for _ in range(1 + repeat_last):
        wh.load_batch(i.feed.where(F.col("arrived_at") >= cutoff), i.product_master,
                      i.customer_master, batch_id=second)
    return wh


def upsert_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _two_step_warehouse(spark, folder).dim_product()


def upsert_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _two_step_warehouse(spark, folder).dim_customer()


def upsert_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    return _two_step_warehouse(spark, folder).dim_time()


def append_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _two_step_warehouse(spark, folder).fact_sales()


def incremental_file_load(spark: SparkSession, folder: str) -> DataFrame:
    return _two_step_warehouse(spark, folder).fact_sales()


def replay_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all lines in two batches, then run the second again; it replaces its own rows."""
    return _two_step_warehouse(spark, folder, repeat_last=True).fact_sales()


def rebuild_star_from_scratch(spark: SparkSession, folder: str) -> DataFrame:
    """Drop a warehouse that holds an earlier load, its stream progress included, and reload all lines."""
    i = _inputs(spark, folder)
    location = work_dir(spark, "warehouse")
    old = Warehouse.open(spark, location)
    cutoff = F.lit(FIRST_LOAD_CUTOFF).cast("timestamp_ntz")
    old.load_batch(i.feed.where(F.col("arrived_at") < cutoff), i.product_master,
                   i.customer_master, batch_id=old.next_backfill_batch_id())
    wh = Warehouse.open(spark, location, reset=True, free=True)
    wh.load_batch(i.feed, i.product_master, i.customer_master,
                  batch_id=wh.next_backfill_batch_id())
    return wh.fact_sales()


def compact_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the dimensions after two loads and list every row that their folders then hold."""
    wh = _two_step_warehouse(spark, folder)
    wh.compact()
    wh.free_superseded()
    return wh.stored_dimension_rows()


def withdraw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load everything, take one month's deliveries back out, and return the facts that are left."""
    i = _inputs(spark, folder)
    wh = _loaded_warehouse(spark, folder)
    wh.withdraw(i.product_master, i.customer_master, *WITHDRAWN_PERIOD)
    return wh.fact_sales()


def retry_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load everything, then the rejected lines that the latest product records make good."""
    i = _inputs(spark, folder)
    wh = _loaded_warehouse(spark, folder)
    wh.retry_rejected(i.product_master, i.customer_master)
    return wh.fact_sales()


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    return _sj(stored_star(spark, folder)).drop("customer_id")


def calendar_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return audits.calendar_attributes(stored_star(spark, folder).fact_sales)


def time_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Over the stored facts, which keep the arrival key of the line they came from."""
    return audits.time_id_conflicts(stored_star(spark, folder).warehouse.fact_sales(lineage=True))


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return audits.arrival_lateness(stored_star(spark, folder).warehouse.fact_sales(lineage=True))


def load_audit_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """What a stored load made of each landed file."""
    return audits.load_audit_by_file(_inputs(spark, folder).feed, stored_star(spark, folder).warehouse.line_outcomes())


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    star = stored_star(spark, folder)
    return audits.load_reconciliation(_inputs(spark, folder).feed, star.warehouse.line_outcomes(), reports.revenue_rollup(_sj(star)))


# -- integrity of the stored star ------------------------------------------------
def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return primary_key_violations(stored_star(spark, folder).warehouse)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return foreign_key_violations(stored_star(spark, folder).warehouse)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return not_null_violations(stored_star(spark, folder).warehouse)


def star_integrity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return integrity_summary(stored_star(spark, folder).warehouse)


def stored_column_limits(spark: SparkSession, folder: str) -> DataFrame:
    return column_limit_violations(stored_star(spark, folder).warehouse)


# -- reports ---------------------------------------------------------------------------
def report_top_product_months(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_product_months(_sj(stored_star(spark, folder)), REPORT_YEAR)


def report_top_product_months_sat_sun(spark: SparkSession, folder: str) -> DataFrame:
    from retailstar.functions.calendar import SATURDAY_SUNDAY
    return reports.top_product_months(_sj(stored_star(spark, folder)), REPORT_YEAR,
                                      weekend_days=SATURDAY_SUNDAY)


def report_store_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_quarter(_sj(stored_star(spark, folder)), REPORT_YEAR)


def report_supplier_contribution(spark: SparkSession, folder: str) -> DataFrame:
    star = stored_star(spark, folder)
    return reports.supplier_contribution(star.fact_sales, star.dim_product)


def report_seasonal(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seasonal(_sj(stored_star(spark, folder)))


def report_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_rollup(_sj(stored_star(spark, folder)))


def report_half_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.half_year(_sj(stored_star(spark, folder)))


def report_store_quarterly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_quarterly(_sj(stored_star(spark, folder)))


def store_quarterly_view(spark: SparkSession, folder: str) -> DataFrame:
    """Define the quarterly view over the newest state of a stored star and read it back."""
    wh = stored_star(spark, folder).warehouse
    names = wh.register_tables(prefix=f"wh_{wh.generation}_")
    reports.register_store_quarterly_view(spark, names["fact_sales"], names["dim_product"],
                                          names["dim_time"])
    return reports.read_view(spark)


def revaluation_gap(spark: SparkSession, folder: str) -> DataFrame:
    star = stored_star(spark, folder)
    return reports.revaluation_gap(star.fact_sales, star.dim_product)


def daily_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    star = stored_star(spark, folder)
    return reports.daily_store_revenue(star.fact_sales, star.dim_product)


def approx_distinct_customers_per_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_customers_per_store(_sj(stored_star(spark, folder)))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    star = stored_star(spark, folder)
    return analysis.customer_cohorts(star.fact_sales, star.dim_time)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    star = stored_star(spark, folder)
    return analysis.products_bought_together(star.fact_sales, star.dim_time)


def late_lines_by_store(spark: SparkSession, folder: str) -> DataFrame:
    star = stored_star(spark, folder)
    return analysis.late_lines_by_store(star.warehouse.fact_sales(lineage=True), star.dim_product)


def returns_without_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.returns_without_purchase(stored_star(spark, folder).fact_sales)


REPORTS = {
    "report_top_product_months": lambda sj, star: reports.top_product_months(sj, REPORT_YEAR),
    "report_store_quarter": lambda sj, star: reports.store_quarter(sj, REPORT_YEAR),
    "report_supplier_contribution": lambda sj, star: reports.supplier_contribution(
        star.fact_sales, star.dim_product),
    "report_seasonal": lambda sj, star: reports.seasonal(sj),
    "report_revenue_rollup": lambda sj, star: reports.revenue_rollup(sj),
    "report_half_year": lambda sj, star: reports.half_year(sj),
    "report_store_quarterly": lambda sj, star: reports.store_quarterly(sj),
}


def report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse, write each report and the quarterly view to its own folder.

    Returns one row per report: its name, output folder and row count.
    """
    wh = _loaded_warehouse(spark, folder)
    out = f"{wh.root}/reports"
    star = _StoredStar(wh)
    sj = _sj(star)
    rows = []
    for name, make in REPORTS.items():
        make(sj, star).write.mode("overwrite").parquet(f"{out}/{name}")
        rows.append((name, f"{out}/{name}"))
    names = wh.register_tables(prefix=f"wh_{wh.generation}_")
    reports.register_store_quarterly_view(spark, names["fact_sales"], names["dim_product"],
                                          names["dim_time"])
    reports.read_view(spark).write.mode("overwrite").parquet(f"{out}/store_quarterly_view")
    rows.append(("store_quarterly_view", f"{out}/store_quarterly_view"))
    written = spark.createDataFrame(rows, "report string, path string")
    counts = [spark.read.parquet(p).select(F.lit(n).alias("report"),
                                           F.count(F.lit(1)).alias("row_count"))
              for n, p in rows]
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    return written.join(union.groupBy("report").agg(F.sum("row_count").alias("row_count")),
                        "report").orderBy("report")


class _StoredStar:
    """Star tables read back from a warehouse, shaped like :class:`Star`."""

    def __init__(self, wh: Warehouse):
        self.warehouse = wh
        self.fact_sales = wh.fact_sales().select(*FACT_COLUMNS)
        self.dim_product = wh.dim_product()
        self.dim_time = wh.dim_time()
        self.dim_customer = wh.dim_customer()
