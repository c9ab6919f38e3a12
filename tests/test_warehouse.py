"""Stored loads: incremental, replayed and reset loads leave the star of one full load."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from retailstar.plans.star import Inputs
from retailstar.warehouse import Warehouse

from .conftest import duck_for


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return Inputs.from_folder(spark, f"{data_dir}/sf0.001")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def full_star(spark, inputs, tmp_path, name):
    wh = Warehouse.open(spark, str(tmp_path / name))
    wh.load_batch(inputs.feed, inputs.product_master, inputs.customer_master, batch_id=-1)
    return wh


def star_of(wh):
    return {n: rows(wh.table(n)) for n in ("fact_sales", "dim_product", "dim_customer",
                                           "dim_time")} | {
        "rejects": rows(wh.rejects().drop("batch_id"))}


def test_full_load_matches_sql(spark, inputs, data_dir, tmp_path):
    from retailstar.plans import reference_sql as sql
    wh = full_star(spark, inputs, tmp_path, "full")
    con = duck_for(f"{data_dir}/sf0.001")
    assert rows(wh.fact_sales()) == Counter(con.execute(sql.FACT_SALES_SQL).fetchall())
    assert rows(wh.dim_time()) == Counter(con.execute(sql.DIM_TIME_SQL).fetchall())
    audit = wh.load_audit().collect()[0]
    assert audit["lines"] == audit["ignored"] + audit["rejected"] + audit["loaded"]


def test_stored_tables_are_packed_tightly(spark, inputs, tmp_path):
    wh = full_star(spark, inputs, tmp_path, "packed")
    files = list((tmp_path / "packed").glob("gen=*/*/part=*/*.parquet"))
    assert {f.parent.parent.name for f in files} == {p.table for p in wh.parts()}
    assert {pq.read_metadata(f).row_group(0).column(0).compression for f in files if pq.read_metadata(f).num_row_groups} == {"ZSTD"}


def test_incremental_replay_and_reset(spark, inputs, tmp_path):
    full = star_of(full_star(spark, inputs, tmp_path, "full"))
    wh = Warehouse.open(spark, str(tmp_path / "inc"))
    cut = F.lit("2019-01-01").cast("timestamp_ntz")
    early, late = inputs.feed.where(F.col("arrived_at") < cut), inputs.feed.where(
        F.col("arrived_at") >= cut)
    wh.load_batch(early, inputs.product_master, inputs.customer_master, batch_id=-1)
    wh.load_batch(late, inputs.product_master, inputs.customer_master, batch_id=-2)
    assert star_of(wh) == full
    # The same batch run again, and the same files delivered again as a new batch.
    wh.load_batch(late, inputs.product_master, inputs.customer_master, batch_id=-2)
    wh.load_batch(late, inputs.product_master, inputs.customer_master, batch_id=-3)
    assert star_of(wh) == full
    reset = Warehouse.open(spark, str(tmp_path / "inc"), reset=True)
    assert reset.fact_sales().count() == 0
    reset.load_batch(inputs.feed, inputs.product_master, inputs.customer_master, batch_id=-1)
    assert star_of(Warehouse.open(spark, str(tmp_path / "inc"))) == full
