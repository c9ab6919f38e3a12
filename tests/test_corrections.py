"""Changes to a stored star: compaction, withdrawal of deliveries and retried lines."""

import os

import pytest
from pyspark.sql import functions as F

from retailstar.manifest import Manifest, ManifestConflict
from retailstar.plans.star import Inputs
from retailstar.warehouse import Warehouse, order_ranges

from .test_safe_loads import line
from .test_warehouse import rows, star_of


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return Inputs.from_folder(spark, f"{data_dir}/odd")


def test_withdrawn_lines_leave_the_star_of_a_load_without_them(spark, inputs, tmp_path):
    period = ("2019-03-01", "2019-06-01")
    wh = Warehouse.open(spark, str(tmp_path / "wh"))
    cut = F.lit("2019-05-01").cast("timestamp_ntz")
    wh.load_batch(inputs.feed.where(F.col("arrived_at") < cut), inputs.product_master, inputs.customer_master, batch_id=-1)
    wh.load_batch(inputs.feed.where(F.col("arrived_at") >= cut), inputs.product_master, inputs.customer_master, batch_id=-2)
    counts = wh.withdraw(inputs.product_master, inputs.customer_master, *period)
    rest = Warehouse.open(spark, str(tmp_path / "rest"))
    gone = F.col("arrived_at").between(*[F.lit(t).cast("timestamp_ntz") for t in period]) & (F.col("arrived_at") < period[1])
    rest.load_batch(inputs.feed.where(~gone), inputs.product_master, inputs.customer_master, batch_id=-1)
    want = star_of(rest)
    assert star_of(wh) == want and counts["withdrawn"] > 0
    assert wh.load_audit().agg(F.sum("loaded")).first()[0] == sum(want["fact_sales"].values())
    assert wh.withdraw(inputs.product_master, inputs.customer_master, *period)["withdrawn"] == 0
    assert star_of(wh) == want


def test_two_writers_cannot_both_switch(spark, tmp_path):
    one, two = (Manifest(spark, str(tmp_path / "m")) for _ in range(2))
    one.switch(0, [])
    with pytest.raises(ManifestConflict):
        two.switch(0, [])
    assert two.read() == (1, [])


def test_order_ranges_leave_out_wide_gaps(spark):
    ids = spark.createDataFrame([(i,) for i in [3, *range(10_000, 10_050), 2**62]], "order_id long")
    assert order_ranges(ids, 3, 2**62, most=2) == [(3, 10_049), (2**62, 2**62)]
    near = ids.where("order_id < 20000")
    assert order_ranges(near, 3, 10_049, most=2) == [(3, 3), (10_000, 10_049)]
    assert order_ranges(near, 3, 10_049, most=1) == [(3, 10_049)]
