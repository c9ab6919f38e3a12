"""Loads that must not lose or repeat anything: late, repeated, empty and unreadable input."""

import datetime as dt
import os

import pytest

from retailstar.functions.parsing import parse_long

HEADER = ("order_id", "order_date", "product_id", "quantity", "customer_id", "time_id", None)


def line(order, quantity="1"):
    """A made-up till line for the test: one kettle at 20.00."""
    return (order, "2018-12-30 10:00:00", "1", quantity, "10", "20181230", None)


def test_a_line_break_after_a_number_is_not_part_of_it(spark):
    rows = spark.createDataFrame([("7",), (" 7 ",), ("7\n",)], "x string")
    assert [r[0] for r in rows.select(parse_long("x")).collect()] == [7, 7, None]
