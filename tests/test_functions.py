"""Column functions on small hand-made inputs, including odd ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailstar.functions.calendar import half_of_year, is_weekend, season, week_of_year
from retailstar.functions.parsing import (clean_price, parse_int, parse_long, parse_order_date,
                                          sale_amount, stored_price)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_integers(spark):
    texts = ["0007", " 7 ", "+7", "-7", "3.0", "1e6", "two", "", None, "9223372036854775807",
             "9223372036854775808", "2147483648"]
    assert one_col(spark, texts, parse_long) == [7, 7, 7, -7, None, None, None, None, None,
                                                  9223372036854775807, None, 2147483648]
    assert one_col(spark, texts, parse_int)[-1] is None


def test_order_dates(spark):
    texts = ["2019-06-16 03:04:05 PM", "2019-06-16 03:04:05 pm", "  2017-2-3 4:5:6  ",
             "2019-02-30 10:00:00", "2019-01-01 25:00:00", "2019/01/01 10:00:00",
             "2019-01-01", "2019-01-01 10:00:00 extra", "2019-01-01 10:00:00PM"]
    got = one_col(spark, texts, parse_order_date)
    assert got[0] == dt.datetime(2019, 6, 16, 3, 4, 5)
    assert got[1] == dt.datetime(2019, 6, 16, 3, 4, 5)
    assert got[2] == dt.datetime(2017, 2, 3, 4, 5, 6)
    assert got[3:] == [None] * 6


def test_prices(spark):
    texts = ["$1,299.00", "-5$", "USD 4.55", "1.0055555", "12.50.3", "n/a", "", ".5",
             "123456789.00"]
    prices = one_col(spark, texts, clean_price)
    assert prices[:4] == [Decimal("1299"), Decimal("5"), Decimal("4.55"), Decimal("1.005556")]
    assert prices[4:7] == [None, None, None]
    assert prices[7] == Decimal("0.5")
    stored = one_col(spark, texts, lambda c: stored_price(clean_price(c)))
    assert stored[3] == Decimal("1.01") and stored[8] is None


def test_sale_rounds_half_up(spark):
    df = spark.createDataFrame([(Decimal("1.005"), 10), (Decimal("1.005"), -1)],
                               "p decimal(18,6), q int")
    assert [r[0] for r in df.select(sale_amount("p", "q")).collect()] == [
        Decimal("10.05"), Decimal("-1.01")]


def test_calendar(spark):
    days = [dt.datetime(2017, 1, 1), dt.datetime(2019, 12, 30), dt.datetime(2019, 6, 14),
            dt.datetime(2020, 12, 31)]
    assert one_col(spark, days, week_of_year, "timestamp_ntz") == [0, 53, 24, 53]
    months = [1, 3, 6, 9, 12]
    assert one_col(spark, months, season, "int") == ["Winter", "Spring", "Summer", "Fall",
                                                     "Winter"]
    assert one_col(spark, months, half_of_year, "int") == [1, 1, 1, 2, 2]
    # Weekday codes run 1 = Sunday to 7 = Saturday; the default weekend is 6 and 7.
    assert one_col(spark, [1, 5, 6, 7], is_weekend, "int") == [False, False, True, True]
