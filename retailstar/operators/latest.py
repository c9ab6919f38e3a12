"""Keep the last-written row per key: the net effect of a series of upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.operators.joins import lookup_join

# What a key and its latest time take in a broadcast.
KEY_BYTES = 96


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str],
                   columns: list[str] | None = None) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``.

    A grouped ``max_by`` is a partial aggregate, so a key with very many rows
    is reduced on every task before the shuffle instead of in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = columns or [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*columns), F.struct(*order)).alias("__v"))
    return picked.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in columns])


def latest_candidates(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The rows that hold the greatest `order[0]` of their key; rows without a key are left out.

    Only these can be the latest by the whole `order`. A number or time per key fits a
    hash table, whereas an order with text in it makes Spark sort all rows by key.
    """
    last = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(order[0]).alias("__last"))).checkpoint()
    return lookup_join(df, last, key, "inner", condition=lambda: F.col(order[0]).eqNullSafe(F.col("__last")), salt_on=order,
                       right_bytes=KEY_BYTES * last.count()).drop("__last")
