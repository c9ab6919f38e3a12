"""Joins of the large line stream to keyed lookup tables.

Two paths, chosen by a measured size:

* the lookup side takes at most ``broadcast_bytes``: it is broadcast and the
  lines are joined where they lie, with no shuffle of the large side;
* otherwise both sides shuffle on the key.  Keys that hold a large share of
  the lines (one best-selling product can hold a third of all sales) are
  found from a sample and salted: their lines are spread over
  ``salt_buckets`` tasks and their lookup rows are copied to each bucket.
  Lines without a key match nothing and are spread in the same way.
  Results are whole; the sample only decides which keys to salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 256 << 20
# What a lookup row takes besides its text: numbers, decimals, flags and the hash table's own share.
ROW_BYTES = 192
DEFAULT_SALT_BUCKETS = 64
# A key holding at least this share of the sampled lines is salted.
DEFAULT_HOT_SHARE = 0.01
DEFAULT_SAMPLE_FRACTION = 0.01

_SALT = "__salt"


def byte_size(df: DataFrame) -> int:
    """Upper estimate of the memory that the rows take in a broadcast, their texts counted in full."""
    texts = [F.coalesce(F.octet_length(name), F.lit(0)).cast("long") for name, kind in df.dtypes if kind in ("string", "binary")]
    row = F.lit(ROW_BYTES).cast("long")
    for text in texts:
        row = row + text
    return df.agg(F.sum(row)).first()[0] or 0


def hot_keys(left: DataFrame, key: str, share: float = DEFAULT_HOT_SHARE,
             fraction: float = DEFAULT_SAMPLE_FRACTION, seed: int = 7) -> list:
    """Keys holding at least ``share`` of a sample of ``left``.

    At most ``1 / share`` keys can qualify, so the collected list is bounded.
    """
    sample = left.select(key).where(F.col(key).isNotNull()).sample(False, fraction, seed)
    total = sample.count()
    if total == 0:
        return []
    counts = sample.groupBy(key).count().where(F.col("count") >= share * total)
    return [r[0] for r in counts.select(key).limit(int(1 / share) + 1).collect()]


def lookup_join(left: DataFrame, right: DataFrame, key: str, how: str = "left",
                condition=None, salt_on: list[str] | None = None,
                broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                salt_buckets: int = DEFAULT_SALT_BUCKETS,
                right_bytes: int | None = None) -> DataFrame:
    """Join ``left`` to the lookup table ``right`` on the column ``key``.

    ``condition`` is an optional function ``(left_cols, right_cols) -> Column``
    of extra join conditions; ``right`` must name its key ``key`` too and
    have no other column in common with ``left``.  ``salt_on`` names the left
    columns whose hash spreads a hot key's lines (defaults to all of ``left``'s
    columns).
    """
    if right_bytes is None:
        right_bytes = byte_size(right)
    r = right.withColumnRenamed(key, f"__r_{key}")
    rk = F.col(f"__r_{key}")

    def cond(extra: Column | None = None) -> Column:
        c = F.col(key) == rk
        if condition is not None:
            c = c & condition()
        if extra is not None:
            c = c & extra
        return c

    if right_bytes <= broadcast_bytes:
        return left.join(F.broadcast(r), cond(), how).drop(f"__r_{key}")

    hot = hot_keys(left, key)
    spread = salt_on or left.columns
    is_hot_left = F.col(key).isin(hot)
    salted_left = left.withColumn(
        _SALT, F.when(is_hot_left | F.col(key).isNull(), F.pmod(F.xxhash64(*spread), F.lit(salt_buckets)))
        .otherwise(F.lit(0)))
    r_salt = f"__r{_SALT}"
    salted_right = r.withColumn(
        r_salt, F.explode(F.when(rk.isin(hot), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                          .otherwise(F.array(F.lit(0)))))
    joined = salted_left.join(salted_right, cond(F.col(_SALT) == F.col(r_salt)), how)
    return joined.drop(f"__r_{key}", _SALT, r_salt)
