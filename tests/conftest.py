import os

import duckdb
import pytest

from retailstar.session import get_session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = get_session(app="retailstar-tests", master="local[4]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


def duck_for(folder):
    con = duckdb.connect()
    for t in ("txn_feed", "product_master", "customer_master"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows, duck_rows, ordered=False):
    def norm(rows):
        return [tuple(v for v in r) for r in rows]
    a, b = norm(spark_rows), norm(duck_rows)
    if ordered:
        assert a == b
    else:
        from collections import Counter
        ca, cb = Counter(a), Counter(b)
        missing = list((cb - ca).elements())[:5]
        extra = list((ca - cb).elements())[:5]
        assert ca == cb, f"missing={missing} extra={extra} (n spark={len(a)}, duck={len(b)})"
