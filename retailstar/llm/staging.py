"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame

from retailstar.manifest import hadoop_path
from retailstar.session import work_dir

#: Folders staged so far by the step that `settled` runs.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared folder and read it back.

    This cuts the lineage: what follows neither recomputes `df` nor depends on
    the executors that computed it.
    """
    path = work_dir(df.sparkSession, name)
    if _passing.get() is not None:
        _passing.get().append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(step: Callable[[], DataFrame], name: str) -> DataFrame:
    """Stage the result of `step`, then remove the tables that `step` itself staged on the way."""
    passing: list[str] = []
    token = _passing.set(passing)
    try:
        result = step()
    finally:
        _passing.reset(token)
    result = staged(result, name)
    for path in passing:
        files, folder = hadoop_path(result.sparkSession, path)
        files.delete(folder, True)
    return result
