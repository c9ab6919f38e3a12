"""Which stored parts of each table are live, switched from one state to the next in one step.

A part is a folder of Parquet files that never changes once written. The manifest
lists the live parts with the ranges of what they hold, so readers open only the parts
they need. Each change writes a new numbered version; readers follow the newest, and
see a change to several tables as a whole or not at all.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession


class ManifestConflict(RuntimeError):
    """Another writer switched the manifest first."""


@dataclass(frozen=True)
class Part:
    """A live folder of a table: its batches, rows, and the arrivals and orders they span (both ends included)."""

    table: str
    name: str
    batches: tuple[int, int]
    rows: int
    arrived: tuple[str, str] | None = None
    orders: tuple[int, int] | None = None

    def may_hold(self, batch_id: int) -> bool:
        return self.batches[0] <= batch_id <= self.batches[1]


def overlaps(held: tuple | None, wanted: tuple | None) -> bool:
    """Whether two ranges meet; an unknown range may hold anything."""
    return held is None or wanted is None or (held[0] <= wanted[1] and wanted[0] <= held[1])


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The file system of a path and the path itself, for stores of any kind."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


class Manifest:
    """The versions of one manifest, a small file each, in a folder of their own."""

    #: Versions that stay for readers that are about to open them.
    KEPT = 20

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._own: list[str] = []

    def read(self) -> tuple[int, list[Part]]:
        """The newest version and its live parts; version 0 is an empty warehouse."""
        fs, folder = hadoop_path(self.spark, self.folder)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        version = max((int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith(".")), default=0)
        if not version:
            return 0, []
        stream = fs.open(hadoop_path(self.spark, f"{self.folder}/{version}.json")[1])
        try:
            rows = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return version, [Part(**{k: tuple(v) if isinstance(v, list) else v for k, v in row.items()}) for row in rows]

    def switch(self, version: int, parts: list[Part]) -> None:
        """Make `parts` the live ones, unless `version` is no longer the newest."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        draft, target = f"{self.folder}/.{uuid.uuid4().hex}", f"{self.folder}/{version + 1}.json"
        fs, p = hadoop_path(self.spark, draft)
        out = fs.create(p, False)
        out.write(bytearray(json.dumps([asdict(part) for part in parts]).encode()))
        out.close()
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf)
        no_options = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:  # a rename without options never replaces a file
            files.rename(p, hadoop_path(self.spark, target)[1], no_options)
        except Exception as error:
            fs.delete(p, False)
            if fs.exists(hadoop_path(self.spark, target)[1]):
                raise ManifestConflict(f"{self.folder} was changed by another writer; run the change again") from error
            raise
        self._own.append(target)
        while len(self._own) > self.KEPT:  # versions that this object wrote itself
            fs.delete(hadoop_path(self.spark, self._own.pop(0))[1], False)
