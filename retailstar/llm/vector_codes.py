"""Compress vectors to short codes: a codebook for each part, fitted by Lloyd's rounds over two trees.

1. Vectors are dealt into blocks. For each part of the vectors a block keeps a tree of
   its points: every node knows its bounding box, its points' sum and their number.
2. In a round, a tree over the codebook's entries goes down together with each tree of
   points. The least and greatest distance of two boxes rule out entries for a whole
   node at once. A node left with one entry joins it by its stored sum; only in leaves
   that stay uncertain are points compared one by one, in whole numbers.
3. Spark adds up the sums and counts per entry, and the driver takes the means.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.staging import staged

VECTORS_PER_BLOCK = 4096
POINTS_PER_LEAF = 32


@dataclass
class BoxTree:
    """Points in tree order; the nodes of level l are 2**l runs of nearly equal length.

    `low`, `high` and `total` hold the nodes of all levels, from the root down.
    """

    order: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf: int) -> BoxTree:
        """Halve every node at the median of its widest dimension, down to about `leaf` points."""
        n, order, level, nodes = len(points), np.arange(len(points)), 0, ([], [], [])
        while True:
            first = run_starts(n, level)[:-1]
            for kept, reduce in zip(nodes, (np.minimum, np.maximum, np.add), strict=True):
                kept.append(reduce.reduceat(points[order], first))
            if n >> level + 1 < leaf:
                break
            node = np.repeat(np.arange(len(first)), np.diff(np.append(first, n)))
            widest = (nodes[1][-1] - nodes[0][-1]).argmax(axis=1)
            order = order[np.lexsort((points[order, widest[node]], node))]
            level += 1
        return cls(order, points[order], *(np.concatenate(kept) for kept in nodes))

    @property
    def levels(self) -> int:
        return len(self.low).bit_length()


def run_starts(n: int, level: int) -> np.ndarray:
    """Where the 2**level runs of n points begin, and n."""
    return np.arange((1 << level) + 1) * n >> level


def nearest(points: BoxTree, entries: BoxTree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point in tree order, ties to the lower entry, and each entry's sum and count of points."""
    n, k = len(points.points), len(entries.points)
    found = np.empty(n, dtype=np.int64)
    sums, counts = np.zeros((k, points.points.shape[1]), dtype=np.int64), np.zeros(k, dtype=np.int64)
    node, entry, level, below = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64), 0, 0
    while True:
        # Pairs are sorted by node; the numbers of nodes and entries count within their level.
        a, b = node + (1 << level) - 1, entry + (1 << below) - 1
        apart = np.maximum(np.maximum(entries.low[b] - points.high[a], points.low[a] - entries.high[b]), 0)
        across = np.maximum(entries.high[b] - points.low[a], points.high[a] - entries.low[b])
        least, most = (apart * apart).sum(axis=1), (across * across).sum(axis=1)
        new = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        size = np.diff(np.append(new, len(node)))
        near = least <= np.repeat(np.minimum.reduceat(most, new), size)
        node, entry = node[near], entry[near]

        new = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        size = np.diff(np.append(new, len(node)))
        runs, starts = run_starts(k, below), run_starts(n, level)
        settled = (size == 1) & (runs[entry[new] + 1] - runs[entry[new]] == 1)
        for i, at in zip(node[new[settled]].tolist(), entries.order[runs[entry[new[settled]]]].tolist(), strict=True):
            found[starts[i]:starts[i + 1]] = at
            sums[at] += points.total[i + (1 << level) - 1]
            counts[at] += starts[i + 1] - starts[i]
        open_pairs = ~np.repeat(settled, size)
        node, entry = node[open_pairs], entry[open_pairs]
        if not len(node):
            return found, sums, counts
        if level == points.levels - 1 and below == entries.levels - 1:
            break
        if level < points.levels - 1:
            node, entry, level = np.concatenate([2 * node, 2 * node + 1]), np.tile(entry, 2), level + 1
        if below < entries.levels - 1:
            node, entry, below = np.tile(node, 2), np.concatenate([2 * entry, 2 * entry + 1]), below + 1
        order = np.argsort(node, kind="stable")
        node, entry = node[order], entry[order]

    ordered = entries.points[np.argsort(entries.order)]
    cuts = np.flatnonzero(node[1:] != node[:-1]) + 1
    for i, some in zip(node[np.append(0, cuts)].tolist(), np.split(entry, cuts), strict=True):
        close = np.sort(np.concatenate([entries.order[runs[e]:runs[e + 1]] for e in some.tolist()]))
        values = ordered[close]
        own = points.points[starts[i]:starts[i + 1]]
        at = close[((values * values).sum(axis=1) - 2 * own @ values.T).argmin(axis=1)]
        found[starts[i]:starts[i + 1]] = at
        np.add.at(sums, at, own)
        counts += np.bincount(at, minlength=k)
    return found, sums, counts


_FIELDS = ("order", "points", "low", "high", "total")
_TREES = "id array<long>, label array<string>, " + ", ".join(f"{name} array<binary>" for name in _FIELDS)


def _plant(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn (id, label, vector) into blocks with a tree for every part."""
    schema = pa.schema([("id", pa.list_(pa.int64())), ("label", pa.list_(pa.string()))]
                       + [(name, pa.list_(pa.binary())) for name in _FIELDS])

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), VECTORS_PER_BLOCK):
                block = batch.slice(first, VECTORS_PER_BLOCK)
                vectors = block["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(block), -1)
                trees = [BoxTree.build(part, POINTS_PER_LEAF) for part in np.split(vectors, parts, axis=1)]
                columns = [[block["id"].to_pylist()], [block["label"].to_pylist()]]
                columns += [[[getattr(tree, name).astype(np.int64).tobytes() for tree in trees]] for name in _FIELDS]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
    return plant


def _trees(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[dict, list[BoxTree]]]:
    """The stored blocks again: ids and labels, and the tree of every part."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            arrays = [[np.frombuffer(raw, dtype=np.int64) for raw in row[name]] for name in _FIELDS]
            yield row, [BoxTree(order, *(a.reshape(-1, width) for a in rest)) for order, *rest in zip(*arrays, strict=True)]


def _round(codebooks: list[np.ndarray]):
    """Sums and counts of the points nearest to each entry, one row per entry and dimension of a task."""
    def one_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [BoxTree.build(book, 1) for book in codebooks]
        sums, counts = [np.zeros_like(book) for book in codebooks], [np.zeros(len(book), dtype=np.int64) for book in codebooks]
        for _, trees in _trees(batches, codebooks[0].shape[1]):
            for part, tree in enumerate(trees):
                _, own_sums, own_counts = nearest(tree, entries[part])
                sums[part] += own_sums
                counts[part] += own_counts
        for part, book in enumerate(codebooks):
            entry, at = (x.ravel() for x in np.indices(book.shape))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (np.full(len(at), part), entry, at, sums[part].ravel(), counts[part][entry])],
                ["part", "entry", "at", "total", "n"])
    return one_round


def _encode(codebooks: list[np.ndarray]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [BoxTree.build(book, 1) for book in codebooks]
        for row, trees in _trees(batches, codebooks[0].shape[1]):
            codes, error = np.empty((len(row["id"]), len(trees)), dtype=np.uint8), np.zeros(len(row["id"]), dtype=np.int64)
            for part, tree in enumerate(trees):
                found = nearest(tree, entries[part])[0]
                codes[tree.order, part] = found
                error[tree.order] += ((tree.points - codebooks[part][found]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["id"], pa.int64()), pa.array(row["label"], pa.string()),
                 pa.array([code.tobytes().hex() for code in codes]), pa.array(error)], ["id", "label", "code", "error"])
    return encode


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes for `vectors(id long, vector array<long>, label, ...)`, and the codebook of each part.

    A codebook starts as the parts of the `entries` (at most 256) smallest ids, ties by
    vector. Each round gives every part to its nearest entry by squared distance, ties
    to the lower one, then moves each entry to the floor of its parts' mean; entries
    without parts stay. Returns id, label (as text), code (two hex digits a part) and
    error (squared distance to the coded vector), one row per input row, repeated ones
    too. Rows with a null id or vector take no part; a null label is kept. Without rows
    there are no codes, and the codebooks are empty. Vectors must have one length, which
    `parts` divides, and components small enough for exact sums of squares.
    """
    kept = staged(vectors.where("id is not null and vector is not null").select(
        "id", F.col("label").cast("string").alias("label"), "vector"), "vectors")
    sizes = kept.agg(F.min(F.size("vector")).alias("least"), F.max(F.size("vector")).alias("most"),
                     F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))).alias("largest")).first()
    if sizes.least is None:
        return kept.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), []
    if sizes.least != sizes.most or sizes.most % parts or not sizes.most:
        raise ValueError(f"vectors have {sizes.least} to {sizes.most} components; all need the same number, a multiple of {parts}")
    if (2 * sizes.largest) ** 2 * sizes.most >= 1 << 62:
        raise ValueError(f"a component of {sizes.largest} is too large for exact distances")

    first = [r.vector for r in kept.orderBy("id", "vector").limit(entries).collect()]
    codebooks = [part.copy() for part in np.split(np.array(first, dtype=np.int64), parts, axis=1)]
    trees = staged(kept.mapInArrow(_plant(parts), _TREES), "vector-trees")
    for _ in range(rounds):
        # One row for each entry and dimension comes back, however many vectors there are.
        sums = (trees.mapInArrow(_round(codebooks), "part long, entry long, at long, total long, n long")
                .groupBy("part", "entry", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0"))
        for r in sums.collect():
            codebooks[r.part][r.entry, r.at] = r.total // r.n
    return trees.mapInArrow(_encode(codebooks), "id long, label string, code string, error long"), codebooks


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
