"""Packing of documents into fixed-length training sequences by linear grouping.

Only the number of pieces of each length reaches the driver: at most as many
numbers as a sequence has tokens, whatever the size of the corpus. There, long
pieces are put in groups of equal cardinality and rounded up to the longest of
their group. For these few sizes, configurations that fill a sequence best are
chosen and repeated. Actual lengths then replace the rounded ones, and short
pieces go where they fit best. Spark numbers the pieces of each length and looks
up the place of each in that plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm import tokenizer
from retailstar.llm.staging import staged

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


def _pieces(path: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, task, used = tokenizer.load(path), TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(bpe.encode(text.as_py()), end_id).astype("<u4")
                start, end = 0, len(ids) % capacity or capacity
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), task,
                                 int(used[end - start])))
                    used[end - start] += 1
                    start, end = end, end + capacity
            columns = list(zip(*rows, strict=True)) or [()] * 7
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             [x.split()[0] for x in _PIECE.split(", ")])
    return cut


class PackingPlan:
    """Places for all pieces, given how many there are of each length.

    `slots[length]` lists runs (first number, sequence, offset): the pieces of that
    length numbered from there on go to consecutive sequences at that offset.
    """

    def __init__(self, counts: dict[int, int], capacity: int, groups: int = 128, short: int = 8) -> None:
        self.capacity, self.sequences = capacity, 0
        self.slots: dict[int, list[tuple[int, int, int]]] = {length: [] for length in counts}
        self._used = dict.fromkeys(counts, 0)
        self._open: list[tuple[int, int, int]] = []  # (room left, first sequence, how many), sorted
        long = {n: c for n, c in counts.items() if n * short > capacity}
        self._fill_long(self._grouped(long, groups))
        for length in sorted(counts.keys() - long.keys(), reverse=True):
            self._fit(length, counts[length])

    @staticmethod
    def _grouped(long: dict[int, int], groups: int) -> list[list[list[int]]]:
        """Equal-cardinality groups from the longest on, each a list of [length, count]."""
        share = -(-sum(long.values()) // groups) if long else 0
        out: list[list[list[int]]] = []
        room = 0
        for length in sorted(long, reverse=True):
            left = long[length]
            while left:
                if not room:
                    out.append([])
                    room = share
                take = min(left, room)
                out[-1].append([length, take])
                left, room = left - take, room - take
        return out

    def _configuration(self, sizes: list[int], left: list[int]) -> dict[int, int]:
        """The longest size left and the others that fill its sequence best: {group: how often}."""
        first = next(g for g, n in enumerate(left) if n)
        room = self.capacity - sizes[first]
        reach, steps = 1, []
        for g in range(first, len(sizes)):
            for _ in range(min(left[g] - (g == first), room // sizes[g])):
                wider = (reach | reach << sizes[g]) & ((1 << room + 1) - 1)
                if wider == reach:
                    break
                steps.append((g, reach))
                reach = wider
        total, chosen = reach.bit_length() - 1, {first: 1}
        for g, before in reversed(steps):
            if not before >> total & 1:
                chosen[g] = chosen.get(g, 0) + 1
                total -= sizes[g]
        return chosen

    def _fill_long(self, groups: list[list[list[int]]]) -> None:
        sizes, left = [g[0][0] for g in groups], [sum(n for _, n in g) for g in groups]
        while any(left):
            chosen = self._configuration(sizes, left)
            times = min(left[g] // n for g, n in chosen.items())
            bins = [(0, self.sequences, times)]
            self.sequences += times
            for g, n in chosen.items():
                left[g] -= n * times
                for _ in range(n):
                    bins = self._substitute(groups[g], bins)
            for used, first, many in bins:
                insort(self._open, (self.capacity - used, first, many))

    def _substitute(self, group: list[list[int]], bins: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Give each of the sequences one actual piece of a group."""
        out = []
        for used, first, many in bins:
            while many:
                length, count = group[0]
                take = min(many, count)
                self._place(length, take, first, used)
                out.append((used + length, first, take))
                first, many, group[0][1] = first + take, many - take, count - take
                if not group[0][1]:
                    group.pop(0)
        return out

    def _place(self, length: int, many: int, sequence: int, offset: int) -> None:
        self.slots[length].append((self._used[length], sequence, offset))
        self._used[length] += many

    def _fit(self, length: int, count: int) -> None:
        """Best fit: the fullest sequences that still have room come first."""
        while count:
            at = bisect_left(self._open, (length, -1, -1))
            if at < len(self._open):
                room, first, many = self._open.pop(at)
            else:
                room, first, many = self.capacity, self.sequences, -(-count // (self.capacity // length))
                self.sequences += many
            take = min(many, count)
            self._place(length, take, first, self.capacity - room)
            insort(self._open, (room - length, first, take))
            if take < many:
                insort(self._open, (room, first + take, many - take))
            count -= take


def _places(slots: dict[int, list[tuple[int, int, int]]]):
    runs = {length: np.array(found, dtype=np.int64) for length, found in slots.items()}

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = batch["length"].to_numpy(), batch["number"].to_numpy()
            sequence, offset = np.empty_like(lengths), np.empty_like(lengths)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                found = runs[int(length)]
                run = found[np.searchsorted(found[:, 0], numbers[own], side="right") - 1]
                sequence[own], offset[own] = run[:, 1] + numbers[own] - run[:, 0], run[:, 2]
            kept = [c for c in batch.schema.names if c != "number"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(sequence), pa.array(offset)],
                                             [*kept, "sequence_id", "offset"])
    return look_up


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place the tokens of every document of `docs(doc_id, text, ...)` in as few sequences as possible.

    A document is the ids of its text and `end_id`; a null text has only that.
    Documents longer than `capacity` are cut into full pieces, the first of which
    takes what is left over and may be shorter. Returns one row per piece: doc_id,
    piece, start (ids before it in its document), length, ids_crc32 (of the ids as
    little-endian 32-bit integers), sequence_id and offset. Repeated rows are
    packed as often as they occur, and other columns are ignored.
    """
    pieces = staged(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer_path, capacity, end_id), _PIECE), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    numbered = pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("place") + F.col("before")).alias("number"))
    return numbered.mapInArrow(
        _places(PackingPlan(counts, capacity).slots),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
