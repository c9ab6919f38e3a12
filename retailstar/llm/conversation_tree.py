"""The prefix tree of conversations: which openings they share, and how often.

1. A conversation becomes its path: one 16-byte digest a turn. Paths are sorted and
   cut into blocks of bounded size, so a beginning that very many conversations
   share spreads over many blocks.
2. In a block, neighbouring paths give the lengths of their common beginnings. A
   sparse table of their range minima lets each candidate prefix search, on its own,
   for the first and last path that start with it. All figures of a node follow from
   running totals over that interval.
3. A node that goes on in the next block has a part in each. The parts of these few
   nodes are added up; every other node is complete within its block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.staging import staged

#: Turns and conversations that a task holds at once.
BLOCK_TURNS = 1 << 18
#: Rows in an Arrow batch of results.
OUTPUT_ROWS = 1 << 15
WIDTH = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE_SCHEMA = ("block int, node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
               "n_children long, n_leaves long, saved_tokens long, ends string, ends_sha256 string")
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


class RangeMinima:
    """A sparse table: the minimum of every run of 1, 2, 4, ... neighbouring values."""

    def __init__(self, values: np.ndarray):
        self.size, self.levels = len(values), [values]
        while 2 << len(self.levels) - 1 <= self.size:
            below, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(below[:-half], below[half:]))

    def extent(self, at: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far left and right of `at` rows go on that share `least` items with it.

        Value i of the table is what row i shares with row i - 1. Each search halves
        its step, and steps over a run whose minimum is large enough.
        """
        left, right = at.copy(), at.copy()
        for k in reversed(range(len(self.levels))):
            level, step = self.levels[k], 1 << k
            inside = np.flatnonzero(right + step < self.size)
            right[inside[level[right[inside] + 1] >= least[inside]]] += step
            inside = np.flatnonzero(left - step >= 0)
            left[inside[level[left[inside] - step + 1] >= least[inside]]] -= step
        return left, right

    def smallest(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The minimum of values left..right, both included."""
        power = np.frexp((right - left + 1).astype(np.float64))[1] - 1
        out = np.empty(len(left), dtype=self.levels[0].dtype)
        for k in np.unique(power):
            some = power == k
            out[some] = np.minimum(self.levels[k][left[some]], self.levels[k][right[some] - (1 << int(k)) + 1])
        return out


def _shared(turns: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many first turns each path has in common with the one before it; 0 for the first."""
    both = np.minimum(length[1:], length[:-1])
    first = np.concatenate([[0], np.cumsum(both)])
    place = np.arange(first[-1]) - np.repeat(first[:-1], both)
    same = (turns[np.repeat(start[1:], both) + place] == turns[np.repeat(start[:-1], both) + place]).all(axis=1)
    differs = np.append(np.flatnonzero(~same), first[-1])
    return np.concatenate([[0], np.minimum(differs[np.searchsorted(differs, first[:-1])] - first[:-1], both)]).astype(np.int64)


def _prefix_names(path: bytes) -> list[bytes]:
    """A digest of every prefix of a path, the empty one included."""
    state, names = hashlib.sha256(), []
    for at in range(0, len(path) + WIDTH, WIDTH):
        names.append(state.digest())
        state.update(path[at:at + WIDTH])
    return names


def _ranges(sizes: np.ndarray) -> np.ndarray:
    """0..size-1 for each size, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)


def block_nodes(convs: np.ndarray, paths: list[bytes], words: np.ndarray, before: int, after: int) -> dict:
    """All nodes of a block of sorted paths, as columns; `words` are the words of its turns in order.

    `before` and `after` are the turns shared with the last path before the block and
    the first after it, -1 where there is none.
    """
    n = len(paths)
    length = np.array([len(p) // WIDTH for p in paths], dtype=np.int64)
    start = np.cumsum(length) - length
    turns = np.frombuffer(b"".join(paths), dtype=np.uint64).reshape(-1, 2)
    shared = _shared(turns, start, length)
    total = np.concatenate([[0], np.cumsum(words)])

    def words_to(row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Words in the first `depth` turns of a path; none for negative depths."""
        return total[start[row] + np.maximum(depth, 0)] - total[start[row]]

    rows = np.arange(n)
    # The first path to have a prefix stands for it. Its block's first path also stands for what began earlier.
    least = np.where(rows > 0, shared + 1, 0)
    row = np.repeat(rows, length - least + 1)
    depth = _ranges(length - least + 1) + least[row]
    table = RangeMinima(shared)
    left, right = table.extent(row, depth)
    parent_left, parent_right = table.extent(row, depth - 1)

    shared[0] = before
    following = np.append(shared[1:], after)
    own = np.concatenate([[0], np.cumsum(words_to(rows, length) - words_to(rows, shared))])
    leaves = np.concatenate([[0], np.cumsum(following < length)])
    branching = np.flatnonzero((length > shared) & (rows > 0))
    branches = np.sort(shared[branching] * n + branching)
    members = right - left + 1
    said = total[start[right] + length[right]] - total[start[left]] - members * words_to(left, depth - 1)
    distinct = own[right + 1] - own[left + 1] + words_to(left, length[left]) - words_to(left, np.maximum(depth - 1, shared[left]))
    children = (np.searchsorted(branches, depth * n + right, "right") - np.searchsorted(branches, depth * n + left, "right")
                + ((length[left] > depth) & (shared[left] <= depth)))

    def goes_on(first: np.ndarray, last: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (first == 0) & (depth <= before) & (depth >= 0), (last == n - 1) & (depth <= after) & (depth >= 0)

    heads, tails = _prefix_names(paths[0]), _prefix_names(paths[-1])

    def names(first: np.ndarray, last: np.ndarray, depth: np.ndarray) -> list[bytes | None]:
        """A name for the prefixes that other blocks have too, None for the rest."""
        out: list[bytes | None] = [None] * len(depth)
        for side, known in zip(goes_on(first, last, depth), (heads, tails), strict=True):
            for i in np.flatnonzero(side).tolist():
                out[i] = known[depth[i]]
        return out

    node, parent = names(left, right, depth), names(parent_left, parent_right, depth - 1)
    # Equal paths are neighbours, in ascending order of conv_id.
    new = np.append(np.flatnonzero((shared != length) | (np.append(-1, length[:-1]) != length) | (rows == 0)), n)
    ends, digests = [None] * len(row), [NO_ENDS] * len(row)
    for i in np.flatnonzero(length[left] == depth).tolist():
        last = new[np.searchsorted(new, left[i], "right")]
        ended = ",".join(map(str, convs[left[i]:last].tolist()))
        if node[i] is None:
            digests[i] = hashlib.sha256(ended.encode()).hexdigest()
        else:
            ends[i] = ended
    smallest = RangeMinima(convs)
    parent_conv = np.ma.masked_array(smallest.smallest(parent_left, parent_right),
                                     np.array([p is not None for p in parent], dtype=bool) | (depth == 0))
    return {"node": node, "parent": parent, "conv_id": smallest.smallest(left, right), "depth": depth,
            "parent_conv_id": pa.array(parent_conv.data, mask=np.ma.getmaskarray(parent_conv)), "n_convs": members,
            "n_children": children, "n_leaves": leaves[right + 1] - leaves[left], "saved_tokens": said - distinct,
            "ends": ends, "ends_sha256": digests}


def _trees(edges: dict[int, tuple[int, int]]):
    """Turn a stream of (block, conv_id, path, words), sorted, into the nodes of each block."""
    schema = pa.schema([("block", pa.int32()), ("node", pa.binary()), ("parent", pa.binary())]
                       + [(name, pa.int64()) for name in NODE_COLUMNS[:-1]] + [("ends", pa.string()), ("ends_sha256", pa.string())])

    def finish(block: int, parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts).combine_chunks()
        words = pa.chunked_array(rows["words"].chunks).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        columns = block_nodes(rows["conv_id"].to_numpy(), rows["path"].to_pylist(), words, *edges[block])
        columns["block"] = np.full(len(columns["depth"]), block, dtype=np.int32)
        yield from pa.table({f.name: pa.array(columns[f.name], f.type) for f in schema}).to_batches(OUTPUT_ROWS)

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts = None, []
        for batch in batches:
            blocks = batch["block"].to_numpy()
            cuts = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)]
            for first, last in zip(cuts[:-1], cuts[1:], strict=True):
                if first == last:
                    continue
                if parts and blocks[first] != at:
                    yield from finish(at, parts)
                    parts = []
                at = int(blocks[first])
                parts.append(batch.slice(first, last - first))
        if parts:
            yield from finish(at, parts)
    return trees


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each node in a stream sorted by (node, block)."""
    summed = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    fields = ("node", "parent", "conv_id", "depth", *summed, "ends_sha256")
    types = (pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.string())
    now, done = None, []

    def close() -> None:
        done.append({**now, "ends_sha256": now["ends_sha256"].hexdigest()})

    for batch in batches:
        for part in batch.to_pylist():
            if now is None or now["node"] != part["node"]:
                if now is not None:
                    close()
                now = {name: part[name] for name in fields[:4]} | dict.fromkeys(summed, 0) | {"ends_sha256": hashlib.sha256(), "any": False}
            now["conv_id"] = min(now["conv_id"], part["conv_id"])
            for name in summed:
                now[name] += part[name]
            if part["ends"] is not None:
                now["ends_sha256"].update((("," if now["any"] else "") + part["ends"]).encode())
                now["any"] = True
        yield pa.RecordBatch.from_arrays([pa.array([d[f] for d in done], t) for f, t in zip(fields, types, strict=True)], fields)
        done = []
    if now is not None:
        close()
        yield pa.RecordBatch.from_arrays([pa.array([d[f] for d in done], t) for f, t in zip(fields, types, strict=True)], fields)


def _shared_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that two paths have in common."""
    for batch in batches:
        counts = []
        for a, b in zip(batch["earlier"].to_pylist(), batch["path"].to_pylist(), strict=True):
            both = min(len(a), len(b)) // WIDTH
            counts.append(next((i for i in range(both) if a[WIDTH * i:WIDTH * (i + 1)] != b[WIDTH * i:WIDTH * (i + 1)]), both))
        yield pa.RecordBatch.from_arrays([batch["block"], pa.array(counts, pa.int64())], ["block", "shared"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, path (a digest per turn) and words (a count per turn)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * WIDTH)
    said = turns.where("conv_id is not null").select(
        "conv_id", F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
                            .alias("words")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(None).alias("said")))
    return said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        "conv_id", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.words").alias("words"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree of `turns(conv_id, turn, role, text, ...)`.

    A node is a distinct sequence of first turns, compared by role and text; the root
    is the empty one. Returns per node the smallest conv_id that starts with it, its
    depth, the parent's conv_id (null for the root), its conversations, children and
    childless descendants (itself included), the words that storing the subtree once
    saves, and a digest of the conversations that end there.

    A null role or text counts as empty. Turns are ordered by `turn`, null first, ties
    by a digest of their content; repeated rows are repeated turns. `conversations`
    may list more conv_ids, such as those without a turn, which end at the root. Rows
    without a conv_id take no part, and other columns are ignored. Without any
    conversation there is no node. The digests of one conversation (24 bytes a turn),
    not its texts, must fit into a task's memory.
    """
    paths = staged(conversation_paths(turns, conversations), "paths")
    size = paths.agg(F.sum(F.octet_length("path") / WIDTH + 1)).first()[0] or 0
    n_blocks = int(size // BLOCK_TURNS) + 1
    paths = staged(paths.repartitionByRange(n_blocks, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                   .withColumn("block", F.spark_partition_id()), "sorted-paths")

    # Two numbers a block go to the driver; there are as many blocks as partitions.
    sides = paths.groupBy("block").agg(F.min("path").alias("path"), F.max("path").alias("last"))
    sides = sides.withColumn("earlier", F.lag("last").over(Window.orderBy("block"))).drop("last")
    joints = {r.block: r.shared for r in sides.where("earlier is not null").mapInArrow(_shared_ends, "block int, shared long").collect()}
    blocks = sorted(r.block for r in sides.select("block").collect())
    edges = {b: (joints.get(b, -1), joints[after] if after is not None else -1)
             for b, after in zip(blocks, [*blocks[1:], None][:len(blocks)], strict=True)}

    dealt = (paths.select("block", "conv_id", "path", "words").repartition(n_blocks, "block")
             .sortWithinPartitions("block", "path", "conv_id"))
    nodes = staged(dealt.mapInArrow(_trees(edges), NODE_SCHEMA), "nodes")
    inner, parts = nodes.where("node is null"), nodes.where("node is not null")
    joined = staged(parts.repartition("node").sortWithinPartitions("node", "block").mapInArrow(
        _merge, "node binary, parent binary, conv_id long, depth long, n_convs long, n_children long, n_leaves long, "
                "saved_tokens long, ends_sha256 string"), "joined-nodes")
    firsts = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("first"))
    # Very many nodes can have the same parent; each block's share of them joins its own copy of it.
    by_block = parts.select("block", F.col("node").alias("parent")).distinct().join(firsts, "parent")
    below = inner.where("parent is not null").join(by_block, ["block", "parent"]).withColumn("parent_conv_id", F.col("first"))
    joined = joined.join(firsts, "parent", "left").withColumn("parent_conv_id", F.col("first"))
    return (inner.where("parent is null").select(*NODE_COLUMNS).unionByName(below.select(*NODE_COLUMNS))
            .unionByName(joined.select(*NODE_COLUMNS)))
