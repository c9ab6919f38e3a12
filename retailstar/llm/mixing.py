"""Mix sources of documents to target weights, to the word.

1. Each source gets its share of a word budget by weight, at most `most` times its own
   size; what a full source leaves over is shared again.
2. Whole copies of a source come first. For the rest, documents are counted by exact
   length. Each length gives its even share, and a bounded knapsack over the documents
   left fills the last words of the budget.
3. Each length then picks its number of documents in the order of a seeded draw. The
   draw also divides a length that very many documents have, so that no task ranks all.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.staging import staged
from retailstar.operators.joins import lookup_join

#: Ranges of the draw in which the documents of one length are ranked.
CELLS = 1024
#: Words of a budget that the knapsack fills; before that, lengths are rounded up in turn.
LAST_WORDS = 1 << 17


def fill(budget: int, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many items of each size to take so that their sum comes as close to the budget as it can from below.

    Subset sums are the bits of one whole number. Counts are split into powers of two,
    and the search ends with the first way to reach the budget.
    """
    taken = np.zeros(len(sizes), dtype=np.int64)
    usable = np.flatnonzero((sizes > 0) & (sizes <= budget) & (counts > 0))
    if not len(usable):
        return taken
    unit = math.gcd(*sizes[usable].tolist())
    goal = budget // unit
    reached, steps, mask = 1, [], (2 << goal) - 1
    for i in usable[np.argsort(-sizes[usable], kind="stable")].tolist():
        size, left, chunk = int(sizes[i]) // unit, min(int(counts[i]), budget // int(sizes[i])), 1
        while left and not reached >> goal:
            chunk = min(chunk, left)
            more = (reached | reached << chunk * size) & mask
            if more != reached:
                steps.append((i, chunk, chunk * size, reached))
                reached = more
            left, chunk = left - chunk, 2 * chunk
        if reached >> goal:
            break
    at = reached.bit_length() - 1
    for i, chunk, size, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += chunk
            at -= size
    return taken


def choose_lengths(budget: int, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many documents of each length to take for `budget` words, evenly over the lengths."""
    total = int(sizes @ counts)
    if budget <= 0 or not total:
        return np.zeros(len(sizes), dtype=np.int64)
    if budget >= total:
        return counts.copy()
    even = counts * (budget / total)
    taken = np.minimum(np.floor(even).astype(np.int64), counts)
    left = budget - int(sizes @ taken)
    # Lengths that lost most by rounding down come first for one more document.
    for i in np.argsort(taken - even, kind="stable").tolist():
        if left <= LAST_WORDS:
            break
        if 0 < sizes[i] <= left and taken[i] < counts[i]:
            taken[i] += 1
            left -= int(sizes[i])
    taken += fill(left, sizes, counts - taken)
    left = budget - int(sizes @ taken)
    spare = np.flatnonzero((taken < counts) & (sizes > 0))
    if len(spare):
        smallest = spare[sizes[spare].argmin()]
        if sizes[smallest] - left < left:
            taken[smallest] += 1
    return taken


def _plan(lengths: pa.Table) -> pa.Table:
    """The number of documents to take once more for each length of a source."""
    order = np.argsort(lengths["size"].to_numpy())
    lengths = lengths.take(pa.array(order))
    sizes, counts, target = (lengths[name].to_numpy() for name in ("size", "n", "target"))
    total = int(sizes @ counts)
    copies = int(target[0] // total) if total else 0
    extra = choose_lengths(round(target[0] - copies * total), sizes, counts)
    return pa.table({"key": lengths["key"], "size": sizes, "copies": np.full(len(sizes), copies), "extra": extra,
                     "source_size": lengths["source_size"], "target": target})


def shared_budget(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add each source's target to sources(source_size, weight, ...).

    The budget is `share` of all words. While a target by weight is over `most` times
    its source's size, that source stays at the limit and the others share the rest.
    """
    limit = F.col("source_size") * float(most)
    scale = 0.0
    while True:
        full = F.col("weight") * scale > limit
        row = sources.agg(F.sum("source_size").alias("words"), F.sum(F.when(full, limit)).alias("full"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        left = (row.words or 0) * share - (row.full or 0.0)
        if not row.weight or left / row.weight <= scale:
            break
        scale = left / row.weight
    return sources.withColumn("target", F.least(F.col("weight") * scale, limit))


def _key(source: str) -> Column:
    """A text that is never null and tells a missing source from all others."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: int = 1, seed: int = 0) -> DataFrame:
    """How often to take each of `docs(doc_id, text, source, ...)` for a mix by weights(source, weight).

    The mix has `share` of all words, shared by weight; no document is taken more than
    `most` times. Returns doc_id, source, size (words of the text), source_size, target
    (words wanted from the source) and copies, one row per input row. Equal seeds give
    equal mixes.

    A null text has no words, and texts without words are not taken. A null source is a
    source like any other. A source without a weight gives nothing. `weights` has one
    row per source. Rows that share a doc_id are separate documents; among equal rows it
    is open which are taken. A source's lengths, at most the root of twice its words,
    must fit into a task's memory. Other columns are ignored.
    """
    sized = staged(docs.select(
        "doc_id", "source", _key("source").alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw")).withColumn("cell", F.pmod(F.shiftright("draw", 20), F.lit(CELLS))), "sizes")
    cells = staged(sized.groupBy("key", "size", "cell").agg(F.count("*").alias("n")), "cells")
    lengths = cells.groupBy("key", "size").agg(F.sum("n").alias("n"))
    sources = lengths.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    sources = sources.join(weights.select(_key("source").alias("key"), F.col("weight").cast("double")), "key", "left").fillna(0.0, ["weight"])
    sources = shared_budget(staged(sources, "sources"), share, most).drop("weight")
    plan = lookup_join(lengths, sources, "key", "inner").groupBy("key").applyInArrow(
        _plan, "key string, size long, copies long, extra long, source_size long, target double")

    earlier = Window.partitionBy("key", "size").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n").join(plan, ["key", "size"])
    place = F.row_number().over(Window.partitionBy("key", "size", "cell").orderBy("draw", "doc_id"))
    return sized.withColumn("place", place).join(cells, ["key", "size", "cell"]).select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.col("copies") + (F.col("earlier") + F.col("place") <= F.col("extra")).cast("long"))
        .otherwise(F.lit(0)).alias("copies"))
