"""Passages that several documents share: similar paragraphs, and equal runs of words anywhere.

Paragraphs are lines of enough words. Bands are short, which finds nearly every
similar pair, and exact Jaccard similarity confirms what collides. Connected
components of similar paragraphs are passages; each stays in one document only.

In the text that then stays, a passage is a run of words that stands at several places.
Of every few neighbouring word n-grams the one with the smallest hash is a mark, so
equal runs have equal marks. Only runs whose mark occurs again are compared, each as
a whole. A run stays at its first place; runs that follow each other are one passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.hashing import runs, words
from retailstar.llm.near_dedup import Rule, near_duplicates
from retailstar.llm.staging import settled, staged

#: Tuned for recall: a pair at 0.8 shares no bucket once in 4,000 times.
PARAGRAPH_RULE = Rule(similarity=Fraction(4, 5), bands=16, rows=4)


def _points(raw: bytes) -> np.ndarray:
    """How many code points begin before each byte offset of UTF-8 text."""
    return np.append(0, np.cumsum((np.frombuffer(raw, dtype=np.uint8) & 0xC0) != 0x80))


def paragraphs(texts: DataFrame, least_words: int) -> DataFrame:
    """Lines of at least `least_words` words: doc_id, text_id, start and end in code points, and text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, counts, lines = [], [], []
            for text in batch["text"]:
                raw = (text.as_py() or "").encode()
                breaks = np.append(np.flatnonzero(np.frombuffer(raw, dtype=np.uint8) == ord("\n")), len(raw))
                begins = np.append(0, breaks[:-1] + 1)
                long = np.diff(np.searchsorted(words(raw)[0], np.append(begins, len(raw)))) >= least_words
                begins, breaks, points = begins[long], breaks[long], _points(raw)
                counts.append(len(begins))
                rows.append(np.stack([points[begins], points[breaks]]))
                lines += [raw[a:b] for a, b in zip(begins.tolist(), breaks.tolist(), strict=True)]
            whose = np.repeat(np.arange(len(counts)), counts)
            start, end = np.concatenate(rows, axis=1) if rows else np.empty((2, 0), dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(whose)), batch["text_id"].take(pa.array(whose)), pa.array(start), pa.array(end),
                 pa.array(lines, pa.binary()).cast(pa.string())], ["doc_id", "text_id", "start", "end", "text"])

    return texts.select("doc_id", "text_id", "text").mapInArrow(cut, "doc_id long, text_id long, start long, end long, text string")


class _Runs:
    """The runs of `least_words` words in a text that touch none of its `gone` spans: where they start, and where their marks do."""

    def __init__(self, text: pa.StringScalar, gone: pa.ListScalar, least_words: int) -> None:
        raw = (text.as_py() or "").encode()
        self.starts, self.ends, self.hashes = words(raw)
        self.points = _points(raw)
        size = max(1, 3 * least_words // 5)
        if len(self.hashes) < least_words:
            self.at, self.grams = np.empty(0, dtype=np.int64), self.hashes[:0]
            self.marks = self.at
            return
        self.grams = runs(self.hashes, size)
        windows = np.lib.stride_tricks.sliding_window_view(self.grams, least_words - size + 1)
        self.at = np.arange(len(windows))
        if gone.is_valid:
            spans = np.sort(np.array([(span["start"], span["end"]) for span in gone.as_py()]), axis=0)
            word = self.points[self.starts]
            span = np.searchsorted(spans[:, 0], word, side="right") - 1
            before = np.append(0, np.cumsum((span >= 0) & (word < spans[span, 1])))
            self.at = np.flatnonzero(before[least_words:] == before[:-least_words])
        self.marks = windows[self.at].argmin(axis=1) + self.at


def _repeated_runs(texts: DataFrame, least_words: int) -> DataFrame:
    """Runs of words of texts(doc_id, text_id, text, gone) whose mark occurs again: doc_id, text_id, at, key, start and end."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (_Runs(text, gone, least_words) for text, gone in zip(batch["text"], batch["gone"], strict=True))
            keys = [text.grams[np.unique(text.marks)] for text in found]
            whose = pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys]))
            keys = np.concatenate([np.empty(0, dtype=np.uint64), *keys]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["text_id"].take(whose), pa.array(keys)], ["text_id", "mark"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, rows = [], [np.empty((4, 0), dtype=np.int64)]
            for text, gone, marks in zip(batch["text"], batch["gone"], batch["marks"], strict=True):
                found = _Runs(text, gone, least_words)
                at = found.at[np.isin(found.grams[found.marks], marks.values.to_numpy().view(np.uint64))]
                counts.append(len(at))
                rows.append(np.stack([at, runs(found.hashes, least_words)[at].view(np.int64), found.points[found.starts[at]],
                                      found.points[found.ends[at + least_words - 1]]]))
            whose = pa.array(np.repeat(np.arange(len(counts)), counts))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(whose), batch["text_id"].take(whose), *map(pa.array, np.concatenate(rows, axis=1))],
                ["doc_id", "text_id", "at", "key", "start", "end"])

    marks = staged(texts.select("text_id", "text", "gone").mapInArrow(mark, "text_id long, mark long"), "marks")
    again = marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark")
    repeated = marks.join(again.hint("merge"), "mark").groupBy("text_id").agg(F.collect_set("mark").alias("marks"))
    return texts.join(repeated.hint("merge"), "text_id").select("doc_id", "text_id", "text", "gone", "marks").mapInArrow(
        cut, "doc_id long, text_id long, at long, key long, start long, end long")


def _place(at: str) -> F.Column:
    """The order of places: by document, those without a doc_id last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id", at)


def repeated_runs(texts: DataFrame, least_words: int) -> DataFrame:
    """Longest runs of at least `least_words` equal words at several places of texts(doc_id, text_id, text, gone).

    Runs that touch one of the `gone` spans(start, end) of their text do not count.
    Returns the columns of `shared_passages`. Every word of a removed run stays at an earlier place.
    """
    found = settled(lambda: _repeated_runs(texts, least_words), "runs")
    place = _place("at")
    first = (found.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
             .select("key", "first"))
    # First places that follow each other in a text are one passage, named by where it begins.
    order = Window.partitionBy("first.text_id").orderBy("first.at")
    first = first.withColumn("passage_id", F.xxhash64("first.text_id", F.col("first.at") - F.row_number().over(order)))
    placed = found.join(first.hint("merge"), "key").withColumn("removed", place != F.col("first"))
    whole = ["doc_id", "text_id", "passage_id", "removed"]
    order = Window.partitionBy("text_id", "passage_id", "removed").orderBy("at")
    return (placed.withColumn("stretch", F.col("at") - F.dense_rank().over(order)).groupBy(*whole, "stretch")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.first("first.doc_id").alias("keep_doc_id"))
            .select("doc_id", "start", "end", "passage_id", "keep_doc_id", "removed", "text_id"))


def similar_paragraphs(texts: DataFrame, least_words: int, rule: Rule) -> DataFrame:
    """Lines of texts(doc_id, text_id, text) that are similar to others, with the columns of `shared_passages`."""
    found = staged(paragraphs(texts, least_words).withColumn("id", F.monotonically_increasing_id()), "paragraphs")
    groups = near_duplicates(found.select(F.col("id").alias("doc_id"), "text"), rule).select(
        F.col("doc_id").alias("id"), F.col("component_id").alias("passage_id"))
    placed = found.drop("text").join(groups, "id")
    first = (placed.groupBy("passage_id").agg(F.min(_place("start")).alias("first"), F.max(_place("start")).alias("last"))
             .where("first <> last").drop("last"))
    return placed.join(first, "passage_id").select(
        "doc_id", "start", "end", "passage_id", F.col("first.doc_id").alias("keep_doc_id"),
        (_place("start") != F.col("first")).alias("removed"), "text_id").distinct()


def shared_passages(docs: DataFrame, least_words: int = 20, rule: Rule = PARAGRAPH_RULE) -> DataFrame:
    """Passages of `docs(doc_id, text, ...)` that occur more than once.

    Returns one row per occurrence: doc_id, start and end in code points, passage_id,
    keep_doc_id (the smallest doc_id that has the passage), removed (false for the first
    occurrence in that document only) and text_id, which tells texts with one doc_id apart.
    Similar paragraphs are passages as a whole. Equal runs of words are then looked for in
    the text that stays without the removed paragraphs, so no run is removed everywhere.

    Repeated rows are one text. Texts without a doc_id come last, so they keep a passage
    only if no other text has it. Null and empty texts have no passages, an empty table
    gives none, and other columns are ignored.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_id"), "text")
    similar = settled(lambda: similar_paragraphs(texts, least_words, rule), "similar-paragraphs")
    gone = similar.where("removed").groupBy("text_id").agg(F.collect_list(F.struct("start", "end")).alias("gone"))
    rest = texts.join(gone.hint("merge"), "text_id", "left")
    return similar.union(settled(lambda: repeated_runs(staged(rest, "remaining-texts"), least_words), "equal-runs"))
