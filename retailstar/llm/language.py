"""Language identification for documents that mix languages.

A document is taken as a mixture: each of its character trigrams comes from one
of the languages, with that language's trigram probabilities.
Expectation-maximisation estimates the proportions. Languages join the document's
set one at a time, and only while they raise its likelihood by more than a
penalty for each language added.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Trigrams are hashed to this many classes, which bounds the model's size.
CLASSES = 1 << 16
UNKNOWN = "und"


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter trigrams of a whole text and how often each occurs.

    Letters count in lower case, and any other run of characters as one space.
    """
    bare = text.lower().encode("utf-32-le", errors="replace")
    codes = np.frombuffer(bare, "<u4").astype(np.uint64)
    codes = np.where(_letters(codes), codes, np.uint64(32))
    codes = codes[(codes != 32) | (np.append(np.uint64(0), codes[:-1]) != 32)]
    if not (codes != 32).any():
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    codes = np.concatenate([[np.uint64(32)], codes, [np.uint64(32)]])
    keys = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1]) * np.uint64(0x85EBCA77) + codes[2:]
    keys = (keys ^ (keys >> np.uint64(15))) * np.uint64(0xC2B2AE3D) >> np.uint64(16)
    return np.unique((keys % np.uint64(CLASSES)).astype(np.int64), return_counts=True)


_IS_LETTER: dict[str, np.ndarray] = {}


def _letters(codes: np.ndarray) -> np.ndarray:
    if "table" not in _IS_LETTER:
        _IS_LETTER["table"] = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _IS_LETTER["table"][codes]


@dataclass(frozen=True)
class LanguageModel:
    """Trigram probabilities per language: one row per trigram class, one column per language."""

    languages: tuple[str, ...]
    probabilities: np.ndarray

    def mixture(self, text: str, penalty: float = 10.0) -> list[tuple[str, float]]:
        """The languages of a text and their shares, largest first; empty without letters."""
        keys, counts = trigram_counts(text)
        if not len(keys) or not self.languages:
            return []
        likelihood, counts = self.probabilities[keys].astype(np.float64), counts.astype(np.float64)
        single = counts @ np.log(likelihood)
        chosen, shares, best = [int(single.argmax())], np.ones(1), single.max()
        while len(chosen) < len(self.languages):
            tried = [(*_shares(likelihood[:, [*chosen, i]], counts), i)
                     for i in range(len(self.languages)) if i not in chosen]
            value, wider, added = max(tried, key=lambda x: x[0])
            if value - best <= penalty:
                break
            chosen, shares, best = [*chosen, added], wider, value
        order = np.argsort(-shares, kind="stable")
        return [(self.languages[chosen[i]], float(shares[i])) for i in order]


def _shares(likelihood: np.ndarray, counts: np.ndarray, rounds: int = 12) -> tuple[float, np.ndarray]:
    """Expectation-maximisation of the proportions: the log likelihood reached, and the shares."""
    shares, total = np.full(likelihood.shape[1], 1 / likelihood.shape[1]), counts.sum()
    for _ in range(rounds):
        shares = shares * ((counts / (likelihood @ shares)) @ likelihood) / total
    return float(counts @ np.log(likelihood @ shares)), shares


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            keys, counts = trigram_counts(text.as_py())
            totals.setdefault(lang, np.zeros(CLASSES, dtype=np.int64))[keys] += counts
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "trigram", "n"])


def train(labelled: DataFrame, sample_texts: int = 5_000) -> LanguageModel:
    """Learn trigram probabilities from `labelled(text, lang, ...)`; rows without either are ignored.

    Each language is learned from about `sample_texts` different texts spread over the
    whole table, or all if it has fewer: a bound that keeps training short on any corpus
    and leaves out no rare language. The model has a column of 256 KB for each label
    that has a text with letters.
    """
    rows = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = (rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts"))
             .collect())
    languages = tuple(sorted(r["lang"] for r in sizes))
    if languages:
        drawn = {r["lang"]: min(1 << 40, (sample_texts << 40) // max(1, r["texts"])) for r in sizes}
        below = F.create_map(*[F.lit(x) for item in drawn.items() for x in item])[F.col("lang")]
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < below).distinct()
    counts = np.zeros((CLASSES, len(languages)), dtype=np.float32)
    sums = (rows.mapInArrow(_count, "lang string, trigram long, n long").groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toArrow()
            if languages else pa.table({"lang": [], "trigram": [], "n": []}))
    place = {lang: i for i, lang in enumerate(languages)}
    columns = np.array([place[x] for x in sums["lang"].to_pylist()], dtype=np.int64)
    counts[sums["trigram"].to_numpy().astype(np.int64), columns] = sums["n"].to_numpy()
    counts += np.float32(0.1)
    counts /= counts.sum(axis=0, dtype=np.float64).astype(np.float32)
    return LanguageModel(languages, counts)


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 10.0) -> DataFrame:
    """Languages of every whole text of `docs(doc_id, text, ...)`.

    Returns doc_id, lang_pred (the language with the largest share), score (that
    share) and languages, all that the text mixes with their shares. A null text, or
    one without letters, is `und` with score 0. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        for batch in batches:
            mixes = [found.mixture(t.as_py() or "", penalty) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([m[0][0] if m else UNKNOWN for m in mixes]),
                 pa.array([min(1.0, m[0][1]) if m else 0.0 for m in mixes], pa.float64()),
                 pa.array([[{"lang": x, "share": s} for x, s in m] for m in mixes],
                          pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))],
                ["doc_id", "lang_pred", "score", "languages"])

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, languages array<struct<lang: string, share: double>>")


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of `docs(text, ...)` whose text has letters of some language, all columns unchanged.

    A model that learned no language, as from a table without labels, keeps every text that has letters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        for batch in batches:
            texts = (t.as_py() or "" for t in batch["text"])
            known = [len(found.mixture(t) if found.languages else trigram_counts(t)[0]) > 0 for t in texts]
            yield batch.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
