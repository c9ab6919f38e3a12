"""Byte-level BPE over a table of distinct words.

Merges never cross words, so a word's ids are the same wherever it stands.
Documents are split into words in blocks. The distinct words of all blocks meet
in a table dealt out by word, where each is encoded once. Its ids go back to the
blocks that have the word, and every document joins them up by position.

A block's texts and its words travel as a few compressed rows, not a row per
word: a corpus has billions of words, and most of them are repeats.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame

from retailstar.llm import tokenizer

BLOCK_CHARS = 32 << 20
_CODEC = "zstd"
_BLOCK = "block long, bucket int, doc_ids array<long>, sizes binary, texts binary, size long"


def _compress(data: bytes) -> bytes:
    return pa.compress(data, codec=_CODEC, asbytes=True)


def split_words(text: str, word: regex.Pattern, special: regex.Pattern) -> list[str]:
    """The words and special tokens of a text, in order; joined they are the text."""
    if not special.search(text):
        return word.findall(text)
    return [w for part in special.splititer(text) for w in ([part] if special.fullmatch(part) else word.findall(part))]


def _patterns(path: str) -> tuple[regex.Pattern, regex.Pattern]:
    special = "|".join(map(regex.escape, sorted(tokenizer.load(path).special, key=len, reverse=True)))
    return regex.compile(tokenizer.WORD_PATTERN), regex.compile(f"({special})" if special else r"(?!)")


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int | None, str]]:
    """The documents of a task with the number of their block, which is the same on every run."""
    block, chars = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            text = text.as_py() or ""
            if chars > BLOCK_CHARS:
                block, chars = block + 1, 0
            chars += len(text)
            yield block, doc_id.as_py(), text


def _vocabularies(path: str, buckets: int):
    """Per block and bucket, the distinct words of the block that fall in the bucket."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, special = _patterns(path)
        for block, docs in groupby(_in_blocks(batches), key=itemgetter(0)):
            found: set[str] = set()
            for _, _, text in docs:
                found.update(split_words(text, word, special))
            dealt: list[list[bytes]] = [[] for _ in range(buckets)]
            while found:
                raw = found.pop().encode()
                dealt[zlib.crc32(raw) % buckets].append(raw)
            used = [i for i, words in enumerate(dealt) if words]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * len(used), pa.int64()), pa.array(used, pa.int32()),
                 pa.array([dealt[i] for i in used], pa.list_(pa.binary()))], ["block", "bucket", "words"])
    return collect


def _encode_words(path: str):
    """Encode the words of a bucket, each once, and address the ids to every block that has it."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, known = tokenizer.load(path), {}
        for batch in batches:
            rows = []
            for block, words in zip(batch["block"].to_pylist(), batch["words"].to_pylist(), strict=True):
                for w in words:
                    if w not in known:
                        known[w] = bpe.encode(w.decode()).tobytes()
                ids = [known[w] for w in words]
                rows.append((block, 0, None, np.array([(len(w), len(i)) for w, i in zip(words, ids, strict=True)], "<u4")
                             .tobytes(), b"".join(chain(words, ids)), len(words)))
            yield _packed(rows)
    return encode


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 6
    columns[3:5] = [[_compress(x) for x in c] for c in columns[3:5]]
    types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.int64()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], [x.split()[0] for x in _BLOCK.split(", ")])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each block, compressed together a few megabytes at a time."""
    def packed() -> pa.RecordBatch:
        return _packed([(at, 1, ids, np.array([len(t) for t in part], "<u4").tobytes(), b"".join(part), len(part))]
                       if part else [])

    at, ids, part, size = None, [], [], 0
    for block, doc_id, text in _in_blocks(batches):
        if size > 4 << 20 or block != at:
            yield packed()
            at, ids, part, size = block, [], [], 0
        ids.append(doc_id)
        part.append(text.encode())
        size += len(part[-1])
    yield packed()


class _WordIds(dict):
    """Word to ids; encodes a word itself if a rerun dealt the input differently and the table lacks it."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self._path = path

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = tokenizer.load(self._path).encode(word).tobytes()
        return ids


def _join_ids(path: str):
    """Replace the words of each text by their ids; a block's words come before its texts."""
    def unpack(sizes: bytes, data: bytes, n: int, per: int) -> tuple[np.ndarray, bytes]:
        counts = np.frombuffer(pa.decompress(sizes, 4 * n * per, codec=_CODEC, asbytes=True), "<u4").astype(np.int64)
        return counts, pa.decompress(data, int(counts.sum()), codec=_CODEC, asbytes=True)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, special = _patterns(path)
        at, ids_of = None, _WordIds(path)
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                block, role, doc_ids, sizes, data, n = (value.as_py() for value in row)
                if at != block:
                    at, ids_of = block, _WordIds(path)
                if role == 0:
                    counts, data = unpack(sizes, data, n, 2)
                    ends = np.concatenate([[0], np.cumsum(np.concatenate([counts[0::2], counts[1::2]]))]).tolist()
                    ids_of.update((data[ends[i]:ends[i + 1]].decode(), data[ends[n + i]:ends[n + i + 1]]) for i in range(n))
                    continue
                counts, data = unpack(sizes, data, n, 1)
                start, encoded = 0, []
                for size in counts.tolist():
                    words = split_words(data[start:start + size].decode(), word, special)
                    encoded.append(b"".join([ids_of[w] for w in words]))
                    start += size
                for first in range(0, n, 1000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[first:first + 1000], pa.int64()),
                         pa.array(encoded[first:first + 1000], pa.binary())], ["doc_id", "ids"])
    return join


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every whole text of `docs(doc_id, text, ...)`: (doc_id, ids).

    `ids` holds little-endian unsigned 32-bit integers. They are those that the
    `tokenizers` library gives without adding special tokens. A null text counts
    as empty and has no ids. One row per input row; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = (docs.mapInArrow(_vocabularies(tokenizer_path, buckets), "block long, bucket int, words array<binary>")
             .repartition(buckets, "bucket").mapInArrow(_encode_words(tokenizer_path), _BLOCK))
    # Texts come first: in a union only the first input keeps the task numbers that name its blocks.
    blocks = docs.mapInArrow(_texts, _BLOCK).union(words)
    return (blocks.repartition("block").sortWithinPartitions("block", "bucket")
            .mapInArrow(_join_ids(tokenizer_path), "doc_id long, ids binary"))


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Texts of `encoded(doc_id, ids, ...)`: (doc_id, ids, text), special tokens included.

    Every id is looked up in the vocabulary's id-to-piece table, which has a fixed
    size. Pieces are bytes: a text is the UTF-8 of all its pieces, with U+FFFD where
    they are not valid. Unknown ids are left out; null ids give the empty text.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizer.load(tokenizer_path).pieces
        pieces = [known.get(i, b"") for i in range(max(known) + 1)]
        for batch in batches:
            texts = []
            for ids in batch["ids"]:
                ids = np.frombuffer(ids.as_py() or b"", "<u4")
                ids = ids[ids < len(pieces)] if len(ids) and ids.max() >= len(pieces) else ids
                texts.append(b"".join([pieces[i] for i in ids.tolist()]).decode(errors="replace"))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
