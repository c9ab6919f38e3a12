"""Exact deduplication with radix tries that own the copies of each text.

Texts are equal when they are identical without ASCII white space. Every task
first inserts its texts into a trie of its own, so a text leaves a task once
however many copies it has there. What is left is dealt out by length and
content hash and sorted by bytes; each task inserts the full byte strings into
a compressed trie whose terminal nodes keep the row to stay. Because the
strings arrive in order, every subtree beside the current path is complete:
when the trie outgrows its memory, those subtrees are written out and dropped.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"
TRIE_BYTES = 64 << 20

_ENTRY = "length int, content_hash long, body binary, n_chars long, doc_id long, copies long"
_OWNER = "text_sha256 string, keep_id long, group_size long"


class _Node:
    __slots__ = ("label", "children", "owner", "copies")

    def __init__(self, label: bytes) -> None:
        self.label, self.children, self.owner, self.copies = label, {}, None, 0


def _shared_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    at = int(differ.argmax()) if n else 0
    return at if n and differ[at] else n


class RadixTrie:
    """Compressed trie over byte strings; a terminal node keeps the smallest owner and a count."""

    def __init__(self) -> None:
        self.root, self.held = _Node(b""), 0

    def insert(self, key: bytes, owner: tuple, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = _Node(key[at:])
                self.held += len(key) - at + 300
            elif not key.startswith(child.label, at):
                n = _shared_prefix(child.label, key[at:at + len(child.label)])
                upper = node.children[key[at]] = _Node(child.label[:n])
                child.label = child.label[n:]
                upper.children[child.label[0]] = child
                self.held += 300
                child = upper
            node, at = child, at + len(child.label)
        node.owner = owner if node.owner is None else min(node.owner, owner)
        node.copies += copies

    def take(self, but: bytes | None = None) -> Iterator[tuple[bytes, tuple, int]]:
        """Remove and yield (string, owner, copies) of all subtrees beside the path to `but`."""
        stack = [(self.root, b"", True)]
        while stack:
            node, prefix, on_path = stack.pop()
            here = prefix + node.label
            stays = on_path and but is not None and but.startswith(here)
            if node.owner is not None and not (stays and here == but):
                yield here, node.owner, node.copies
                node.owner, node.copies = None, 0
            for first, child in list(node.children.items()):
                if not (stays and len(here) < len(but) and but[len(here)] == first):
                    del node.children[first]
                    stack.append((child, here, False))
                else:
                    stack.append((child, here, True))
        self.held = 0 if but is None else len(but) + 300


def _rank(n_chars: int, doc_id: int | None) -> tuple:
    """Sorts the row to keep first: most characters, then smallest id, missing ids last."""
    return -n_chars, doc_id is None, doc_id or 0


def _rows(found: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*found, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _local_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text that a task saw, with the copy to keep."""
    names = ["length", "content_hash", "body", "n_chars", "doc_id", "copies"]
    types = [pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def emptied() -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for body, (chars, missing, doc_id), copies in trie.take():
            found.append((len(body), zlib.crc32(body), body, -chars, None if missing else doc_id, copies))
            size += len(body)
            if size > 8 << 20:
                yield _rows(found, names, types)
                found, size = [], 0
        yield _rows(found, names, types)

    trie = RadixTrie()
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            text = text.as_py() or ""
            trie.insert(text.encode().translate(None, WHITE_SPACE), _rank(len(text), doc_id.as_py()))
            if trie.held > TRIE_BYTES:
                yield from emptied()
    yield from emptied()


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The row that stays for each distinct text of a partition sorted by text."""
    names, types = ["text_sha256", "keep_id", "group_size"], [pa.string(), pa.int64(), pa.int64()]

    def finished(but: bytes | None = None) -> pa.RecordBatch:
        return _rows([(hashlib.sha256(body).hexdigest(), None if missing else doc_id, copies)
                      for body, (_, missing, doc_id), copies in trie.take(but)], names, types)

    trie = RadixTrie()
    for batch in batches:
        for body, chars, doc_id, copies in zip(*(batch[c] for c in ("body", "n_chars", "doc_id", "copies")),
                                               strict=True):
            body = body.as_py()
            trie.insert(body, _rank(chars.as_py(), doc_id.as_py()), copies.as_py())
            if trie.held > TRIE_BYTES:
                yield finished(body)
    yield finished()


def text_digest(text: str = "text") -> F.Column:
    """SHA-256 of a text without its white space; a null text counts as empty."""
    bare = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", "")
    return F.sha2(bare, 256)


def text_owners(docs: DataFrame) -> DataFrame:
    """One row per distinct text of `docs(doc_id, text)`: its digest, the id that stays, its copies.

    Of equal texts the one with the most characters stays, then the smallest
    doc_id; a missing id comes last. Null counts as the empty text.
    """
    entries = docs.select("doc_id", "text").mapInArrow(_local_entries, _ENTRY)
    dealt = entries.repartition("length", "content_hash").sortWithinPartitions("body")
    return dealt.select("body", "n_chars", "doc_id", "copies").mapInArrow(_owners, _OWNER)


def exact_copies(docs: DataFrame) -> DataFrame:
    """Every row of `docs(doc_id, text, ...)` with the row that stays in its place.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per input
    row; other columns are ignored. Rows that repeat the id which stays all
    count as kept. An empty table gives an empty result.
    """
    rows = docs.select("doc_id", text_digest().alias("text_sha256"))
    return (rows.join(text_owners(docs), "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def _row_key(digest: str, doc_id: str) -> list[F.Column]:
    return [F.col(digest).alias("digest"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("id")]


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one row for each distinct text, all its columns unchanged."""
    stays = text_owners(docs).select(*_row_key("text_sha256", "keep_id"))
    marked = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", text_digest().alias("text_sha256"))
    marked = marked.select("row", *_row_key("text_sha256", "doc_id"))
    return (marked.join(stays, ["digest", "id"], "left_semi")
            .dropDuplicates(["digest", "id"]).select("row.*"))
