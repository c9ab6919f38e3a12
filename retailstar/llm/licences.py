"""Licence texts in documents: winnowed fingerprints, then banded alignment.

Templates are fingerprinted by winnowing: of every few neighbouring character
n-grams, the one with the smallest hash is kept. An inverted index leads from a
fingerprint to its places in the templates. Every n-gram of a document is looked
up there. Hits that follow each other in both texts propose a template, and a
banded alignment of the two word sequences along these hits decides: it reports how
much of the template is there, and where. Margins and comment frames hold no words, so
they change nothing; over FOREIGN words that the template lacks end a match. What names a licence, its name and version,
must stand in the match word for word.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retailstar.llm.hashing import runs

#: Letters and digits per n-gram, and neighbouring n-grams of which one is kept.
#: Every shared run of GRAM + WINDOW - 1 letters and digits has a common fingerprint.
GRAM, WINDOW = 12, 6
#: Words in one stretch that a text may add to a licence.
FOREIGN = 100
_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")

_BARE = np.zeros(256, dtype=np.uint8)
for _c in range(128):
    if chr(_c).isalnum():
        _BARE[_c] = ord(chr(_c).lower())


def _grams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of ASCII letters and digits, and the byte where each starts."""
    codes = _BARE[np.frombuffer(text, dtype=np.uint8)]
    at = np.flatnonzero(codes)
    if len(at) < GRAM:
        return np.empty(0, dtype=np.uint64), at[:0]
    return runs(codes[at].astype(np.uint64), GRAM), at[:len(at) - GRAM + 1]


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Positions of the smallest hash in every window of neighbours."""
    size = min(WINDOW, len(hashes))
    if not size:
        return np.empty(0, dtype=np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, size)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def align(template: list[str], words: list[str], course: list[int], band: int) -> tuple[int, int, int]:
    """Longest common subsequence near a course: (matched, first word, end word).

    `course` says, for each word of the template, about which of `words` stands there. It never goes back.
    """
    def closer(x: tuple[int, int, int]) -> tuple[int, int]:
        return x[0], x[1] - x[2]

    nothing = (0, -1, 0)
    begin, row = 0, [nothing]  # row[k]: the best with words before begin + k
    for expected, place in zip(template, course, strict=True):
        low, high = max(0, place - band), min(len(words), place + band + 1)

        def before(j: int, begin: int = begin, row: list = row) -> tuple[int, int, int]:
            return nothing if j < begin else row[min(j - begin, len(row) - 1)]

        following = [before(low)]
        for j in range(low, high):
            found = max(before(j + 1), following[-1], key=closer)
            if words[j] == expected:
                matched, first, _ = before(j)
                found = max(found, (matched + 1, j if first < 0 else first, j + 1), key=closer)
            following.append(found)
        begin, row = low, following
    return row[-1]


def _bare_words(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


class LicenceIndex:
    """Templates with an inverted index of their fingerprints.

    `templates` maps a name to the text and to the phrases in it that only this licence has.
    """

    def __init__(self, templates: dict[str, tuple[str, ...]]) -> None:
        self.words = {name: _bare_words(text) for name, (text, *_) in templates.items()}
        self.phrases = {name: [_bare_words(p) for p in phrases] for name, (_, *phrases) in templates.items()}
        places: dict[int, list[tuple[str, int]]] = defaultdict(list)
        for name, (text, *_) in templates.items():
            hashes, at = _grams(text.encode())
            starts = [m.start() for m in _WORD.finditer(text)]
            once = np.isin(hashes, [h for h, n in Counter(hashes.tolist()).items() if n == 1])
            for i in winnow(hashes):
                if not once[i]:
                    continue  # It would not tell where in the template a text is.
                places[int(hashes[i])].append((name, bisect_right(starts, int(at[i])) - 1))
        self.places = dict(places)
        self.keys = np.array(sorted(self.places), dtype=np.uint64)
        self._maybe = np.zeros(1 << 16, dtype=bool)
        self._maybe[(self.keys >> np.uint64(48)).astype(np.int64)] = True

    def hits(self, text: bytes) -> dict[str, list[tuple[int, int]]]:
        """Per template, the bytes of the text and the template's words where fingerprints meet."""
        hashes, at = _grams(text)
        found = np.flatnonzero(self._maybe[(hashes >> np.uint64(48)).astype(np.int64)])
        found = found[np.isin(hashes[found], self.keys)]
        met: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for i in found:
            for name, word in self.places[int(hashes[i])]:
                met[name].append((int(at[i]), word))
        return met

    def matches(self, text: str, least: float, band: int = 8) -> list[tuple[str, float, int, int]]:
        """(template, coverage, start, end) of each licence text found, in code points."""
        raw = text.encode()
        met = self.hits(raw)
        if not met:
            return []
        spans = [m.span() for m in _WORD.finditer(text)]
        lowered = [text[a:b].lower() for a, b in spans]
        points = np.cumsum((np.frombuffer(raw, dtype=np.uint8) & 0xC0) != 0x80) - 1
        starts, found = np.array([a for a, _ in spans]), []
        for name, hits in met.items():
            expected = self.words[name]
            width = min(band, len(expected) // 2)  # A short notice that follows itself is not mistaken for its copy.
            places = np.searchsorted(starts, points[[at for at, _ in hits]], side="right") - 1
            for chain in _chains(list(zip(places.tolist(), (word for _, word in hits), strict=True))):
                course = _course(chain, len(expected))
                low = max(0, course[0] - width)
                near = lowered[low:course[-1] + width + 1]
                if (Counter(near) & Counter(expected)).total() < least * len(expected):
                    continue
                matched, first, end = align(expected, near, [place - low for place in course], width)
                coverage = matched / len(expected)
                if coverage >= least and all(_has(near[first:end], phrase) for phrase in self.phrases[name]):
                    # Words that only the template or only the text has speak against the match.
                    fit = matched - (len(expected) - matched) - (end - first - matched)
                    found.append((-fit, -coverage, spans[low + first][0], spans[low + end - 1][1], name))
        # Templates that share words overlap: the one that explains most words of the text stands.
        kept: list[tuple[str, float, int, int]] = []
        for _, share, start, end, name in sorted(found):
            if all(end <= other_start or start >= other_end for _, _, other_start, other_end in kept):
                kept.append((name, -share, start, end))
        return sorted(kept, key=lambda match: match[2])


def _chains(hits: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Hits (word of the text, word of the template) in order, cut where the template starts again."""
    chains: list[list[tuple[int, int]]] = []
    for place, word in hits:
        last, reached = chains[-1][-1] if chains else (place, word)
        if not chains or word < reached or word == reached and place > last or place - last > word - reached + FOREIGN:
            chains.append([])
        chains[-1].append((place, word))
    return chains


def _course(chain: list[tuple[int, int]], length: int) -> list[int]:
    """For each word of a template, where in the text it is expected: in step with the last hit before it."""
    course, at = [], 0
    for word in range(length):
        while at + 1 < len(chain) and chain[at + 1][1] <= word:
            at += 1
        course.append(max(0, chain[at][0] + word - chain[at][1]))
    return list(accumulate(course, max))


def _has(words: list[str], phrase: list[str]) -> bool:
    return any(words[i:i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1))


def find_licences(docs: DataFrame, templates: dict[str, tuple[str, ...]], coverage: float = 0.8) -> DataFrame:
    """Licence texts in every whole text of `docs(doc_id, text, ...)`.

    Returns one row per match: doc_id, licence, coverage (the share of the
    template's words found in order, at least `coverage`), and start and end in
    code points. Documents without a match, null or empty texts and an empty table
    give no row; repeated rows give their matches again. Where templates overlap, the
    one that explains most words stands, and of equals the larger coverage, then the
    earlier start. Other columns are ignored. `templates` maps a name to a text, followed by
    the phrases that a match must have word for word.
    """
    index = LicenceIndex(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, *match) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
                    for match in index.matches(text.as_py() or "", coverage)]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["doc_id", "licence", "coverage", "start", "end"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, licence string, coverage double, start long, end long")
