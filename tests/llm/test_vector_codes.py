"""Vector codes against plain rounds over all pairs of points and entries."""

import numpy as np
import pytest

from retailstar.llm import vector_codes

SCHEMA = "id long, vector array<long>, label int, code string"


def plain_codes(rows, parts, entries, rounds):
    rows = sorted(rows)
    points = np.array([v for _, v in rows]).reshape(len(rows), parts, -1)
    books = points[:entries].copy()

    def assign():
        return (((points[:, None] - books[None]) ** 2).sum(axis=3)).argmin(axis=1)
    for _ in range(rounds):
        at = assign()
        for part in range(parts):
            for entry in range(len(books)):
                own = points[at[:, part] == entry, part]
                if len(own):
                    books[entry, part] = own.sum(axis=0) // len(own)
    at = assign()
    error = sum(((points[:, part] - books[at[:, part], part]) ** 2).sum(axis=1) for part in range(parts))
    return [(i, bytes(code.tolist()).hex(), e) for (i, _), code, e in zip(rows, at, error.tolist())], books


@pytest.mark.parametrize("n,width,spread", [(700, 8, 900), (700, 4, 3), (3, 8, 50), (1, 4, 5)])
def test_codes_match_plain_rounds(spark, monkeypatch, n, width, spread):
    monkeypatch.setattr(vector_codes, "VECTORS_PER_BLOCK", 300)
    draw = np.random.default_rng(n + width)
    centres = draw.integers(-spread, spread, (9, width))
    rows = [(i, [int(x) for x in centres[i % 9] + draw.integers(-3, 4, width)]) for i in range(n)]
    rows += rows[:2]  # repeated rows
    table = spark.createDataFrame([(i, v, None, "x") for i, v in rows] + [(None, rows[0][1], 1, ""), (9999, None, 1, "")], SCHEMA)
    found, books = vector_codes.compress(table, parts=2, entries=40, rounds=3)
    want, want_books = plain_codes(rows, 2, 40, 3)
    assert sorted((r.id, r.code, r.error) for r in found.collect()) == sorted(want)
    assert all((book == want_books[:, part]).all() for part, book in enumerate(books))


def test_odd_vectors(spark):
    found, books = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert found.collect() == [] and books == []
    with pytest.raises(ValueError, match="same number"):
        vector_codes.compress(spark.createDataFrame([(1, [1, 2], 1, ""), (2, [1, 2, 3, 4], 1, "")], SCHEMA), parts=2)
    with pytest.raises(ValueError, match="too large"):
        vector_codes.compress(spark.createDataFrame([(1, [1 << 40, 2], 1, "")], SCHEMA), parts=2)
