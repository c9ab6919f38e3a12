"""The ready-made corpus jobs against plain versions over the whole small tables."""

import hashlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from retailstar.llm import jobs

from .test_vector_codes import plain_codes


def test_vector_codes_of_a_table(spark, data_dir):
    folder = f"{data_dir}/odd"
    table = duckdb.sql(f"select vec_id, embedding, label from read_parquet('{folder}/embeddings.parquet')").fetchall()
    kept = [(i, np.floor(1024 * np.array(v, dtype=np.float64)).astype(int).tolist(), label) for i, v, label in table
            if v is not None and None not in v and np.isfinite(v).all()]
    want, books = plain_codes([(i, v) for i, v, _ in kept], 4, 256, 4)
    found = jobs.compress_vectors(spark, folder).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in found) == sorted(want)
    digest = hashlib.sha256(",".join(str(x) for part in range(4) for x in books[:, part].ravel()).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in found} == {digest}
    labels, totals = {i: label for i, _, label in kept}, defaultdict(int)
    for i, _, error in want:
        totals[labels[i]] += error
    assert all(r.label_error == totals[labels[r.vec_id]] for r in found)


def test_source_mix_of_a_table(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = jobs.mix_sources(spark, folder).collect()
    source = dict(duckdb.sql(f"select doc_id, source from read_parquet('{folder}/documents.parquet')").fetchall())
    assert len(found) == len(source)
    targets, taken, sizes = {}, defaultdict(int), defaultdict(int)
    for r in found:
        assert r.taken <= 2 * r.size
        targets[source[r.doc_id]] = r.target
        taken[source[r.doc_id]] += r.taken
        sizes[source[r.doc_id]] += r.size
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for name, target in targets.items():
        assert target <= 2 * sizes[name] and abs(taken[name] - target) <= max(1, target / 1000)
