"""Mixes by weight: targets against plain sharing, totals against targets."""

import random
from itertools import product

import numpy as np
import pytest

from retailstar.llm import mixing

SCHEMA = "doc_id long, text string, source string, target string"


def plain_targets(sizes, weights, budget, most):
    targets, free = {}, set(sizes)
    while free:
        scale = (budget - sum(targets.values())) / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * scale > most * sizes[s]}
        if not over:
            return targets | {s: weights[s] * scale for s in free}
        targets |= {s: most * sizes[s] for s in over}
        free -= over
    return targets


def test_fill_finds_the_best_sum():
    draw = random.Random(3)
    for _ in range(300):
        sizes = np.array(draw.sample(range(1, 40), 4))
        counts = np.array([draw.randint(0, 3) for _ in sizes])
        budget = draw.randint(0, 90)
        taken = mixing.fill(budget, sizes, counts)
        best = max(s for s in (int(sizes @ np.array(t)) for t in product(*(range(c + 1) for c in counts.tolist()))) if s <= budget)
        assert (taken <= counts).all() and sizes @ taken == best


@pytest.mark.parametrize("share,most", [(1.5, 2), (0.4, 1), (3.0, 2)])
def test_mix_meets_its_targets(spark, share, most):
    draw = random.Random(1)
    # Made-up documents: a large source, small ones, one missing, and many of one length.
    rows = [(i, " ".join(["word"] * draw.choice([7, 7, 7, draw.randint(1, 60)])), draw.choice(["a"] * 9 + ["b", "c", None]), "x")
            for i in range(3000)] + [(3000, None, "b", "x"), (3001, " \n", "empty", "x"), (3002, "long " * 50_000, "d", "x")]
    weights = {"a": 1, "b": 6, "c": 2, None: 3, "empty": 5, "d": 2}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    found = mixing.mix(docs, table, share, most).collect()
    assert sorted(r.doc_id for r in found) == list(range(3003))
    sizes, taken = dict.fromkeys(weights, 0), dict.fromkeys(weights, 0)
    for r, (_, text, source, _) in zip(sorted(found), rows, strict=True):
        assert (r.size, r.source) == (len((text or "").split()), source) and 0 <= r.copies <= most
        sizes[source] += r.size
        taken[source] += r.size * r.copies
    targets = plain_targets(sizes, weights, share * sum(sizes.values()), most)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for source in ("a", "b", "c", None):
        assert abs(taken[source] - targets[source]) <= 1
    again = mixing.mix(docs.repartition(3), table, share, most).collect()
    assert sorted(found) == sorted(again)


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.mix(empty, spark.createDataFrame([], "source string, weight int")).collect() == []
